"""Physical plans of the reports stay JVM-side and never pair rows quadratically."""

import contextlib
import io
import os

import pytest

from stationmaster import jobs

READ_ONLY = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(jobs, name).__module__ == jobs.__name__
    and name
    not in {
        "new_database",
        "reservation_tables",
        "ingest_core_tables",
        "booking_change_run",
        "passenger_change_run",
        "apply_booking_changes",
        "booking_change_rejects",
        "booking_change_audit",
        "apply_passenger_changes",
        "snapshot_tables",
        "clone_table",
        "empty_tables",
        "purge_audit_log",
        "compact_tables",
        "cluster_tables",
        "backup_reconciliation",
    }
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_quadratic_operators(spark, data_base, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_base, "sf0.001")))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


def test_date_range_reaches_the_scan(spark, data_base):
    plan = _plan(jobs.recent_daily_revenue(spark, os.path.join(data_base, "sf0.001")))
    assert "PushedFilters: [IsNotNull(booking_date), GreaterThanOrEqual(booking_date," in plan
    assert "ReadSchema: struct<booking_date:timestamp_ntz,total_amount:decimal(10,2)>" in plan
