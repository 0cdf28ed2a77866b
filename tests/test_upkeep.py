"""Table upkeep jobs: copies are exact, rewrites keep every row, layouts allow skipping."""

import datetime as dt
import glob
import tempfile
import os

import pyarrow.parquet as pq
import pytest

from stationmaster import jobs
from stationmaster.plans import upkeep
from stationmaster.plans.feeds import ReservationTables
from stationmaster.sources.catalog import table_folder
from stationmaster.sources.tables import read_table


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_copies_and_refuses_to_overwrite(spark, data_root):
    out = jobs.snapshot_tables(spark, data_root)
    rows = {r.source_table: r for r in out.collect()}
    assert set(rows) == {"bookings", "passengers", "trains"}
    for t, r in rows.items():
        assert r.backup_table == f"{t}_backup_20250701_000000"
        assert r.row_count == read_table(spark, data_root, t).count()
    db = out.sparkSession.catalog.listDatabases()
    name = [d.name for d in db if d.name.startswith("stationmaster_snapshot")][-1]
    with pytest.raises(Exception):
        upkeep.snapshot_tables(spark, name, dt.datetime(2025, 7, 1))


def test_clone_keeps_every_row(spark, data_root):
    out = jobs.clone_table(spark, data_root)
    src = read_table(spark, data_root, "passengers")
    assert out.schema == src.schema
    assert _same_rows(out, src)


def test_empty_tables_keeps_audit_log(spark, data_root):
    rows = {r.table_name: r for r in jobs.empty_tables(spark, data_root).collect()}
    for t in ("bookings", "passengers", "trains"):
        assert rows[t].rows_after == 0 and rows[t].rows_before == read_table(spark, data_root, t).count()
    n = read_table(spark, data_root, "audit_log").count()
    assert rows["audit_log"].rows_before == rows["audit_log"].rows_after == n


def test_purge_keeps_recent_and_null(spark, data_root):
    out = jobs.purge_audit_log(spark, data_root)
    audit = read_table(spark, data_root, "audit_log")
    expected = audit.where("changed_at IS NULL OR changed_at >= TIMESTAMP_NTZ '2025-04-02 00:00:00'")
    assert _same_rows(out, expected)


def test_compact_rewrites_into_fewer_files(spark, data_root):
    out = {r.table_name: r.row_count for r in jobs.compact_tables(spark, data_root).collect()}
    for t in ("bookings", "passengers", "trains", "audit_log"):
        assert out[t] == read_table(spark, data_root, t).count()
    db = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("stationmaster_compact")][-1]
    folder = table_folder(spark, f"{db}.bookings").replace("file:", "")
    assert len(glob.glob(os.path.join(folder, "*.parquet"))) == 1
    assert _same_rows(spark.table(f"{db}.bookings"), read_table(spark, data_root, "bookings"))


def test_compaction_moves_no_rows_between_tasks(spark, data_root, monkeypatch):
    plans, publish = [], ReservationTables.publish

    def publish_and_note(self, table, rows):
        plans.append(rows._jdf.queryExecution().toString())
        publish(self, table, rows)

    monkeypatch.setattr(ReservationTables, "publish", publish_and_note)
    jobs.compact_tables(spark, data_root)
    assert len(plans) == 4 and not any("RoundRobinPartitioning" in p or "REPARTITION_BY_NUM" in p for p in plans)


def test_cluster_layout_lets_date_ranges_skip_files(spark, data_root):
    out = {r.table_name: r for r in jobs.cluster_tables(spark, data_root).collect()}
    assert out["bookings"].cluster_columns == "booking_date,total_amount"
    db = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("stationmaster_cluster")][-1]
    assert _same_rows(spark.table(f"{db}.bookings"), read_table(spark, data_root, "bookings"))
    folder = table_folder(spark, f"{db}.bookings").replace("file:", "")
    lo, hi = dt.datetime(2025, 4, 2), dt.datetime(2025, 7, 1)
    files = glob.glob(os.path.join(folder, "*.parquet"))
    overlapping = 0
    for f in files:
        meta = pq.ParquetFile(f).metadata
        col = [i for i in range(meta.num_columns) if meta.schema.column(i).name == "booking_date"][0]
        for g in range(meta.num_row_groups):
            st = meta.row_group(g).column(col).statistics
            if st is not None and st.has_min_max and st.min <= hi and st.max >= lo:
                overlapping += 1
                break
    assert len(files) >= 8 and overlapping <= len(files) // 4


def test_backup_reconciliation_counts_match(spark, data_root):
    rows = {r.table_name: r.record_count for r in jobs.backup_reconciliation(spark, data_root).collect()}
    assert rows["PASSENGERS"] == rows["PASSENGERS_BACKUP"] == read_table(spark, data_root, "passengers").count()
    assert rows["TRAINS"] == rows["TRAINS_BACKUP"] == read_table(spark, data_root, "trains").count()


def test_purge_reports_deleted_count(spark, data_root):
    from stationmaster.plans import upkeep as up
    from stationmaster.sources.catalog import load_tables

    audit = read_table(spark, data_root, "audit_log")
    load_tables(spark, "purge_message_check", f"{tempfile.mkdtemp(prefix='purge-')}", {"audit_log": audit})
    survivors, message = up.purge_audit_log(spark, "purge_message_check", dt.datetime(2025, 7, 1))
    assert message == f"Deleted {audit.count() - survivors.count()} audit log records older than 90 days"
