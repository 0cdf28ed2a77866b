"""Write path: feeds applied by Spark equal a row-by-row application of the same rules."""

import datetime as dt
import json
import os

import pytest

from stationmaster import jobs
from stationmaster.plans import feeds, writes
from stationmaster.sources.tables import read_table
from tests import feed_model


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(params=["sf0.01", "odd"])
def feed_root(request, data_base):
    return os.path.join(data_base, request.param)


def test_booking_feed_matches_row_by_row_model(spark, feed_root):
    data_root = feed_root
    base = {r["booking_no"]: (r["passenger_id"], r["booking_date"], r["total_amount"]) for r in _rows(read_table(spark, data_root, "bookings"))}
    feed = _rows(read_table(spark, data_root, "booking_changes"))
    known = {r["passenger_id"] for r in _rows(read_table(spark, data_root, "passengers").select("passenger_id"))}
    table, rejects, placeholders, audits = feed_model.apply_bookings(base, feed, known)

    tables = jobs.booking_change_run(spark, data_root)
    got = {r["booking_no"]: (r["passenger_id"], r["booking_date"], r["total_amount"]) for r in _rows(tables.read("bookings"))}
    numbered_model = {s: a for s, a in audits.items() if a[1] is None}
    fixed = {k: v for k, v in got.items() if k < (1 << 62)}
    assert fixed == table
    new_keys = sorted(k for k in got if k >= (1 << 62))
    assert len(new_keys) == len(numbered_model)
    assert new_keys[0] > max(list(base) + [c["booking_no"] for c in feed if c["booking_no"] is not None])

    rej = {r["seq"]: r["reject_reason"] for r in _rows(tables.rejects(feeds.BOOKINGS))}
    assert rej == rejects

    ph = {r["passenger_id"] for r in _rows(tables.read("passengers"))} - known
    assert ph == placeholders

    audit = {r["seq"]: r for r in _rows(tables.audit_rows())}
    assert set(audit) == set(audits)
    for seq, (op, key, old, new) in audits.items():
        a = audit[seq]
        assert a["operation_type"] == op
        if key is not None:
            assert a["record_id"] == str(key)
        for text, img in ((a["old_values"], old), (a["new_values"], new)):
            if img is None:
                assert text is None
            else:
                j = json.loads(text)
                assert list(j) == ["Passenger_id", "Booking_date", "Total_amount"]
                assert j["Passenger_id"] == img[0]
                assert (j["Booking_date"] is None) == (img[1] is None)
                if img[1] is not None:
                    assert j["Booking_date"] == img[1].strftime("%Y-%m-%d %H:%M:%S.%f")
                assert (j["Total_amount"] is None) == (img[2] is None)
    base_top = _rows(read_table(spark, data_root, "audit_log").agg({"audit_id": "max"}))[0]["max(audit_id)"]
    ids = sorted(r["audit_id"] for r in audit.values())
    assert ids == list(range(base_top + 1, base_top + 1 + len(ids)))


def test_booking_feed_rerun_changes_nothing(spark, data_root):
    tables = jobs.booking_change_run(spark, data_root)
    before = tables.read("bookings").count(), tables.read("audit_log").count()
    assert tables.apply_bookings(read_table(spark, data_root, "booking_changes")) is False
    assert (tables.read("bookings").count(), tables.read("audit_log").count()) == before


def test_passenger_feed_matches_row_by_row_model(spark, feed_root):
    data_root = feed_root
    p = _rows(read_table(spark, data_root, "passengers"))
    base = {r["passenger_id"]: (r["passenger_fname"], r["passenger_lname"], r["passenger_dob"], r["passenger_age"], r["train_id"]) for r in p}
    feed = _rows(read_table(spark, data_root, "passenger_changes"))
    trains = {r["train_id"] for r in _rows(read_table(spark, data_root, "trains").select("train_id"))}
    table, rejects, placeholders = feed_model.apply_passengers(base, feed, trains, dt.datetime(2026, 1, 1))

    tables = jobs.passenger_change_run(spark, data_root)
    got = {r["passenger_id"]: (r["passenger_fname"], r["passenger_lname"], r["passenger_dob"], r["passenger_age"], r["train_id"]) for r in _rows(tables.read("passengers"))}
    assert got == table
    rej = {r["seq"]: r["reject_reason"] for r in _rows(tables.rejects(feeds.PASSENGERS))}
    assert rej == rejects
    ph = {r["train_id"] for r in _rows(tables.read("trains"))} - trains
    assert ph == placeholders


def test_ingest_outcomes_add_up(spark, feed_root):
    data_root = feed_root
    out = {(r["table_name"], r["outcome"]): r["row_count"] for r in _rows(jobs.ingest_core_tables(spark, data_root))}
    for t in ("trains", "passengers", "bookings"):
        n = read_table(spark, data_root, t).count()
        assert sum(v for (tt, o), v in out.items() if tt == t and o != "placeholder") == n
    assert out[("bookings", "accepted")] > 0


def test_earliest_possible_key_renames_apply(spark):
    # Made-up ids and rename pairs for the test.
    parents = spark.createDataFrame(
        [("AAAAA", "x"), ("BBBBB", "y"), ("CCCCC", "z"), ("EEEEE", "w")], "passenger_id string, name string"
    )
    renames = spark.createDataFrame(
        [(1, "AAAAA", "NEW01"), (2, "BBBBB", "CCCCC"), (3, "EEEEE", "NEW02"), (4, "EEEEE", "NEW03"), (5, "ZZZZZ", "NEW04"),
         (6, "BBBBB", "NEW02"), (7, "BBBBB", "NEW03")],
        "seq long, old_id string, new_id string",
    )
    renamed, conflicts = writes.propagate_key_changes(parents, "passenger_id", renames)
    got = {r.name: r.passenger_id for r in renamed.collect()}
    assert got == {"x": "NEW01", "y": "NEW03", "z": "CCCCC", "w": "NEW02"}
    taken = "id taken by an earlier rename"
    reasons = {r.seq: r.reason for r in conflicts.collect()}
    assert reasons == {2: "new id exists", 4: taken, 5: "old id missing", 6: taken}


def test_propagate_key_changes_keeps_row_count(spark, data_root):
    out = jobs.propagate_key_changes(spark, data_root)
    p = read_table(spark, data_root, "passengers")
    assert out.count() == p.count()
    assert out.select("passenger_id").distinct().count() == p.count()
