"""Both feeds on one set of tables with upkeep in between, and tables loaded under declared constraints."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stationmaster import jobs, schemas
from stationmaster.operators.changes import RESERVED_KEY_BASE
from stationmaster.plans import declared, feeds, upkeep
from stationmaster.sources.tables import read_table, read_tables

NAMES = ["bookings", "passengers", "trains", "audit_log"]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_maintained_tables_do_not_depend_on_batches_and_upkeep(spark, data_base):
    data_root = os.path.join(data_base, "sf0.001")
    before = {t: read_table(spark, data_root, t).count() for t in NAMES}
    p, b = read_tables(spark, data_root, "passenger_changes", "booking_changes")
    whole = jobs.reservation_tables(spark, "whole", data_root, NAMES)
    cut = jobs.reservation_tables(spark, "cut", data_root, NAMES)
    middle = b.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    reports = []
    for tables, parts in ((whole, ([p], [b])), (cut, ([p], [b.where(F.col("seq") <= middle), b]))):
        rows = upkeep.maintain_tables(tables, *parts, jobs.FEED_AS_OF, jobs.FEED_AS_OF).collect()
        reports.append({r.table_name: tuple(r)[1:] for r in rows})
    assert reports[0] == reports[1]
    for t, (at_first, added, removed, left) in reports[0].items():
        assert at_first == before[t] and at_first + added - removed == left
        assert _same(whole.read(t).drop("audit_id"), cut.read(t).drop("audit_id")), t
    assert all(reports[0][t][1] for t in NAMES) and reports[0]["audit_log"][2]
    old = whole.read("audit_log").where("changed_at < timestamp_ntz '2025-10-03 00:00:00'")
    assert old.count() == 0
    ids = whole.read("audit_log").select("audit_id")
    assert ids.distinct().count() == ids.count()


def test_outcomes_stay_in_place_until_a_change_is_judged_again(spark, data_root):
    # Made-up changes of one booking; the second batch comes late and has the first one judged again.
    tables = jobs.reservation_tables(spark, "outcomes", data_root, NAMES)
    change = lambda seq, amount: spark.createDataFrame([(seq, "INSERT", None, None, 1 << 50, None, None, Decimal(amount))], schemas.BOOKING_CHANGES)
    tables.apply_bookings(change(2, 5))
    assert "Exchange" not in tables.outcomes(feeds.BOOKINGS)._jdf.queryExecution().toString()
    tables.apply_bookings(change(1, 6))
    assert {r["seq"]: r["status"] for r in tables.outcomes(feeds.BOOKINGS).collect()} == {1: "accepted", 2: "rejected"}


def test_numbering_restarts_after_emptying(spark, data_root):
    # A made-up booking without a number, before and after the tables are emptied.
    tables = jobs.reservation_tables(spark, "numbering", data_root, NAMES)
    change = lambda seq: spark.createDataFrame([(seq, "INSERT", None, None, None, None, None, Decimal(5))], schemas.BOOKING_CHANGES)
    newest = lambda: tables.read("bookings").agg(F.max("booking_no")).first()[0]
    for seq in (1, 2):
        tables.apply_bookings(change(seq))
    assert newest() == RESERVED_KEY_BASE + 1
    audit = tables.read("audit_log").count()
    rows = {r.table_name: r.rows_after for r in upkeep.empty_tables(spark, tables.db).collect()}
    assert rows == {"bookings": 0, "passengers": 0, "trains": 0, "audit_log": audit}
    tables.apply_bookings(change(1))
    assert newest() == RESERVED_KEY_BASE and tables.read("audit_log").count() == audit + 1


def _stored_routes(rows: list[tuple]) -> set:
    """The largest set of rows whose parents are in it, by removing the others one after the other."""
    while True:
        ids = {r[0] for r in rows}
        kept = [r for r in rows if r[2] is None or r[2] in ids]
        if len(kept) == len(rows):
            return set(rows)
        rows = kept


@pytest.mark.parametrize("seed", range(3))
def test_routes_keep_circles_and_lose_what_hangs_below_a_missing_route(spark, seed):
    rng = random.Random(seed)
    rows = [(1, "root", None, 1), (2, "a" * 101, 1, 2), (3, "below a name too long", 2, 3), (4, "circle", 5, 1), (5, "circle", 4, 1), (6, "self", 6, 1), (7, "beside a circle", 4, 2)]
    rows += [(100 + i, "chain", 99 + i, 3) for i in range(37)]  # 99 is missing
    rows += [(200 + i, None, rng.choice([1, 4, 120, 136, *range(200, 200 + i)]), None) for i in range(60)]
    rows += [(k, "again", rng.choice([1, 3, 110, 230, 259]), 9) for k in rng.sample(range(200, 260), 12)]  # several parents
    raw = {t: spark.createDataFrame([], schemas.TABLES[t]) for t in declared.TABLES}
    raw["routes"] = spark.createDataFrame(rows, schemas.ROUTES)
    db, location = jobs.new_database(spark, "routes-test")
    aside = declared.load_declared_tables(spark, db, location, raw).collect()
    stored = _stored_routes([r for r in rows if len(r[1] or "") <= 100])
    assert {tuple(r) for r in spark.table(f"{db}.routes").collect()} == stored
    expected = sorted((str(r[0]), "width" if r[0] == 2 else "foreign key") for r in rows if r not in stored)
    assert sorted((r.record_key, r.reason) for r in aside) == expected


def test_declared_tables(spark):
    # Made-up rows at the limits of the declared widths.
    wide = lambda n: "é" * n
    t = [("T1", wide(80), None, None, None, None, None, None), ("T2", wide(81), None, None, None, None, None, None), (wide(41), *[None] * 7)]
    p = [("P1", None, None, None, -5, "T1"), ("P2", None, None, None, None, "T2"), ("P3", wide(81), None, None, None, "T9"), ("P4", None, None, None, None, None)]
    b = [(1, "AAAAA", None, Decimal(-1)), (2, "éAAAA", None, None), (3, wide(41), None, None), (4, None, None, None), (4, None, None, None)]
    a = [(1, "BOOKINGS", "x" * 11, None, None, None, None, None, None, None), (2, None, None, "x" * 100, "x" * 500, None, None, None, None, "y" * 300)]
    raw = {"trains": t, "passengers": p, "bookings": b, "routes": [], "audit_log": a}
    db, location = jobs.new_database(spark, "declared-test")
    got = declared.load_declared_tables(spark, db, location, {k: spark.createDataFrame(v, schemas.TABLES[k]) for k, v in raw.items()}).collect()
    assert {tuple(r) for r in got} == {
        ("trains", "T2", "width"), ("trains", wide(41), "width"), ("passengers", "P2", "foreign key"), ("passengers", "P3", "width"),
        ("bookings", "2", "passenger_id length"), ("bookings", "3", "width"), ("audit_log", "1", "width"),
    }
    assert {k: spark.table(f"{db}.{k}").count() for k in raw} == {"trains": 1, "passengers": 2, "bookings": 3, "routes": 0, "audit_log": 1}
    for k in raw:
        assert [(f.name, f.dataType) for f in spark.table(f"{db}.{k}").schema] == [(f.name, f.dataType) for f in schemas.TABLES[k]]
    spark.sql(f"INSERT INTO {db}.bookings (booking_no, passenger_id, total_amount) VALUES (7, 'AAAAA', 1)")
    spark.sql(f"INSERT INTO {db}.bookings VALUES (8, 'AAAAA', NULL, 1)")
    dates = {r.booking_no: r.booking_date for r in spark.table(f"{db}.bookings").where("booking_no > 6").collect()}
    assert dates[8] is None and abs(dates[7] - dt.datetime.now(dt.UTC).replace(tzinfo=None)) < dt.timedelta(minutes=5)
