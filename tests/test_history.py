"""Passenger versions and revenue by time of booking against plain loops over made-up feeds."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from stationmaster import jobs, schemas
from stationmaster.plans import history
from stationmaster.plans.feeds import ReservationTables

BEGINS = dt.datetime(2025, 7, 1)


def versions(stored, feed):
    """(id, version) -> (from, to, first name, train), one change after another."""
    out, open_, time, count = {}, {}, {}, {}
    for pid, name, *_, train in stored:
        out[pid, 1], open_[pid], count[pid] = [None, None, name, train], (pid, 1), 1
    for _, op, at, _, pid, name, _, _, _, train in sorted(set(feed)):
        if (pid in open_) == (op == "INSERT"):
            continue
        time[pid] = max(time.get(pid, BEGINS), at or BEGINS)
        if pid in open_:
            out[open_.pop(pid)][1] = time[pid]
        if op != "DELETE":
            count[pid] = count.get(pid, 0) + 1
            open_[pid] = (pid, count[pid])
            out[open_[pid]] = [time[pid], None, name, train]
    return {k: tuple(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def made_up(spark):
    pick = random.Random(5)
    ids = ["AAAAA"] * 12 + ["BBBBB", "CCCCC", "DDDDD", "EEEEE"]  # one passenger has most of the changes
    stored = [(i, f"{i} stored", None, None, None, pick.choice(["T1", "T2", None])) for i in ("AAAAA", "BBBBB", "CCCCC", "FFFFF")]
    feed = []
    for seq in range(1, 90):
        at = pick.choice([None, BEGINS + dt.timedelta(hours=seq + pick.randint(-20, 20))])
        feed.append((seq, pick.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), at, None, pick.choice(ids), f"n{seq}", None, None, None, pick.choice(["T1", "T2", "T9", None])))
    feed += feed[:9]
    db, location = jobs.new_database(spark, "history-test")
    spark.createDataFrame(stored, schemas.PASSENGERS).write.parquet(f"{location}/given")
    tables = ReservationTables.create(spark, db, location, {"passengers": f"{location}/given"})
    changes = spark.createDataFrame(feed, schemas.PASSENGER_CHANGES)
    tables.apply_passengers(changes, BEGINS)
    return tables, changes, versions(stored, feed)


def test_every_version_and_its_period(made_up):
    tables, changes, expected = made_up

    def found():
        rows = history.passenger_history(tables, BEGINS).collect()
        assert len(rows) == len(expected)
        return {(r.passenger_id, r.version): (r.valid_from, r.valid_to, r.passenger_fname, r.train_id) for r in rows}

    assert found() == expected
    tables.apply_passengers(changes, BEGINS)  # delivered again
    assert found() == expected


def test_revenue_by_train_of_its_time(spark, made_up):
    tables, _, expected = made_up
    pick = random.Random(6)
    booked = [(i, pick.choice(["AAAAA", "AAAAA", "BBBBB", "DDDDD", "FFFFF", "ZZZZZ", None]), pick.choice([None, BEGINS + dt.timedelta(hours=pick.randint(-9, 99))]),
               pick.choice([None, Decimal(i)])) for i in range(300)]
    want = {t: [0, Decimal(0), 0, Decimal(0)] for t in ("T1", "T2", "T3")}
    for _, pid, at, amount in booked:
        mine = [v for (p, _), v in expected.items() if p == pid]
        now = [v[3] for v in mine if v[1] is None]
        then = now if at is None else [v[3] for v in mine if (v[0] is None or v[0] <= at) and (v[1] is None or at < v[1])]
        for place, trains in ((0, then), (2, now)):
            for t in trains:
                if t in want:
                    want[t][place] += 1
                    want[t][place + 1] += amount or 0
    trains = spark.createDataFrame([(t, None, None, None, None, None, None, None) for t in want], schemas.TRAINS)
    got = history.train_revenue_when_booked(trains, spark.createDataFrame(booked, schemas.BOOKINGS), history.passenger_history(tables, BEGINS))
    assert {r.train_id: list(r)[2:] for r in got.collect()} == want
