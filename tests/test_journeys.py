"""Earliest arrivals against a scan of the timetable by departure, on made-up trains."""

import datetime as dt
import random

import pytest

from stationmaster import schemas
from stationmaster.plans.journeys import earliest_arrivals

START = dt.datetime(2024, 1, 1)


def scan(trains):
    """(origin, destination) -> earliest arrival, boarding trains in order of departure."""
    runs = sorted((d, a, f.lower(), l.lower()) for _, f, l, d, a in trains if f and l and d and a and d < a and d >= START)
    best = {}
    for origin in {f for _, _, f, _ in runs}:
        at = {origin: START}
        for departs, arrives, first, last in runs:
            if at.get(first, dt.datetime.max) <= departs:
                at[last] = min(at.get(last, dt.datetime.max), arrives)
        best |= {(origin, s): a for s, a in at.items() if s != origin}
    return best


def frame(spark, trains):
    return spark.createDataFrame([(i, None, None, f, l, d, a, None) for i, f, l, d, a in trains], schemas.TRAINS)


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_scan_by_departure(spark, seed):
    pick = random.Random(seed)
    names = ["Ash", "ash", "Birk", "Cole", "COLE", "Dun", "Elm", "Fen", None]
    trains = []
    for i in range(90):
        departs = START + dt.timedelta(hours=pick.randint(-10, 60))
        hours = pick.choice([-1, 0, 1, 2, 3, 9])
        trains.append((f"T {i}", pick.choice(names), pick.choice(names), pick.choice([departs] * 9 + [None]), departs + dt.timedelta(hours=hours)))
    trains.append(trains[0])
    got = {(r.origin.lower(), r.destination.lower()): r for r in earliest_arrivals(frame(spark, trains), START).collect()}
    assert {k: r.arrival_time for k, r in got.items()} == scan(trains)
    by_id = {t[0]: t for t in trains}
    for (origin, destination), r in got.items():
        here, now = origin, START
        for train in r.train_ids:
            _, first, last, departs, arrives = by_id[train]
            assert first.lower() == here and departs >= now
            here, now = last.lower(), arrives
        assert (here, now) == (destination, r.arrival_time)


def test_spelling_and_empty_timetable(spark):
    hour = dt.timedelta(hours=1)
    rows = [("a", "Zürich", "Bern", START, START + hour), ("b", "BERN", "zurich", None, None), ("c", "bern", "Chur", START + hour, START + 2 * hour)]
    got = sorted(tuple(r) for r in earliest_arrivals(frame(spark, rows), START).collect())
    end = START + 2 * hour
    assert got == [("BERN", "Chur", end, ["c"]), ("Zürich", "BERN", START + hour, ["a"]), ("Zürich", "Chur", end, ["a", "c"])]
    assert earliest_arrivals(frame(spark, rows[1:2]), START).collect() == []
