"""Lead times, retention, forecast, restored bookings and merged passengers on small made-up tables."""

import datetime as dt
import statistics
from collections import Counter
from decimal import Decimal

import pytest

from stationmaster import jobs, schemas
from stationmaster.plans import passengers, planning, repairs
from stationmaster.sources.tables import read_table


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def people(spark):
    born = dt.date(1990, 1, 2)
    rows = [("AAAAA", "Adéla", "Nová", born, 30, "T1"), ("BBBBB", "ADELA", "nova", born, 31, "T2"), ("CCCCC", "adela", None, born, 32, None),
            ("DDDDD", "Eva", "Nova", born, 33, "T9")]
    return spark.createDataFrame(rows, schemas.PASSENGERS)


@pytest.fixture(scope="module")
def booked(spark):
    rows = [(1, "AAAAA", day("2024-01-10"), Decimal("10.00")), (2, "AAAAA", day("2024-01-20"), None), (3, "BBBBB", day("2024-03-01"), Decimal("5.50")),
            (4, "CCCCC", None, Decimal("1.00")), (5, "ZZZZZ", day("2024-01-01"), Decimal("2.00")), (6, None, day("2024-02-01"), None)]
    return spark.createDataFrame(rows, schemas.BOOKINGS)


def test_lead_times(spark, people, booked):
    trains = [("T1", "a", "Express", None, None, day("2024-01-15T10:00"), None, None), ("T2", "b", "EXPRESS", None, None, day("2024-03-11"), None, None)]
    t = spark.createDataFrame(trains, schemas.TRAINS)
    got = {(r.train_type, r.timing): tuple(r)[2:] for r in planning.booking_lead_times(booked, people, t).collect()}
    assert got == {
        ("EXPRESS", "before departure"): (2, 5, 5, 5, 10, 10, 10, Decimal("7.5000")),
        ("EXPRESS", "after departure"): (1, -5, None, -5, -5, -5, -5, Decimal("-5.0000")),
        (None, "unknown"): (3, *[None] * 7),
    }


def test_retention(people, booked):
    more = booked.unionByName(booked.where("booking_no = 3").selectExpr("9L as booking_no", "'AAAAA' as passenger_id", "booking_date", "total_amount"))
    got = sorted(tuple(r) for r in planning.cohort_retention(more, people).collect())
    assert got == [("2024-01", 0, 1, 1, Decimal("100.00")), ("2024-01", 2, 1, 1, Decimal("100.00")), ("2024-03", 0, 1, 1, Decimal("100.00"))]


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    start = dt.date(2025, 6, 1)
    actual = Counter(r[0].date() for r in read_table(spark, data_root, "bookings").where("booking_date is not null").select("booking_date").collect())
    forecast = {r.forecast_date: r.bookings_forecast for r in jobs.booking_forecast(spark, data_root).collect()}
    days = [start + dt.timedelta(days=i) for i in range(30)]
    assert sorted(forecast) == days
    plain = statistics.mean(abs(actual[d] - actual[start - dt.timedelta(days=7 - i % 7)]) for i, d in enumerate(days))
    assert statistics.mean(abs(actual[d] - forecast[d]) for d in days) <= plain


def test_restored_bookings(spark, booked):
    image = '{"Passenger_id": "OLD01", "Booking_date": "2023-05-01 08:00:00.000000", "Total_amount": 7.50}'
    changes = [(1, "UPDATE", "2", image, "2024-01-01"), (2, "INSERT", "1", None, "2024-06-02"), (3, "UPDATE", "3", image, None),
               (4, "DELETE", "3", None, "2024-06-03"), (5, "DELETE", "77", '{"Passenger_id": null}', "2024-06-03")]
    rows = [(i, "BOOKINGS", op, key, old, None, None, at and day(at), None, None) for i, op, key, old, at in changes]
    audit = spark.createDataFrame(rows, schemas.AUDIT_LOG)
    got = {r.booking_no: tuple(r)[1:] for r in repairs.restore_bookings(spark, *jobs.new_database(spark, "restore-test"), booked, audit, day("2024-06-01")).collect()}
    expected = {r.booking_no: tuple(r)[1:] for r in booked.collect() if r.booking_no != 1}
    assert got == expected | {3: ("OLD01", day("2023-05-01T08:00"), Decimal("7.50")), 77: (None, None, None)}
    untouched = repairs.restore_bookings(spark, *jobs.new_database(spark, "restore-test"), booked, audit.limit(0), day("2024-06-01"))
    assert sorted(untouched.collect(), key=lambda r: r.booking_no) == booked.orderBy("booking_no").collect()


def test_merged_passengers(spark, people, booked):
    db, location = jobs.new_database(spark, "merge-test")
    got = {r.passenger_id: (r.merged_ids, r.total_bookings, r.total_revenue) for r in repairs.merge_duplicate_passengers(spark, db, location, people, booked).collect()}
    assert got == {"AAAAA": (2, 3, Decimal("15.50")), "CCCCC": (1, 1, Decimal("1.00")), "DDDDD": (1, 0, None)}
    assert spark.table(f"{db}.bookings").count() == booked.count()
    assert [tuple(r) for r in spark.table(f"{db}.merged_passengers").collect()] == [("BBBBB", "AAAAA")]


@pytest.mark.parametrize("text,found", [("adela", 3), ("adel_", 3), ("%ÁDELA", 3), ("a%a", 3), ("adela_", 0), ("\\", 0)])
def test_search_ignores_accents_beside_wildcards(spark, people, booked, text, found):
    trains = spark.createDataFrame([], schemas.TRAINS)
    rows = passengers.search_passengers(booked, people, trains, {"first_name": text}).select("passenger_id").distinct()
    assert rows.count() == found
