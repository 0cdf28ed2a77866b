"""Passenger, train, retail, quality, customer and ranking reports against DuckDB restatements."""

import pytest
from stationmaster.plans import passengers, quality, retail


def test_search_values_stay_literals(spark, data_root):
    from stationmaster.sources.tables import read_tables

    b, p, t = read_tables(spark, data_root, "bookings", "passengers", "trains")
    # Made-up criteria for the test: text that would change a query built by concatenation.
    hostile = passengers.search_passengers(b, p, t, {"last_name": "x' OR '1'='1", "min_age": None})
    assert hostile.count() == 0
    everyone = passengers.search_passengers(b, p, t, {})
    per_passenger = b.join(p.select("passenger_id"), "passenger_id").count()
    without = p.join(b.select("passenger_id").distinct(), "passenger_id", "left_anti").count()
    assert everyone.count() == per_passenger + without
