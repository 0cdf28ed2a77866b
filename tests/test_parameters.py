"""Report parameters other than the defaults: period grains, flipped RFM tiles, the dashboard bundle."""

import datetime as dt

import pytest

from stationmaster.plans import quality
from stationmaster.sources.tables import read_tables

WEEK_SQL = """
SELECT strftime(booking_date, '%Y') || '-W' || strftime(booking_date, '%U') AS period, count(*) AS bookings_count
FROM bookings WHERE CAST(booking_date AS DATE) BETWEEN DATE '2023-12-25' AND DATE '2024-03-10' GROUP BY 1
"""

DAY_SQL = """
SELECT strftime(booking_date, '%Y-%m-%d') AS period, count(*) AS bookings_count
FROM bookings WHERE CAST(booking_date AS DATE) BETWEEN DATE '2024-02-20' AND DATE '2024-03-05' GROUP BY 1
"""

YEAR_SQL = "SELECT strftime(booking_date, '%Y') AS period, count(*) AS bookings_count FROM bookings WHERE CAST(booking_date AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2031-12-31' GROUP BY 1"


def test_dashboard_bundle(spark, data_root):
    b, p, t = read_tables(spark, data_root, "bookings", "passengers", "trains")
    parts = quality.dashboard(b, p, t, dt.datetime(2025, 7, 1))
    assert set(parts) == {"totals", "monthly", "top_trains"}
    assert parts["totals"].count() == 5 and parts["top_trains"].count() == 10
