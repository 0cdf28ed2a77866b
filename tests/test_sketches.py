"""Approximate queries stay within their stated error bounds against exact answers."""

from pyspark.sql import functions as F

from stationmaster import jobs
from stationmaster.sources.tables import read_table


def test_distinct_passengers_per_day_within_five_percent(spark, data_root):
    got = {r.booking_date: r.unique_passengers for r in jobs.daily_unique_passengers_approx(spark, data_root).collect()}
    exact = {
        r.d: r.n
        for r in read_table(spark, data_root, "bookings")
        .groupBy(F.to_date("booking_date").alias("d"))
        .agg(F.count_distinct("passenger_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n), (day, got[day], n)


def test_quantiles_within_rank_error(spark, data_root):
    amounts = sorted(
        r.total_amount for r in read_table(spark, data_root, "bookings").where("total_amount IS NOT NULL").collect()
    )
    m = len(amounts)
    rows = sorted(jobs.amount_quantiles_approx(spark, data_root).collect(), key=lambda r: r.quantile)
    assert [r.quantile for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    values = [r.value for r in rows]
    assert values == sorted(values)
    for r in rows:
        below = sum(1 for a in amounts if a < r.value)
        at_most = sum(1 for a in amounts if a <= r.value)
        assert below <= (r.quantile + 0.001) * m and at_most >= (r.quantile - 0.001) * m
