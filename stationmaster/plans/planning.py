"""Reports for planning: how early passengers book, how many come back, and what to expect next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.functions.expressions import ci_ai, rounded_ratio, share_pct
from stationmaster.operators.relational import split_join

QUANTILES = {"p25_days": 25, "median_days": 50, "p75_days": 75, "p90_days": 90}


def booking_lead_times(b: DataFrame, p: DataFrame, t: DataFrame) -> DataFrame:
    """Days from booking to departure per train type, bookings made after departure kept apart.

    Bookings are counted per number of days first, so the percentiles come from one row per day.
    Bookings without a known train are what the total has beyond the matched ones.
    """
    types = t.select("train_type").distinct()
    types = types.withColumn("_type", F.min("train_type").over(Window.partitionBy(ci_ai("train_type"))))
    trains = t.select("train_id", "departure_time", "train_type").join(types, "train_type", "left")
    matched = split_join(b, p.select("passenger_id", "train_id").join(trains, "train_id"), "passenger_id")
    booked, leaves = F.col("booking_date"), F.col("departure_time")
    timing = F.when(booked.isNull() | leaves.isNull(), "unknown").when(booked > leaves, "after departure").otherwise("before departure")
    per_day = (
        matched.groupBy(F.col("_type").alias("train_type"), timing.alias("timing"), F.datediff(leaves, booked).alias("days"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    rest = b.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("string").alias("train_type"), F.lit("unknown").alias("timing"), F.lit(None).cast("int").alias("days"),
        (F.col("n") - F.coalesce(per_day.agg(F.sum("n")).scalar(), F.lit(0))).alias("n"),
    )
    group = Window.partitionBy("train_type", "timing")
    counted = per_day.unionByName(rest.where("n > 0")).withColumn("_all", F.sum("n").over(group))
    counted = counted.withColumn("_upto", F.sum("n").over(group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)))

    def at(percent: int):
        place = F.floor((F.col("_all") * F.lit(2 * percent) + F.lit(100)) / F.lit(200))
        return F.min(F.when((place > 0) & (F.col("_upto") >= place), F.col("days")))

    return counted.groupBy("train_type", "timing").agg(
        F.sum("n").alias("bookings"),
        F.min("days").alias("min_days"),
        *[at(q).alias(name) for name, q in QUANTILES.items()],
        F.max("days").alias("max_days"),
        rounded_ratio(F.sum(F.col("days") * F.col("n")), F.sum("n"), 4, 14).alias("avg_days"),
    )


def cohort_retention(b: DataFrame, p: DataFrame) -> DataFrame:
    """Of the passengers who first booked in a month, how many booked in that and each later month.

    Bookings shrink to one row per passenger and month before they meet passengers.
    """
    months = b.where("booking_date is not null").select("passenger_id", F.trunc(F.to_date("booking_date"), "month").alias("month")).distinct()
    months = months.join(p.select("passenger_id"), "passenger_id")
    months = months.withColumn("first", F.min("month").over(Window.partitionBy("passenger_id")))
    later = (F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")
    active = months.groupBy("first", later.cast("int").alias("months_since_first")).agg(F.count(F.lit(1)).alias("active_passengers"))
    # Everyone is active in the first month, so the largest count is the size.
    active = active.withColumn("cohort_size", F.max("active_passengers").over(Window.partitionBy("first")))
    return active.select(
        F.date_format("first", "yyyy-MM").alias("cohort_month"), "months_since_first", "cohort_size", "active_passengers",
        share_pct(F.col("active_passengers"), F.col("cohort_size")).alias("retention_pct"),
    )


def booking_forecast(b: DataFrame, as_of: dt.date, days: int = 30, weeks: int = 8) -> DataFrame:
    """Bookings and revenue expected on each of the `days` days from `as_of` on.

    Each day is expected to be like the mean of the same weekday in the last `weeks` weeks; days without
    bookings count as zero.  Only bookings before `as_of` are read.
    """
    since = dt.datetime.combine(as_of - dt.timedelta(weeks=weeks), dt.time())
    until = dt.datetime.combine(as_of, dt.time())
    stamp = T.TimestampNTZType()
    past = b.where((F.col("booking_date") >= F.lit(since).cast(stamp)) & (F.col("booking_date") < F.lit(until).cast(stamp)))
    usual = past.groupBy(F.dayofweek("booking_date").alias("weekday")).agg(
        (F.count(F.lit(1)) / F.lit(weeks)).alias("rows"),
        (F.sum("total_amount").cast("double") / F.lit(weeks)).alias("amount"),
    )
    ahead = b.sparkSession.range(days).select(F.date_add(F.lit(as_of), F.col("id").cast("int")).alias("forecast_date"))
    return ahead.join(usual, F.dayofweek("forecast_date") == F.col("weekday"), "left").select(
        "forecast_date",
        F.coalesce("rows", F.lit(0.0)).alias("bookings_forecast"),
        F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0)).alias("revenue_forecast"),
    )
