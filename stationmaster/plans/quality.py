"""Data-quality, orphan and integrity reports, and dashboard headline figures.

Each table is scanned once: all counts of a table come from one aggregate
with `count_if`, and the results are unpivoted into rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.functions.expressions import exact_mean


def _rows(df: DataFrame, names: list[tuple[str, str]], label: str = "issue_type", value: str = "count") -> DataFrame:
    """Unpivot a one-row frame of counts into (label, value) rows."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(text).alias(label), F.col(c).cast("bigint").alias(value)) for c, text in names])
        ).alias("_r")
    ).select("_r.*")


def table_counts(b: DataFrame, p: DataFrame, t: DataFrame) -> DataFrame:
    """Booking rows, passenger rows and distinct train ids, in one row."""
    return b.agg(F.count(F.lit(1)).alias("booking_rows")).select(
        "booking_rows",
        p.agg(F.count(F.lit(1))).scalar().alias("passenger_rows"),
        t.agg(F.count_distinct("train_id")).scalar().alias("distinct_trains"),
    )


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM bookings) AS booking_rows, (SELECT count(*) FROM passengers) AS passenger_rows,
       (SELECT count(DISTINCT train_id) FROM trains) AS distinct_trains
"""


def _unmatched_bookings(b: DataFrame, p: DataFrame) -> DataFrame:
    """Booking rows whose passenger_id is NULL or unknown, counted per id first."""
    per_id = b.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_id.join(p.select("passenger_id"), "passenger_id", "left_anti").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("n")
    )


def orphan_report(b: DataFrame, p: DataFrame, t: DataFrame) -> DataFrame:
    """Passengers without bookings, bookings without passengers, passengers without trains."""
    booked = b.select("passenger_id").where(F.col("passenger_id").isNotNull()).distinct()
    no_bookings = p.join(booked, "passenger_id", "left_anti").agg(F.count(F.lit(1)).alias("a"))
    no_passenger = _unmatched_bookings(b, p).select("n").scalar()
    no_train = p.join(t.select("train_id"), "train_id", "left_anti").agg(F.count(F.lit(1))).scalar()
    one = no_bookings.select("a", no_passenger.alias("b"), no_train.alias("c"))
    return _rows(
        one,
        [
            ("a", "Passengers without bookings"),
            ("b", "Bookings without passengers"),
            ("c", "Passengers without trains"),
        ],
    )


ORPHAN_REPORT_SQL = """
SELECT 'Passengers without bookings' AS issue_type, count(*) AS count FROM passengers p
  WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.passenger_id = p.passenger_id)
UNION ALL SELECT 'Bookings without passengers', count(*) FROM bookings b
  WHERE NOT EXISTS (SELECT 1 FROM passengers p WHERE b.passenger_id = p.passenger_id)
UNION ALL SELECT 'Passengers without trains', count(*) FROM passengers p
  WHERE NOT EXISTS (SELECT 1 FROM trains t WHERE t.train_id = p.train_id)
"""


def data_quality_report(b: DataFrame, p: DataFrame, t: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Nine PASS/FAIL/INFO checks as of an instant; a NULL tested value is not counted."""
    now = F.lit(as_of).cast(T.TimestampNTZType())
    today = F.lit(as_of.date())
    bq = b.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("passenger_id").isNull()).alias("null_pid"),
        F.count_if(F.col("total_amount") < 0).alias("negative"),
        F.count_if(F.col("booking_date") > now).alias("future"),
    )
    pq = p.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if((F.col("passenger_age") < 0) | (F.col("passenger_age") > 150)).alias("bad_age"),
        F.count_if(F.col("passenger_dob") > today).alias("future_dob"),
    )
    tq = t.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("arrival_time") < F.col("departure_time")).alias("bad_times"),
    )

    def rows(df: DataFrame, table: str, names):
        return _rows(df, names, "check_type", "check_result").select(
            F.lit(table).alias("table_name"), "check_type", "check_result"
        )

    out = (
        rows(
            bq,
            "BOOKINGS",
            [
                ("total", "Total Records"),
                ("null_pid", "NULL Passenger_id"),
                ("negative", "Invalid Total_amount (negative)"),
                ("future", "Future Booking Dates"),
            ],
        )
        .unionByName(
            rows(
                pq,
                "PASSENGERS",
                [
                    ("total", "Total Records"),
                    ("bad_age", "Invalid Age (negative or > 150)"),
                    ("future_dob", "Future Birth Dates"),
                ],
            )
        )
        .unionByName(
            rows(
                tq,
                "TRAINS",
                [("total", "Total Records"), ("bad_times", "Invalid Travel Times (arrival before departure)")],
            )
        )
    )
    status = (
        F.when(F.col("check_type") == "Total Records", "INFO")
        .when(F.col("check_result") == 0, "PASS")
        .otherwise("FAIL")
    )
    return out.withColumn("status", status).orderBy("table_name", "check_type")


DATA_QUALITY_REPORT_SQL = """
WITH c AS (
SELECT 'BOOKINGS' AS table_name, 'Total Records' AS check_type, count(*) AS check_result FROM bookings
UNION ALL SELECT 'BOOKINGS', 'NULL Passenger_id', count(*) FILTER (WHERE passenger_id IS NULL) FROM bookings
UNION ALL SELECT 'BOOKINGS', 'Invalid Total_amount (negative)', count(*) FILTER (WHERE total_amount < 0) FROM bookings
UNION ALL SELECT 'BOOKINGS', 'Future Booking Dates', count(*) FILTER (WHERE booking_date > TIMESTAMP '2025-07-01 00:00:00') FROM bookings
UNION ALL SELECT 'PASSENGERS', 'Total Records', count(*) FROM passengers
UNION ALL SELECT 'PASSENGERS', 'Invalid Age (negative or > 150)', count(*) FILTER (WHERE passenger_age < 0 OR passenger_age > 150) FROM passengers
UNION ALL SELECT 'PASSENGERS', 'Future Birth Dates', count(*) FILTER (WHERE passenger_dob > DATE '2025-07-01') FROM passengers
UNION ALL SELECT 'TRAINS', 'Total Records', count(*) FROM trains
UNION ALL SELECT 'TRAINS', 'Invalid Travel Times (arrival before departure)', count(*) FILTER (WHERE arrival_time < departure_time) FROM trains)
SELECT *, CASE WHEN check_type = 'Total Records' THEN 'INFO' WHEN check_result = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c ORDER BY table_name, check_type
"""


def integrity_report(b: DataFrame, p: DataFrame, t: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Orphaned bookings and passengers, invalid ages, future bookings, negative amounts."""
    now = F.lit(as_of).cast(T.TimestampNTZType())
    orphan_b = _unmatched_bookings(b, p).select("n").scalar()
    orphan_p = p.join(t.select("train_id"), "train_id", "left_anti").agg(F.count(F.lit(1))).scalar()
    ages = p.agg(F.count_if((F.col("passenger_age") < 0) | (F.col("passenger_age") > 150))).scalar()
    bq = b.agg(
        F.count_if(F.col("booking_date") > now).alias("future"),
        F.count_if(F.col("total_amount") < 0).alias("neg"),
    )
    one = bq.select(orphan_b.alias("ob"), orphan_p.alias("op"), ages.alias("age"), "future", "neg")
    return _rows(
        one,
        [
            ("ob", "Orphaned Bookings"),
            ("op", "Orphaned Passengers"),
            ("age", "Invalid Ages"),
            ("future", "Future Bookings"),
            ("neg", "Negative Amounts"),
        ],
    )


INTEGRITY_REPORT_SQL = """
SELECT 'Orphaned Bookings' AS issue_type, count(*) AS count FROM bookings b
  WHERE NOT EXISTS (SELECT 1 FROM passengers p WHERE b.passenger_id = p.passenger_id)
UNION ALL SELECT 'Orphaned Passengers', count(*) FROM passengers p
  WHERE NOT EXISTS (SELECT 1 FROM trains t WHERE t.train_id = p.train_id)
UNION ALL SELECT 'Invalid Ages', count(*) FROM passengers WHERE passenger_age < 0 OR passenger_age > 150
UNION ALL SELECT 'Future Bookings', count(*) FROM bookings WHERE booking_date > TIMESTAMP '2025-07-01 00:00:00'
UNION ALL SELECT 'Negative Amounts', count(*) FROM bookings WHERE total_amount < 0
"""


def dashboard_totals(b: DataFrame, p: DataFrame, t: DataFrame) -> DataFrame:
    """Headline figures as (metric, value, type), every value in one exact decimal type."""
    d = T.DecimalType(38, 6)
    bq = b.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("s"),
        exact_mean("total_amount", 6, 38).alias("m"),
    )
    one = bq.select(
        "n",
        "s",
        "m",
        p.agg(F.count_distinct("passenger_id")).scalar().alias("np"),
        t.agg(F.count_distinct("train_id")).scalar().alias("nt"),
    )
    items = [
        ("Total Bookings", "n", "count"),
        ("Total Revenue", "s", "currency"),
        ("Average Booking Value", "m", "currency"),
        ("Total Passengers", "np", "count"),
        ("Active Trains", "nt", "count"),
    ]
    return one.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(c).cast(d).alias("value"), F.lit(k).alias("type"))
                    for m, c, k in items
                ]
            )
        ).alias("_r")
    ).select("_r.*")


DASHBOARD_TOTALS_SQL = """
SELECT 'Total Bookings' AS metric, count(*)::DECIMAL(38,6) AS value, 'count' AS type FROM bookings
UNION ALL SELECT 'Total Revenue', sum(total_amount)::DECIMAL(38,6), 'currency' FROM bookings
UNION ALL SELECT 'Average Booking Value',
  ((sign(sum((total_amount*100)::BIGINT)) * ((2 * abs(sum((total_amount*100)::BIGINT))::HUGEINT * 10000 + count(total_amount))
    // (2 * count(total_amount))))::DECIMAL(38,0) * 0.000001)::DECIMAL(38,6), 'currency' FROM bookings
UNION ALL SELECT 'Total Passengers', count(DISTINCT passenger_id)::DECIMAL(38,6), 'count' FROM passengers
UNION ALL SELECT 'Active Trains', count(DISTINCT train_id)::DECIMAL(38,6), 'count' FROM trains
"""


def duplicate_passengers(p: DataFrame) -> DataFrame:
    """Passengers sharing first name, last name (ignoring case and accents) and birth date with another id.

    One row per passenger in such a group, with the group's smallest id and
    its size.  Groups are found with an aggregate joined back on the group
    key, so no group's members are ever collected together.
    """
    from stationmaster.functions.expressions import ci_ai

    keyed = p.where(
        F.col("passenger_fname").isNotNull() & F.col("passenger_lname").isNotNull() & F.col("passenger_dob").isNotNull()
    ).select(
        "passenger_id",
        "passenger_fname",
        "passenger_lname",
        "passenger_dob",
        ci_ai("passenger_fname").alias("_f"),
        ci_ai("passenger_lname").alias("_l"),
    )
    groups = (
        keyed.groupBy("_f", "_l", "passenger_dob")
        .agg(F.min("passenger_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    return keyed.join(groups, ["_f", "_l", "passenger_dob"]).select(
        "passenger_id", "passenger_fname", "passenger_lname", "passenger_dob", "group_id", "group_size"
    )


DUPLICATE_PASSENGERS_SQL = """
WITH k AS (SELECT *, lower(strip_accents(passenger_fname)) AS f, lower(strip_accents(passenger_lname)) AS l
           FROM passengers WHERE passenger_fname IS NOT NULL AND passenger_lname IS NOT NULL AND passenger_dob IS NOT NULL),
g AS (SELECT f, l, passenger_dob, min(passenger_id) AS group_id, count(*) AS group_size FROM k
      GROUP BY 1, 2, 3 HAVING count(*) > 1)
SELECT k.passenger_id, k.passenger_fname, k.passenger_lname, k.passenger_dob, g.group_id, g.group_size
FROM k JOIN g ON k.f = g.f AND k.l = g.l AND k.passenger_dob = g.passenger_dob
"""


def stale_passenger_ages(p: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Passengers whose stored age differs from current year minus birth year (a missing age counts)."""
    derived = (F.lit(as_of.year) - F.year("passenger_dob")).cast("int")
    return p.where(F.col("passenger_dob").isNotNull() & ~F.col("passenger_age").eqNullSafe(derived)).select(
        "passenger_id", "passenger_dob", "passenger_age", derived.alias("derived_age")
    )


STALE_PASSENGER_AGES_SQL = """
SELECT passenger_id, passenger_dob, passenger_age, (2025 - year(passenger_dob))::INT AS derived_age FROM passengers
WHERE passenger_dob IS NOT NULL AND passenger_age IS DISTINCT FROM (2025 - year(passenger_dob))::INT
"""


def stale_travel_lengths(t: DataFrame) -> DataFrame:
    """Trains whose stored duration differs from arrival minus departure (a missing duration counts)."""
    derived = F.timestamp_diff("SECOND", F.col("departure_time"), F.col("arrival_time"))
    return t.where(derived.isNotNull() & ~F.col("length_of_travel").eqNullSafe(derived)).select(
        "train_id", "departure_time", "arrival_time", "length_of_travel", derived.alias("derived_seconds")
    )


STALE_TRAVEL_LENGTHS_SQL = """
SELECT train_id, departure_time, arrival_time, length_of_travel,
       date_diff('second', departure_time, arrival_time)::BIGINT AS derived_seconds
FROM trains WHERE departure_time IS NOT NULL AND arrival_time IS NOT NULL
  AND length_of_travel IS DISTINCT FROM date_diff('second', departure_time, arrival_time)
"""


def dashboard(b: DataFrame, p: DataFrame, t: DataFrame, as_of: dt.datetime, months: int = 12, k: int = 10) -> dict:
    """The dashboard's three results: headline totals, recent months and top trains."""
    from stationmaster.plans.revenue import dashboard_monthly
    from stationmaster.plans.trains import dashboard_top_trains

    return {
        "totals": dashboard_totals(b, p, t),
        "monthly": dashboard_monthly(b, as_of, months),
        "top_trains": dashboard_top_trains(b, p, t, k),
    }


def audit_activity(audit: DataFrame) -> DataFrame:
    """Audit rows per day of change, operation type and changing user (NULLs form their own groups)."""
    return (
        audit.groupBy(F.to_date("changed_at").alias("change_date"), "operation_type", "changed_by")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("record_id").alias("records"))
        .orderBy(F.col("change_date").asc_nulls_first(), "operation_type", F.col("changed_by").asc_nulls_first())
    )


AUDIT_ACTIVITY_SQL = """
SELECT CAST(changed_at AS DATE) AS change_date, operation_type, changed_by, count(*) AS changes,
       count(DISTINCT record_id) AS records
FROM audit_log GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2, 3 NULLS FIRST
"""
