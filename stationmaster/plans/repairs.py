"""Repairs of the stored tables: undoing changes, and merging passengers recorded more than once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.functions.expressions import ci_ai, money_sum
from stationmaster.sources.catalog import load_tables

IMAGE = "Passenger_id string, Booking_date string, Total_amount string"


def restore_bookings(spark: SparkSession, db: str, location: str, b: DataFrame, audit_log: DataFrame, restore_at: dt.datetime) -> DataFrame:
    """Write to a new database, and return, bookings as they were at `restore_at`, undoing the later changes of the audit log.

    Changes are later if their audit id is above all those dated before `restore_at`.  The first later change
    of a booking holds the image to go back to; a booking inserted later is left out.
    """
    last = audit_log.where(F.col("changed_at") < F.lit(restore_at).cast(T.TimestampNTZType())).agg(F.max("audit_id")).scalar()
    later = audit_log.where((F.col("table_name") == "BOOKINGS") & (last.isNull() | (F.col("audit_id") > last)))
    first = later.groupBy(F.col("record_id").try_cast("bigint").alias("booking_no")).agg(
        F.min_by(F.struct("operation_type", "old_values"), "audit_id").alias("change")
    )
    old = first.where("change.operation_type != 'INSERT'").select("booking_no", F.from_json("change.old_values", IMAGE).alias("old"))
    back = old.select(
        "booking_no",
        F.col("old.Passenger_id").alias("passenger_id"),
        F.col("old.Booking_date").try_cast("timestamp_ntz").alias("booking_date"),
        F.col("old.Total_amount").try_cast("decimal(10,2)").alias("total_amount"),
    )
    load_tables(spark, db, location, {"bookings": b.join(first, "booking_no", "left_anti").unionByName(back)})
    return spark.table(f"{db}.bookings")


def merge_duplicate_passengers(spark: SparkSession, db: str, location: str, p: DataFrame, b: DataFrame) -> DataFrame:
    """Merge passengers with equal names and birth date into the one with the smallest id.

    Writes to a new database `passengers`, `bookings` with the surviving ids, and `merged_passengers` (old and surviving id).
    Returns one row per surviving passenger with the number of ids merged and the bookings' totals.
    Names are compared ignoring case and accents; a NULL in a name or the birth date matches nobody.
    """
    person = ["_first", "_last", "passenger_dob"]
    named = p.select("passenger_id", ci_ai("passenger_fname").alias("_first"), ci_ai("passenger_lname").alias("_last"), "passenger_dob")
    same = named.dropna(subset=person).groupBy(*person).agg(F.min("passenger_id").alias("surviving_id"), F.count(F.lit(1)).alias("_ids"))
    moves = named.join(same.where("_ids > 1"), person).where("passenger_id != surviving_id")
    moves = moves.select(F.col("passenger_id").alias("old_id"), "surviving_id").checkpoint()
    moved = b.join(moves, b["passenger_id"] == moves["old_id"], "left").withColumn("passenger_id", F.coalesce("surviving_id", "passenger_id"))
    load_tables(
        spark, db, location,
        {
            "passengers": p.join(moves, p["passenger_id"] == moves["old_id"], "left_anti"),
            "bookings": moved.select(b.columns),
            "merged_passengers": moves,
        },
    )
    totals = spark.table(f"{db}.bookings").groupBy("passenger_id").agg(F.count(F.lit(1)).alias("total_bookings"), money_sum("total_amount").alias("total_revenue"))
    merged = spark.table(f"{db}.merged_passengers").groupBy(F.col("surviving_id").alias("passenger_id")).agg(F.count(F.lit(1)).alias("_gone"))
    return spark.table(f"{db}.passengers").join(merged, "passenger_id", "left").join(totals, "passenger_id", "left").select(
        "passenger_id", "passenger_fname", "passenger_lname", "passenger_dob",
        (F.coalesce("_gone", F.lit(0)) + F.lit(1)).cast("bigint").alias("merged_ids"),
        F.coalesce("total_bookings", F.lit(0)).cast("bigint").alias("total_bookings"), "total_revenue",
    )
