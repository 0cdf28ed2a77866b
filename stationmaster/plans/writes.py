"""Write jobs: loading raw core tables through the insert rules, and renaming passenger ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationmaster import schemas
from stationmaster.operators import rules
from stationmaster.operators.rules import UPDATE
from stationmaster.sources.catalog import load_tables

ACCEPTED_OUTCOME = "accepted"
PLACEHOLDER_OUTCOME = "placeholder"


def _key_reason(df: DataFrame, key: str) -> DataFrame:
    """Reject rows whose key is NULL or occurs more than once in the batch.

    Only the key column is shuffled to find repeated keys; that (normally
    tiny) set is materialized once and joined back, so the rows themselves
    are never copied before they are written.
    """
    dup = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select(key)
        .withColumn("_dup", F.lit(True))
        .checkpoint(eager=True)
    )
    flagged = df.join(dup, key, "left")
    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col(key).isNull(), F.lit("missing key"))
        .when(F.col("_dup"), F.lit(rules.DUPLICATE_KEY))
    )
    return flagged.withColumn("reject_reason", reason).drop("_dup")


def ingest_core_tables(
    spark: SparkSession, db: str, location: str, trains: DataFrame, passengers: DataFrame, bookings: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Load raw rows into a new database as inserts: derive, validate, add placeholders, quarantine rejects.

    Returns one row per (table_name, outcome) with the row count.
    """
    t = trains.withColumn("length_of_travel", rules.travel_time()).withColumn("reject_reason", rules.train_reason())
    t = _key_reason(t, "train_id")
    t_ok = t.where(F.col("reject_reason").isNull()).drop("reject_reason")

    p = passengers.withColumn("passenger_age", rules.derived_age(as_of)).withColumn(
        "reject_reason", rules.passenger_reason(as_of)
    )
    p = _key_reason(p, "passenger_id")
    p_ok = p.where(F.col("reject_reason").isNull()).drop("reject_reason")
    t_new = rules.placeholders(p_ok, "train_id", t_ok, "train_id", schemas.TRAINS)

    b = bookings.withColumn("reject_reason", rules.booking_reason())
    b = _key_reason(b, "booking_no")
    b_ok = b.where(F.col("reject_reason").isNull()).drop("reject_reason")
    p_new = rules.placeholders(b_ok, "passenger_id", p_ok, "passenger_id", schemas.PASSENGERS)

    t_new = t_new.checkpoint(eager=True)
    p_new = p_new.checkpoint(eager=True)
    load_tables(
        spark, db, location,
        {
            "trains": t_ok.unionByName(t_new),
            "passengers": p_ok.unionByName(p_new),
            "bookings": b_ok,
            "trains_rejects": t.where(F.col("reject_reason").isNotNull()),
            "passengers_rejects": p.where(F.col("reject_reason").isNotNull()),
            "bookings_rejects": b.where(F.col("reject_reason").isNotNull()),
        },
    )

    def outcomes(df: DataFrame, name: str, extra: DataFrame) -> DataFrame:
        main = df.groupBy(F.coalesce("reject_reason", F.lit(ACCEPTED_OUTCOME)).alias("outcome")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        ph = extra.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(PLACEHOLDER_OUTCOME).alias("outcome"), "row_count"
        ).where("row_count > 0")
        return main.unionByName(ph).select(F.lit(name).alias("table_name"), "outcome", "row_count")

    return (
        outcomes(t, "trains", t_new)
        .unionByName(outcomes(p, "passengers", p_new))
        .unionByName(outcomes(b, "bookings", b.limit(0)))
    )


def key_renames(accepted_changes: DataFrame, column: str = "passenger_id") -> DataFrame:
    """(old, new) id pairs of accepted updates that move a booking from one non-NULL id to another."""
    old, new = F.col(f"_old.{column}"), F.col(f"_new.{column}")
    return accepted_changes.where((F.col("op") == UPDATE) & old.isNotNull() & new.isNotNull() & (old != new)).select(
        "seq", old.alias("old_id"), new.alias("new_id")
    )


def propagate_key_changes(parents: DataFrame, key: str, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename parent ids along (old_id, new_id) pairs instead of adding placeholders.

    A pair can apply if its old id exists and its new id does not.  Of these the earliest by seq applies and
    rules out all others with either of its ids, then the earliest of the rest, and so on; pairs that are
    the earliest for both of their ids are settled together.  Returns (renamed parents, conflicts with a reason).
    """
    keys = parents.select(F.col(key).alias("id"), F.lit(True).alias("found"))
    pairs = renames.groupBy("old_id", "new_id").agg(F.min("seq").alias("seq"))
    for side in ("old", "new"):
        pairs = pairs.join(keys.select(F.col("id").alias(f"{side}_id"), F.col("found").alias(f"_{side}")), f"{side}_id", "left")
    reason = F.when(F.col("_old").isNull(), "old id missing").when(F.col("_new"), "new id exists")
    pairs = pairs.select("seq", "old_id", "new_id", reason.alias("reason")).checkpoint()
    left = pairs.where("reason is null").drop("reason")
    applied = left.where(F.lit(False))
    while not left.isEmpty():
        first = left
        for side in ("old_id", "new_id"):
            first = first.join(left.groupBy(side).agg(F.min("seq").alias(f"_{side}")), side)
        first = first.where("seq = _old_id and seq = _new_id").select("seq", "old_id", "new_id").checkpoint()
        applied = applied.unionByName(first)
        left = left.join(first.select("old_id"), "old_id", "left_anti").join(first.select("new_id"), "new_id", "left_anti").checkpoint()
    good = applied.select(F.col("old_id").alias(key), F.col("new_id").alias("_renamed"))
    renamed = parents.join(good, key, "left").withColumn(key, F.coalesce("_renamed", key)).select(*parents.columns)
    conflicts = pairs.join(applied.select("seq"), "seq", "left_anti")
    return renamed, conflicts.withColumn("reason", F.coalesce("reason", F.lit("id taken by an earlier rename")))
