"""Passengers as they were at any time, and revenue credited by what was true when it was earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.functions.expressions import money_sum
from stationmaster.operators.changes import ACCEPTED
from stationmaster.operators.ordering import carry_last, ranked, stage
from stationmaster.operators.rules import DELETE
from stationmaster.plans.feeds import PASSENGERS, ReservationTables
from stationmaster.sources import catalog

STAMP = T.TimestampNTZType()


def passenger_history(tables: ReservationTables, feed_begins: dt.datetime) -> DataFrame:
    """Write the table `passenger_history` of the same database, and return it: each version of each passenger with its period.

    The stored passenger is version 1, valid since ever.  Every applied insert or update starts a version, and
    the next applied change ends it.  A change takes effect at its time or that of an earlier change of the
    passenger, whichever is later, but not before `feed_begins`.  Only passengers with changes are sorted.
    """
    begins = F.lit(feed_begins).cast(STAMP)
    stored = tables.stored("passengers")
    columns = stored.columns
    applied = tables.outcomes(PASSENGERS).where(F.col("status") == ACCEPTED)
    starts = (F.col("sent.op") != DELETE).cast("int")
    changes = applied.select("passenger_id", "seq", F.greatest("sent.changed_at", begins).alias("at"), starts.alias("starts"), F.col("new").alias("row"))
    changed = changes.select("passenger_id").distinct()
    first = stored.join(changed, "passenger_id", "left_semi").select(
        "passenger_id", F.lit(None).cast("bigint").alias("seq"), begins.alias("at"), F.lit(1).alias("starts"), F.struct(*columns).alias("row")
    )
    events = ranked(
        first.unionByName(changes), "passenger_id", [F.col("seq").asc_nulls_first()], beside=["at"], so_far={"at": "max", "starts": "sum"}
    )
    ends = F.when(F.col("next_at").isNotNull(), F.greatest("so_far_at", "next_at"))
    rest = [c for c in columns if c != "passenger_id"]
    versions = events.where("starts = 1").select(
        "passenger_id", F.col("so_far_starts").cast("bigint").alias("version"), F.when(F.col("seq").isNotNull(), F.col("so_far_at")).alias("valid_from"),
        ends.alias("valid_to"), *[F.col(f"row.{c}").alias(c) for c in rest],
    )
    ever = F.lit(None).cast(STAMP)
    unchanged = stored.join(changed, "passenger_id", "left_anti").select(
        "passenger_id", F.lit(1).cast("bigint").alias("version"), ever.alias("valid_from"), ever.alias("valid_to"), *rest
    )
    catalog.publish(tables.spark, tables.db, "passenger_history", unchanged.unionByName(versions))
    return tables.stored("passenger_history")


def train_revenue_when_booked(t: DataFrame, b: DataFrame, history: DataFrame) -> DataFrame:
    """Bookings and revenue per train, by the train that the passenger had when booking and by the present one.

    Only dated bookings of passengers with several versions look for the version of their time: they are
    sorted in among the versions, and each takes the last one before it.  All others count by passenger.
    """
    now = history.where("valid_to is null").select("passenger_id", F.col("train_id").alias("now"))
    several = history.where("valid_from is not null or valid_to is not null").select("passenger_id").distinct().withColumn("several", F.lit(True))
    undated = F.col("booking_date").isNull()
    per_passenger = b.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("n"), money_sum("total_amount").alias("amount"),
        F.count(F.when(undated, 1)).alias("undated_n"), money_sum(F.when(undated, F.col("total_amount"))).alias("undated_amount"),
    )
    counted = per_passenger.join(now, "passenger_id").join(several, "passenger_id", "left").groupBy(F.col("now").alias("train_id")).agg(
        F.sum("n").alias("bookings_now"),
        F.sum("amount").alias("revenue_now"),
        F.sum(F.when(F.col("several"), F.col("undated_n")).otherwise(F.col("n"))).alias("bookings_then"),
        F.sum(F.when(F.col("several"), F.col("undated_amount")).otherwise(F.col("amount"))).alias("revenue_then"),
    )
    starts = history.join(several, "passenger_id", "left_semi").select(
        "passenger_id", F.col("valid_from").alias("at"), "version", F.lit(None).cast("bigint").alias("booking_no"),
        F.lit(None).cast("decimal(10,2)").alias("total_amount"), F.struct("valid_to", "train_id").alias("valid"),
    )
    dated = b.where(~undated).join(several, "passenger_id", "left_semi").select(
        "passenger_id", F.col("booking_date").alias("at"), F.lit(None).cast("bigint").alias("version"), "booking_no", "total_amount",
        F.lit(None).cast(starts.schema["valid"].dataType).alias("valid"),
    )
    order = [F.col("passenger_id").asc(), F.col("at").asc_nulls_first(), F.col("version").asc_nulls_last(), F.col("booking_no").asc()]
    found = carry_last(stage(starts.unionByName(dated), order), "passenger_id", {"then": F.col("valid")})
    by_time = found.where("version is null and (then.valid_to is null or at < then.valid_to)").groupBy(F.col("then.train_id").alias("train_id")).agg(
        F.count(F.lit(1)).alias("bookings_then"), money_sum("total_amount").alias("revenue_then")
    )
    totals = counted.unionByName(by_time, allowMissingColumns=True).groupBy("train_id").agg(
        *[F.sum(c).alias(c) for c in ("bookings_then", "revenue_then", "bookings_now", "revenue_now")]
    )
    zero = F.lit(0)
    return t.select("train_id", "train_name").join(totals, "train_id", "left").select(
        "train_id", "train_name",
        *[F.coalesce(f"{x}_{y}", zero).cast(kind).alias(f"{x}_{y}") for y in ("then", "now") for x, kind in (("bookings", "bigint"), ("revenue", "decimal(20,2)"))],
    )
