"""Journey search over the timetable: where one can get to from each station, and when at the earliest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.functions.expressions import ci_ai
from stationmaster.operators.hierarchy import walk_tree

#: Trains leaving one station are dealt to this many join keys, so the busiest station fills no single task.
SLICES = 16


def timetable(t: DataFrame, start: dt.datetime) -> DataFrame:
    """The trains that run from `start` on: train_id, origin and target station, departure, arrival.

    A train without a station or time, or that doesn't arrive after it leaves, does not run.  Stations are
    equal ignoring case and accents, and are spelled by the smallest spelling of all trains.
    """
    spellings = t.select(F.explode(F.array("first_station", "last_station")).alias("as_given")).dropna().distinct()
    same = Window.partitionBy(ci_ai("as_given"))
    names = spellings.select("as_given", F.min("as_given").over(same).alias("name")).checkpoint()
    since = F.lit(start).cast(T.TimestampNTZType())
    runs = t.where((F.col("departure_time") >= since) & (F.col("arrival_time") > F.col("departure_time")))
    return (
        runs.join(names.select(F.col("as_given").alias("first_station"), F.col("name").alias("leaves")), "first_station")
        .join(names.select(F.col("as_given").alias("last_station"), F.col("name").alias("reaches")), "last_station")
        .where("leaves != reaches")
        .select("train_id", "leaves", "reaches", F.col("departure_time").alias("departs"), F.col("arrival_time").alias("arrives"))
    )


def earliest_arrivals(t: DataFrame, start: dt.datetime) -> DataFrame:
    """For every pair of stations, the earliest arrival of a traveller who is at the first one at `start`.

    Each round lets travellers board at the stations they have just reached, or reached earlier than known
    before.  Then only trains leaving between the new and the old time are new to them, so over all rounds
    a traveller boards each train once at most.  The trains of a journey are found afterwards, from the last back.
    """
    trains = timetable(t, start).checkpoint()
    sliced = trains.withColumn("slice", F.pmod(F.xxhash64("train_id"), F.lit(SLICES)))
    slices = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SLICES - 1).cast("bigint"))).alias("slice")
    stamp = T.TimestampNTZType()
    known = trains.select(F.col("leaves").alias("origin")).distinct().select(
        "origin", F.col("origin").alias("station"), F.lit(start).cast(stamp).alias("at"), F.lit(None).cast(stamp).alias("was"), F.lit(True).alias("new")
    )
    while not known.where("new").isEmpty():
        boarding = known.where("new").select("origin", F.col("station").alias("leaves"), "at", "was", slices)
        found = (
            boarding.join(sliced, ["leaves", "slice"])
            .where("departs >= at and (was is null or departs < was)")
            .groupBy("origin", F.col("reaches").alias("station"))
            .agg(F.min("arrives").alias("found"))
        )
        sooner = F.col("found").isNotNull() & (F.col("at").isNull() | (F.col("found") < F.col("at")))
        known = (
            known.select("origin", "station", "at")
            .join(found, ["origin", "station"], "full")
            .select("origin", "station", F.least("at", "found").alias("at"), F.col("at").alias("was"), sooner.alias("new"))
            .checkpoint()
        )
    reached = known.select("origin", "station", "at")
    boarded = reached.select("origin", F.col("station").alias("leaves"), F.col("at").alias("ready"))
    last_trains = (
        reached.where("origin != station")
        .join(trains, (F.col("station") == F.col("reaches")) & (F.col("at") == F.col("arrives")))
        .join(boarded, ["origin", "leaves"])
        .where("ready <= departs")
        .groupBy("origin", "station", "at")
        .agg(F.min(F.struct("train_id", "leaves")).alias("last"))
    )
    # Encoded ids hold no space, so the joined text can be taken apart again.
    steps = last_trains.select(
        F.struct("origin", "station").alias("node"),
        F.when(F.col("last.leaves") != F.col("origin"), F.struct("origin", F.col("last.leaves").alias("station"))).alias("before"),
        F.base64(F.encode("last.train_id", "UTF-8")).alias("train"),
        "at",
    )
    journeys = walk_tree(steps, "node", "before", "train", separator=" ")
    return journeys.select(
        "node.origin",
        F.col("node.station").alias("destination"),
        F.col("at").alias("arrival_time"),
        F.transform(F.split("path", " "), lambda x: F.decode(F.unbase64(x), "UTF-8")).alias("train_ids"),
    )
