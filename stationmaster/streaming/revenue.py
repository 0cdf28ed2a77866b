"""Revenue figures kept current while bookings, or changes of bookings, arrive as a stream.

Revenue per day comes from a streaming aggregation keyed by day.  It holds the running totals in the state store, so a
back-dated or far-future booking updates its own day whenever it arrives; no watermark is set, so nothing is
dropped as late.  The state has one row per day, however many bookings arrive.  Each micro-batch emits only
the days it changed, with absolute totals, and the newest batch of a day counts.

Revenue per train has to take back what updates and deletions undo.  So each batch adds signed differences: the
changed bookings as they are now, less the same bookings as they were before.

Both are kept in tables partitioned by batch, so a batch that runs again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationmaster.plans.feeds import BOOKINGS, ReservationTables
from stationmaster.sources import catalog
from stationmaster.streaming.changes import start

DAILY = T.StructType(
    [
        T.StructField("booking_date", T.DateType()),
        T.StructField("bookings_count", T.LongType()),
        T.StructField("daily_revenue", T.DecimalType(20, 2)),
    ]
)


TRAINS = T.StructType(
    [
        T.StructField("train_id", T.StringType()),
        T.StructField("bookings", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(20, 2)),
    ]
)


def daily_totals(bookings: DataFrame) -> DataFrame:
    """Per calendar day: rows and the sum of non-NULL amounts (NULL dates form one day)."""
    return bookings.groupBy(F.to_date("booking_date").alias("booking_date")).agg(
        F.count(F.lit(1)).alias("bookings_count"), F.sum("total_amount").cast(T.DecimalType(20, 2)).alias("daily_revenue")
    )


def stream_daily_revenue(bookings: DataFrame, db: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the streaming daily aggregate into the table `daily_revenue` of an existing database."""
    catalog.create_batches(bookings.sparkSession, db, "daily_revenue", DAILY)

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        catalog.write_batch(changed, f"{db}.daily_revenue", batch_id)

    writer = daily_totals(bookings).writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_revenue(spark: SparkSession, db: str) -> DataFrame:
    totals = F.max_by(F.struct("bookings_count", "daily_revenue"), "batch").alias("_t")
    return spark.table(f"{db}.daily_revenue").groupBy("booking_date").agg(totals).select("booking_date", "_t.*")


def _by_train(stored: ReservationTables, rows: DataFrame) -> DataFrame:
    """`passenger_id`, `count` and `amount` summed per known train.

    Rows are added up per passenger first, so a passenger with very many bookings is one row in the joins.
    """
    people = rows.groupBy("passenger_id").agg(F.sum("count").alias("count"), F.sum("amount").alias("amount"))
    trains = people.join(stored.stored("passengers").select("passenger_id", "train_id"), "passenger_id").groupBy("train_id")
    trains = trains.agg(F.sum("count").cast("bigint").alias("bookings"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"))
    return trains.join(stored.stored("trains").select("train_id").distinct(), "train_id", "left_semi")


def stream_train_revenue(feed: DataFrame, db: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply a streaming booking feed to `db` and keep the revenue of its trains current in `train_revenue`.

    A booking belongs to the train of its passenger, both as stored.  Before the first batch the
    table gets the figures of the stored bookings.
    """
    spark, name = feed.sparkSession, f"{db}.train_revenue"
    stored = ReservationTables(spark, db)
    catalog.create_batches(spark, db, "train_revenue", TRAINS)
    if catalog.last_batch(spark, f"{db}.{BOOKINGS.log}") < 0:
        first = stored.stored("bookings").select("passenger_id", F.lit(1).alias("count"), F.col("total_amount").alias("amount"))
        catalog.write_batch(_by_train(stored, first), name, -1)

    def each_batch(rows: DataFrame, batch_id: int) -> None:
        tables = ReservationTables(rows.sparkSession, db)
        tables.apply_bookings(rows, batch_id)
        # One row for each changed booking.
        changed = tables.stored(BOOKINGS.log).where((F.col("batch") == batch_id) & F.col("final"))
        side = lambda image, sign: F.struct(image["passenger_id"].alias("passenger_id"), F.lit(sign).alias("count"), (image["total_amount"] * sign).alias("amount"))
        sides = F.explode(F.array(side(F.col("before"), -1), side(F.col("new"), 1))).alias("s")
        catalog.write_batch(_by_train(tables, changed.select(sides).select("s.*")), name, batch_id)

    return start(feed, each_batch, checkpoint, available_now)


def train_revenue(spark: SparkSession, db: str) -> DataFrame:
    """Bookings and revenue of every train, by all batches so far."""
    sums = spark.table(f"{db}.train_revenue").groupBy("train_id").agg(F.sum("bookings").alias("_n"), F.sum("total_revenue").alias("_sum"))
    trains = spark.table(f"{db}.trains").join(sums, "train_id", "left")
    return trains.select(
        "train_id", "train_name", "train_type", F.coalesce("_n", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("_sum", F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
    )
