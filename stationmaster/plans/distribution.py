"""Distribution statistics and global rankings of booking amounts.

Ranks, tiles, cumulative distributions and running totals over all bookings
come from the distributed ordering operator; sketches give one-pass
approximate quantiles and distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.operators.ordering import key_stats, ntile, percent_rank, ranked
from stationmaster.operators.relational import split_join
from stationmaster.plans.duck import cents

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)

PERCENTILE_METRICS = [
    ("25th Percentile", "0.25"),
    ("Median (50th Percentile)", "0.50"),
    ("75th Percentile", "0.75"),
    ("90th Percentile", "0.90"),
    ("95th Percentile", "0.95"),
    ("99th Percentile", "0.99"),
]


def amount_distribution(b: DataFrame) -> DataFrame:
    """Thirteen statistics of amounts; percentiles are values at position round(n*q).

    n counts every row, NULL amounts sort first, and position 0 gives NULL.
    The positions are looked up in the per-distinct-amount cumulative counts,
    so no row-level sort is needed.
    """
    spark = b.sparkSession
    stats = key_stats(b.select("total_amount"), "total_amount", descending=False, nulls_first=True)
    n = b.agg(F.count(F.lit(1))).scalar().cast(T.DecimalType(20, 0))
    wanted = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.round(n * F.lit(q).cast(T.DecimalType(4, 2)), 0).cast("bigint").alias("p"),
            )
            for m, q in PERCENTILE_METRICS
        ]
    )
    # Each distinct amount covers positions [_rank, _through]; keep the requested positions it covers.
    covered = F.filter(F.col("_want"), lambda w: (w["p"] >= F.col("_rank")) & (w["p"] <= F.col("_through")))
    found = stats.select("*", wanted.alias("_want")).select(F.explode(covered).alias("_w"), "total_amount").select(
        F.col("_w.metric").alias("metric"), F.col("total_amount").cast("double").alias("value")
    )
    names = spark.createDataFrame([(m,) for m, _ in PERCENTILE_METRICS], "metric string")
    percentiles = names.join(found, "metric", "left").select("metric", "value")
    a = b.agg(
        F.count(F.lit(1)).cast("double").alias("Total Bookings"),
        (F.sum("total_amount") / F.count("total_amount")).cast("double").alias("Mean Amount"),
        F.stddev_pop(F.col("total_amount").cast("double")).alias("Standard Deviation"),
        F.min("total_amount").cast("double").alias("Minimum Amount"),
        F.max("total_amount").cast("double").alias("Maximum Amount"),
        F.var_pop(F.col("total_amount").cast("double")).alias("Variance"),
    )
    a = a.withColumn(
        "Coefficient of Variation (%)",
        F.when(F.col("Mean Amount") == 0, F.lit(None)).otherwise(
            F.col("Standard Deviation") / F.col("Mean Amount") * 100
        ),
    )
    names = [
        "Total Bookings",
        "Mean Amount",
        "Standard Deviation",
        "Minimum Amount",
        "Maximum Amount",
        "Variance",
        "Coefficient of Variation (%)",
    ]
    moments = a.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").alias("value")) for m in names])
        ).alias("_r")
    ).select("_r.*")
    return moments.unionByName(percentiles)


def _pct_sql(metric: str, q: str) -> str:
    return (
        f"SELECT '{metric}' AS metric, (SELECT total_amount::DOUBLE FROM o WHERE pos = "
        f"(SELECT round(n * {q})::BIGINT FROM c)) AS value"
    )


AMOUNT_DISTRIBUTION_SQL = (
    """
WITH o AS (SELECT total_amount, row_number() OVER (ORDER BY total_amount NULLS FIRST) AS pos FROM bookings),
c AS (SELECT count(*) AS n FROM bookings),
m AS (SELECT count(*)::DOUBLE AS n, avg(total_amount)::DOUBLE AS mean, stddev_pop(total_amount::DOUBLE) AS sd,
             min(total_amount)::DOUBLE AS mn, max(total_amount)::DOUBLE AS mx, var_pop(total_amount::DOUBLE) AS var
      FROM bookings)
SELECT 'Total Bookings' AS metric, n AS value FROM m
UNION ALL SELECT 'Mean Amount', mean FROM m
UNION ALL SELECT 'Standard Deviation', sd FROM m
UNION ALL SELECT 'Minimum Amount', mn FROM m
UNION ALL SELECT 'Maximum Amount', mx FROM m
UNION ALL SELECT 'Variance', var FROM m
UNION ALL SELECT 'Coefficient of Variation (%)', CASE WHEN mean = 0 THEN NULL ELSE sd / mean * 100 END FROM m
"""
    + "".join(f"UNION ALL {_pct_sql(m, q)}\n" for m, q in PERCENTILE_METRICS)
)


def amount_deviations(b: DataFrame) -> DataFrame:
    """Per booking: deviation from the exact mean, its square, ascending rank, total rows."""
    m = b.agg(
        F.struct(
            # decimal(20,2) / decimal(20,0) keeps 20 places: the mean is exact for any real count.
            F.try_divide(F.sum("total_amount"), F.count("total_amount").cast(T.DecimalType(20, 0))).alias("mean"),
            F.count(F.lit(1)).alias("rows"),
        )
    ).scalar()
    dev = (F.col("total_amount") - m["mean"]).cast("double")
    return ranked(b.select("booking_no", "total_amount"), "total_amount", [F.col("booking_no").asc()]).select(
        "booking_no",
        "total_amount",
        dev.alias("deviation_from_mean"),
        (dev * dev).alias("squared_deviation"),
        F.col("_rank").cast("bigint").alias("amount_rank"),
        m["rows"].alias("total_records"),
    )


AMOUNT_DEVIATIONS_SQL = f"""
WITH m AS (SELECT sum({cents('total_amount')})::DOUBLE / 100 / count(total_amount) AS mean, count(*) AS n FROM bookings)
SELECT booking_no, total_amount, total_amount::DOUBLE - m.mean AS deviation_from_mean,
       (total_amount::DOUBLE - m.mean) * (total_amount::DOUBLE - m.mean) AS squared_deviation,
       rank() OVER (ORDER BY total_amount NULLS FIRST) AS amount_rank, m.n AS total_records
FROM bookings, m
"""


def amount_quantiles_approx(b: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quantiles of non-NULL amounts (rank error about 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    a = b.agg(F.percentile_approx("total_amount", qs, accuracy).alias("_v"))
    return a.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("value"))).alias("_z")).select(
        F.col("_z.quantile").cast("double").alias("quantile"),
        F.col("_z.value").cast(T.DecimalType(10, 2)).alias("value"),
    )


def booking_ranks(b: DataFrame, p: DataFrame) -> DataFrame:
    """Rank, dense rank and row number of passenger-matched bookings by amount, largest first."""
    j = split_join(b, p.select("passenger_id", "passenger_fname", "passenger_lname"), "passenger_id").select(
        "booking_no", "passenger_fname", "passenger_lname", "total_amount"
    )
    return ranked(j, "total_amount", [F.col("booking_no").asc()], descending=True).select(
        "booking_no",
        "passenger_fname",
        "passenger_lname",
        "total_amount",
        F.col("_rank").cast("int").alias("amount_rank"),
        F.col("_dense").cast("int").alias("dense_rank"),
        F.col("_pos").cast("int").alias("row_num"),
    )


BOOKING_RANKS_SQL = """
SELECT b.booking_no, p.passenger_fname, p.passenger_lname, b.total_amount,
       (rank() OVER (ORDER BY b.total_amount DESC NULLS LAST))::INT AS amount_rank,
       (dense_rank() OVER (ORDER BY b.total_amount DESC NULLS LAST))::INT AS dense_rank,
       (row_number() OVER (ORDER BY b.total_amount DESC NULLS LAST, b.booking_no))::INT AS row_num
FROM bookings b JOIN passengers p ON b.passenger_id = p.passenger_id
"""


def booking_percentiles(b: DataFrame, p: DataFrame) -> DataFrame:
    """Quartile, percent rank and cumulative distribution of passenger-matched booking amounts."""
    j = split_join(b, p.select("passenger_id", "passenger_fname", "passenger_lname"), "passenger_id").select(
        "booking_no", "passenger_fname", "passenger_lname", "total_amount"
    )
    return ranked(j, "total_amount", [F.col("booking_no").asc()]).select(
        "booking_no",
        "passenger_fname",
        "passenger_lname",
        "total_amount",
        ntile(F.col("_pos"), F.col("_total"), 4).alias("quartile"),
        percent_rank(F.col("_rank"), F.col("_total")).alias("percent_rank"),
        (F.col("_through").cast("double") / F.col("_total").cast("double")).alias("cumulative_dist"),
    )


BOOKING_PERCENTILES_SQL = """
SELECT b.booking_no, p.passenger_fname, p.passenger_lname, b.total_amount,
       (ntile(4) OVER (ORDER BY b.total_amount NULLS FIRST, b.booking_no))::INT AS quartile,
       percent_rank() OVER (ORDER BY b.total_amount NULLS FIRST) AS percent_rank,
       cume_dist() OVER (ORDER BY b.total_amount NULLS FIRST) AS cumulative_dist
FROM bookings b JOIN passengers p ON b.passenger_id = p.passenger_id
"""


def booking_running_total(b: DataFrame) -> DataFrame:
    """Running total of amounts in booking-time order (peers share a total) and amount rank."""
    no = [F.col("booking_no").asc()]
    timed = ranked(b.select("booking_no", "booking_date", "total_amount"), "booking_date", no, sums=["total_amount"])
    timed = timed.select("booking_no", "booking_date", "total_amount", F.col("_through_total_amount").alias("running_total"))
    x = ranked(timed, "total_amount", no, descending=True)
    return x.select(
        "booking_no",
        "booking_date",
        "total_amount",
        F.col("running_total").cast(T.DecimalType(30, 2)).alias("running_total"),
        F.col("_rank").cast("int").alias("amount_rank"),
    )


BOOKING_RUNNING_TOTAL_SQL = """
SELECT booking_no, booking_date, total_amount,
       (sum(total_amount) OVER (ORDER BY booking_date NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(30,2) AS running_total,
       (rank() OVER (ORDER BY total_amount DESC NULLS LAST))::INT AS amount_rank
FROM bookings
"""


def daily_unique_passengers_approx(b: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct passengers per day with a HyperLogLog++ sketch (relative error about rsd)."""
    return b.groupBy(F.to_date("booking_date").alias("booking_date")).agg(
        F.approx_count_distinct("passenger_id", rsd).alias("unique_passengers")
    )
