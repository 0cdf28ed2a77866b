"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmaster.session import ensure_checkpoint_dir


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """`node` and `component`, the smallest node reachable from it, for every node with a link.

    Links are alternately turned so that every node's larger neighbours, then its smaller ones, hang
    from the smallest neighbour, until each component is a star around its smallest node.  That takes
    about log(n) turns.  Each turn is two aggregations and joins over the links; nothing is collected but
    one row that tells whether a turn changed anything.  Self-links and NULL ends are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (
        links.where(F.col(left) != F.col(right))  # also drops NULL ends
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars = small.select("e.u", "e.v").where("u != v").distinct().checkpoint()
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
