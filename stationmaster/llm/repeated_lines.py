"""Removal of lines that many documents share, found with two Bloom filters.

One pass over the texts fills two filters with hashes of normalised lines: one for lines seen, one for
lines seen twice or more.  Only lines found in the second filter can be repeated, so only they leave
their documents: they are counted by their exact text, and one document keeps each of them.  Documents
without such a line never move between tasks.

The filters grow with the number of lines up to `max_bits` (128 MB).  Beyond that more lines are
suspected and counted in vain, which costs time but never changes the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmaster.llm import bloom
from stationmaster.llm.text import lower_ascii, strip, whole

def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return lower_ascii(strip(line))


def _hashes(lines: Column, min_chars: int) -> Column:
    """A hash for each line that is long enough, else 0.

    It ignores the case of all letters, so lines with equal keys have equal hashes; `lower` is much
    faster than the exact key, which only suspected lines need.
    """
    return F.transform(lines, lambda x: F.when(F.length(strip(x)) >= min_chars, F.xxhash64(F.lower(strip(x)))).otherwise(F.lit(0).cast("bigint")))


def drop_shared_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5, max_bits: int = bloom.MAX_BITS
) -> DataFrame:
    """Every row with its text less the shared lines, `n_lines` before and `n_dropped`.

    Lines are compared without the blanks at their ends and the case of A-Z.  A line of at least
    `min_chars` characters that at least `min_docs` documents hold stays only in the one with the largest
    `key`, there as often as it occurs.  All other lines stay as they are.  NULL counts as an empty text
    with one empty line and comes back empty.  Each row counts as a document, so keys must be unique.
    """
    spark = docs.sparkSession
    hashed = docs.select(F.explode(F.array_distinct(_hashes(_lines(whole(text)), min_chars))).alias("h")).where("h != 0")
    repeated = spark.sparkContext.broadcast(bloom.fill(hashed, bloom.bits_for(hashed.count(), max_bits), times=2))

    @F.arrow_udf("array<boolean>")
    def suspected(hashes: pa.Array) -> pa.Array:
        flat = hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
        hit = bloom.found(flat, repeated.value) & (flat != 0)
        sizes = hashes.value_lengths().to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(hit))

    marked = docs.withColumn(text, whole(text)).withColumn("_suspected", suspected(_hashes(_lines(F.col(text)), min_chars)))
    held = F.array_contains("_suspected", True)
    calm = marked.where(~held).withColumn("n_lines", F.size(_lines(F.col(text))).cast("bigint")).withColumn("n_dropped", F.lit(0).cast("bigint"))

    moving = marked.where(held)
    single = moving.select(F.col(key).alias("_id"), F.posexplode(F.arrays_zip(_lines(F.col(text)).alias("line"), F.col("_suspected").alias("hit"))).alias("_at", "_x"))
    single = single.where("_x.hit").select("_id", "_at", _key(F.col("_x.line")).alias("_key"))
    # One row per document and line first, so that a line repeated in a document counts once.
    shared = single.groupBy("_key", "_id").agg(F.lit(1)).groupBy("_key").agg(F.count(F.lit(1)).alias("_docs"), F.max("_id").alias("_keeper"))
    shared = shared.where(F.col("_docs") >= min_docs).drop("_docs")
    gone = single.join(shared, "_key").where("_id != _keeper").groupBy("_id").agg(F.collect_list("_at").alias("_gone"))
    rest = moving.join(gone, moving[key] == gone["_id"], "left").drop("_id")
    gone_at = F.coalesce("_gone", F.array().cast("array<int>"))
    split = rest.withColumn("_lines", _lines(F.col(text))).withColumn("n_lines", F.size("_lines").cast("bigint")).withColumn("n_dropped", F.size(gone_at).cast("bigint"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone_at)
    kept = F.array_join(F.transform(stay, lambda i: F.col("_lines")[i]), "\n")
    split = split.withColumn(text, F.when(F.col("n_dropped") == 0, F.col(text)).otherwise(kept))
    return calm.drop("_suspected").unionByName(split.drop("_suspected", "_gone", "_lines"))
