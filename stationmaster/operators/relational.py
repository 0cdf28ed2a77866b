"""Relational building blocks: text grouping ignoring case and accents, keep-latest deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmaster.functions.expressions import ci_ai


def group_spellings(df: DataFrame, column: str, *aggs: Column) -> DataFrame:
    """Group rows whose `column` is equal ignoring case and accents (spaces count).

    Each group is spelled by its smallest spelling in binary order; NULL forms
    one group.  `df` should already be aggregated per exact spelling (a hash
    aggregate with map-side combine), so the collated regrouping only sees the
    distinct spellings.  `aggs` are final aggregates over `df`'s columns.
    """
    return df.groupBy(ci_ai(column).alias("_spelling_key")).agg(F.min(column).alias(column), *aggs).drop(
        "_spelling_key"
    )


def keep_latest(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Drop a row when another row with keys equal ignoring case and accents has a larger `order`.

    Rows with a NULL key or NULL `order` always survive, and all rows tied at
    the largest `order` survive.  The per-key maximum is a partial + final
    aggregate joined back on the key, so a very common key never has to fit
    into one window partition; the join itself is split by adaptive skew
    handling.
    """
    ck = [ci_ai(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    complete = complete & F.col(order).isNotNull()
    tagged = df.select("*", *ck, complete.alias("_complete"))
    knames = [f"_k{i}" for i in range(len(keys))]
    latest = (
        tagged.where("_complete").groupBy(*knames).agg(F.max(order).alias("_latest"))
    )
    joined = tagged.join(latest, knames, "left")
    keep = ~F.col("_complete") | (F.col(order) >= F.col("_latest"))
    return joined.where(keep).select(*df.columns)


def hot_keys(big: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Keys holding at least `share` of `big`'s rows: at most 1/share keys, whatever the data size.

    Counting is a partial + final aggregate of the key column alone.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("_rows") >= total * F.lit(share))).select(key)


def split_join(big: DataFrame, small: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Inner equi-join of `big` with `small` (at most one row per key) that splits hot keys.

    Rows of keys holding at least `share` of `big` join through a broadcast
    of just those keys' `small` rows (at most 1/share rows), so a key with a
    third of all rows is spread over every task that reads it; all other keys
    take the ordinary shuffle join.
    """
    hot = F.broadcast(hot_keys(big, key, share).checkpoint(eager=True))
    cold = big.join(hot, key, "left_anti").join(small, key)
    small_hot = small.join(hot, key, "left_semi")
    warm = big.join(hot, key, "left_semi").join(F.broadcast(small_hot), key)
    return cold.unionByName(warm)
