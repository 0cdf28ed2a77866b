"""Global order statistics without a single-partition window.

An unpartitioned window moves every row into one task.  Instead:

1. `positions` range-partitions the rows on the full sort order (Spark samples
   the bounds, as for `orderBy`), sorts each partition and numbers its rows
   with `monotonically_increasing_id`, whose high bits are the partition index
   and low bits the row index.  The result is checkpointed once, so the
   numbering is fixed and the lineage cut before it is used twice.
2. One small aggregate per partition (one row per partition) is prefix-summed
   and broadcast back; a row's global position is its partition's offset plus
   its index.  Running sums are offsets plus a window partitioned by range
   partition, which is balanced because the order includes a unique key.
3. `key_stats` gives the peer-group statistics of a non-unique key (rank,
   dense rank, cumulative distribution, RANGE-frame sums) by first reducing to
   one row per distinct key, which collapses a hot key into one row, then
   ordering those rows.
4. `ranked` gives every row its position, rank and neighbours from one staged
   frame: windows run inside the range partitions, and what crosses their
   borders comes from one summary row per partition.  No row is joined back on
   its key, so a key with a third of all rows is as good as any other.

Ties must be broken by a unique column for positions to be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOW_BITS = (1 << 33) - 1


def _range_parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def stage(df: DataFrame, order: Sequence[Column], parts: int | None = None) -> DataFrame:
    """Range-partition and sort on `order`, add `_part` and `_idx`, and checkpoint.

    Row (`_part`, `_idx`) pairs then follow the global order and stay fixed
    for every later use of the result.
    """
    k = _range_parts(df, parts)
    return (
        df.repartitionByRange(k, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33).cast("int"))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_mid")
        .checkpoint(eager=True)
    )


def carry_last(staged: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """For each row of a `stage`d frame ordered by (key, ...), the last non-NULL value of each
    expression among the earlier rows with the same key.

    Inside a range partition this is a window over (partition, key), whose
    size is bounded by the partition.  A key that continues from earlier
    partitions takes the value carried out of them, found in a table with one
    row per partition; so even a key holding a large share of all rows is
    spread over many tasks.
    """
    names = list(values)
    x = staged.select("*", *[e.alias(f"_cv_{n}") for n, e in values.items()])
    before = Window.partitionBy("_part", key).orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    for n in names:
        x = x.withColumn(f"_lb_{n}", F.last(f"_cv_{n}", ignorenulls=True).over(before))
    ends = x.groupBy("_part").agg(
        F.min_by(key, "_idx").alias("_first_key"), F.max_by(key, "_idx").alias("_last_key")
    )
    # One row per non-empty range partition; most orders split no key, and then no carry is needed.
    bounds = sorted(ends.collect(), key=lambda r: r["_part"])
    if not any(a["_last_key"] == b["_first_key"] for a, b in zip(bounds, bounds[1:])):
        for n in names:
            x = x.withColumn(n, F.col(f"_lb_{n}"))
        return x.drop(*[c for n in names for c in (f"_cv_{n}", f"_lb_{n}")])
    # The last non-NULL value of the partition's last key, per partition.
    last_keys = ends.select(F.col("_part").alias("_ep"), F.col("_last_key").alias("_ek"))
    tails = (
        x.join(F.broadcast(last_keys), (F.col("_part") == F.col("_ep")) & F.col(key).eqNullSafe(F.col("_ek")))
        .groupBy("_part")
        .agg(
            *[
                F.max_by(f"_cv_{n}", F.when(F.col(f"_cv_{n}").isNotNull(), F.col("_idx"))).alias(f"_tail_{n}")
                for n in names
            ]
        )
    )
    per_part = ends.join(tails, "_part", "left")
    # Partitions sharing a last key are consecutive; carry their newest tail forward.
    run = Window.partitionBy("_last_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    per_part = per_part.select(
        "_part", "_first_key", "_last_key", *[F.last(f"_tail_{n}", ignorenulls=True).over(run).alias(f"_run_{n}") for n in names]
    )
    prev = Window.orderBy("_part")
    carry = per_part.select(
        "_part",
        F.when(
            F.lag("_last_key").over(prev).eqNullSafe(F.col("_first_key")), F.lit(True)
        ).alias("_continues"),
        "_first_key",
        *[F.lag(f"_run_{n}").over(prev).alias(f"_in_{n}") for n in names],
    )
    # One row per range partition: bounded by the partition count.
    x = x.join(F.broadcast(carry), "_part")
    from_before = F.coalesce(F.col("_continues"), F.lit(False)) & x[key].eqNullSafe(F.col("_first_key"))
    for n in names:
        x = x.withColumn(n, F.coalesce(F.col(f"_lb_{n}"), F.when(from_before, F.col(f"_in_{n}"))))
    drop = ["_continues", "_first_key"] + [c for n in names for c in (f"_cv_{n}", f"_lb_{n}", f"_in_{n}")]
    return x.drop(*drop)


def positions(
    df: DataFrame,
    order: Sequence[Column],
    running: Sequence[str] = (),
    parts: int | None = None,
    name: str = "_pos",
) -> DataFrame:
    """Add the 1-based global position `name` of each row in `order`.

    For each column c in `running`, `_cum_<c>` is the inclusive running sum
    of c in that order.  `order` must be a total order.
    """
    staged = stage(df, order, parts)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(c).alias(f"_s_{c}") for c in running]
    per_part = staged.groupBy("_part").agg(*aggs)
    upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_off"),
        *[F.sum(f"_s_{c}").over(upto).alias(f"_off_{c}") for c in running],
    )
    # One row per range partition: bounded by `k`, whatever the data size.
    out = staged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + F.col("_idx") + F.lit(1)).cast("bigint")
    )
    if running:
        local = Window.partitionBy("_part").orderBy("_idx").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for c in running:
            off, here = F.col(f"_off_{c}"), F.sum(c).over(local)
            zero = F.lit(0).cast(out.schema[c].dataType)
            # NULL only when every value so far is NULL, as a running SUM is.
            out = out.withColumn(
                f"_cum_{c}",
                F.when(off.isNull() & here.isNull(), F.lit(None)).otherwise(
                    F.coalesce(off, zero) + F.coalesce(here, zero)
                ),
            )
    return out.drop("_part", "_idx", "_off", *[f"_off_{c}" for c in running])


def sort_col(c: str, descending: bool = False, nulls_first: bool | None = None) -> Column:
    """Sort expression with an explicit NULL placement (default: NULLs low)."""
    if nulls_first is None:
        nulls_first = not descending
    col = F.col(c)
    if descending:
        return col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def key_stats(
    df: DataFrame,
    key: str,
    descending: bool = False,
    nulls_first: bool | None = None,
    sums: Sequence[str] = (),
    parts: int | None = None,
) -> DataFrame:
    """Peer-group statistics of `key` in the given order, one row per distinct key.

    Columns: key, `_peers` (rows with this key), `_rank` (1 + rows before the
    peers), `_dense` (1 + distinct keys before), `_through` (rows up to and
    including the peers), `_total` (all rows) and `_through_<c>` (sum of c over
    rows up to and including the peers, a RANGE-frame running sum).
    """
    d = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_peers"), *[F.sum(c).alias(f"_k_{c}") for c in sums]
    )
    o = positions(
        d,
        [sort_col(key, descending, nulls_first)],
        running=["_peers"] + [f"_k_{c}" for c in sums],
        parts=parts,
        name="_dense",
    )
    total = d.agg(F.sum("_peers")).scalar()
    return o.select(
        key,
        "_peers",
        (F.col("_cum__peers") - F.col("_peers") + F.lit(1)).alias("_rank"),
        "_dense",
        F.col("_cum__peers").alias("_through"),
        total.alias("_total"),
        *[F.col(f"_cum__k_{c}").alias(f"_through_{c}") for c in sums],
    )


@dataclass(frozen=True)
class _Run:
    """The rows of one key inside one range partition."""

    key: object
    rows: int
    sums: tuple


def _add(a, b):
    """Sum in which NULL counts only when there is nothing else."""
    return b if a is None else a if b is None else a + b


def _larger(a, b):
    return b if a is None else a if b is None else max(a, b)


_COMBINE = {"sum": _add, "max": _larger}


def _borders(parts: Sequence[dict]) -> list[tuple]:
    """Per range partition in order, what its rows must add to ranks and sums counted inside it.

    (rows before, distinct keys before, rank of the first key, last position of the last key, sums before,
    sums up to the end of the last key).  A key may go on through any number of partitions.
    """
    forward, rows, keys, sums, last = [], 0, 0, None, None
    for p in parts:
        goes_on = last is not None and last[0] == p["first"].key
        first_rank = last[1] if goes_on else rows + 1
        keys -= goes_on
        forward.append((rows, keys, first_rank, sums or (None,) * len(p["sums"])))
        last = (p["last"].key, first_rank if p["keys"] == 1 else rows + p["rows"] - p["last"].rows + 1)
        rows, keys = rows + p["rows"], keys + p["keys"]
        sums = tuple(map(_add, forward[-1][3], p["sums"]))
    out, following = [], None
    for p, (before, distinct, first_rank, sums_before) in zip(reversed(parts), reversed(forward)):
        end, end_sums = before + p["rows"], tuple(map(_add, sums_before, p["sums"]))
        if following is not None and following[0] == p["last"].key:
            end, end_sums = following[1:]
        out.append((before, distinct, first_rank, end, sums_before, end_sums))
        whole = p["keys"] == 1
        first_end = end if whole else before + p["first"].rows
        following = (p["first"].key, first_end, end_sums if whole else tuple(map(_add, sums_before, p["first"].sums)))
    return out[::-1]


def ranked(
    df: DataFrame,
    key: str,
    ties: Sequence[Column],
    descending: bool = False,
    sums: Sequence[str] = (),
    beside: Sequence[str] = (),
    so_far: dict[str, str] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Every row with its place in the order (key, ties), as windows over the whole table would give it.

    `ties` orders the rows of one key; a unique column must be among them.  Added are `_pos` (row number),
    `_rank`, `_dense`, `_through` (rows up to and including the peers), `_total`, for each column c in `sums`
    `_through_<c>` (its sum up to and including the peers), and for each c in `beside` `prev_<c>` and
    `next_<c>`, from the neighbouring rows with the same key.  For each c in `so_far`, `so_far_<c>` is its
    "sum" or "max" (the value given) over the rows of the key up to this one.  NULL keys are peers and
    count as the lowest.
    """
    spark, so_far = df.sparkSession, so_far or {}
    by_key = sort_col(key, descending)
    staged = stage(df, [by_key, *ties], parts).withColumn("_key", F.col(key))
    here = F.struct(F.col("_key"), *beside)
    runs = staged.groupBy("_part", "_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_idx").alias("at"),
        F.min_by(here, "_idx").alias("top"),
        F.max_by(here, "_idx").alias("end"),
        F.struct(F.lit(0).alias("none"), *[F.sum(c).alias(f"sum{i}") for i, c in enumerate(sums)]).alias("sums"),
        F.struct(F.lit(0).alias("none"), *[getattr(F, how)(c).alias(c) for c, how in so_far.items()]).alias("far"),
    )
    run = F.struct("_key", "rows", "sums", "far")
    summary = runs.groupBy("_part").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.min_by(run, "at").alias("first"),
        F.max_by(run, "at").alias("last"),
        F.min_by("top", "at").alias("top"),
        F.max_by("end", "at").alias("end"),
        *[F.sum(f"sums.sum{i}").alias(f"sum{i}") for i in range(len(sums))],
    )
    found = sorted(summary.collect(), key=lambda r: r["_part"])  # one row per range partition
    borders = _borders(
        [
            {
                "rows": r["rows"],
                "keys": r["keys"],
                "first": _Run(r["first"]["_key"], r["first"]["rows"], tuple(r["first"]["sums"])[1:]),
                "last": _Run(r["last"]["_key"], r["last"]["rows"], tuple(r["last"]["sums"])[1:]),
                "sums": tuple(r[f"sum{i}"] for i in range(len(sums))),
            }
            for r in found
        ]
    )
    carried, key_far, key_above = [], None, None
    for r in found:  # what the first key of a partition brings along from the ones before
        brought = key_far if carried and key_above == r["first"]["_key"] else dict.fromkeys(so_far)
        carried.append(tuple(brought.values()))
        key_far, key_above = {c: r["last"]["far"][c] for c in so_far}, r["last"]["_key"]
        if r["keys"] == 1:
            key_far = {c: _COMBINE[how](brought[c], key_far[c]) for c, how in so_far.items()}
    edge = summary.schema["top"].dataType
    far_types = [summary.schema["last"].dataType["far"].dataType[c].dataType for c in so_far]
    sum_types = [summary.schema[f"sum{i}"].dataType for i in range(len(sums))]
    schema = T.StructType(
        [T.StructField("_part", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in ("_before", "_keys_before", "_first_rank", "_last_end", "_rows")]
        + [T.StructField("_above", edge), T.StructField("_below", edge)]
        + [T.StructField(f"_sum_before{i}", t) for i, t in enumerate(sum_types)]
        + [T.StructField(f"_sum_end{i}", t) for i, t in enumerate(sum_types)]
        + [T.StructField(f"_brought_{c}", t) for c, t in zip(so_far, far_types)]
    )
    ends = [None, *[r["end"] for r in found[:-1]]]
    tops = [*[r["top"] for r in found[1:]], None]
    table = [
        (r["_part"], *b[:4], r["rows"], above, below, *b[4], *b[5], *far)
        for r, b, above, below, far in zip(found, borders, ends, tops, carried)
    ]
    x = staged.join(F.broadcast(spark.createDataFrame(table, schema)), "_part")
    rows = Window.partitionBy("_part").orderBy(by_key, *ties)
    if beside:
        x = x.withColumns({"_prev": F.lag(here).over(rows), "_next": F.lead(here).over(rows)})
    if so_far:
        upto = Window.partitionBy("_part", "_key").orderBy(*ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        x = x.withColumns({f"_far_{c}": getattr(F, how)(c).over(upto) for c, how in so_far.items()})
    peers = Window.partitionBy("_part").orderBy(by_key)
    x = x.withColumns(
        {
            "_r": F.rank().over(peers),
            "_d": F.dense_rank().over(peers),
            "_t": F.count(F.lit(1)).over(peers),
            **{f"_s{i}": F.sum(c).over(peers) for i, c in enumerate(sums)},
        }
    )
    at_end = F.col("_t") == F.col("_rows")
    added = {
        "_pos": F.col("_before") + F.col("_idx") + F.lit(1),
        "_rank": F.when(F.col("_r") == 1, F.col("_first_rank")).otherwise(F.col("_before") + F.col("_r")),
        "_dense": F.col("_keys_before") + F.col("_d"),
        "_through": F.when(at_end, F.col("_last_end")).otherwise(F.col("_before") + F.col("_t")),
        "_total": F.lit(sum(r["rows"] for r in found)).cast("bigint"),
    }
    for i, c in enumerate(sums):
        before, inside = F.col(f"_sum_before{i}"), F.col(f"_s{i}")
        upto = F.coalesce(before + inside, before, inside)
        added[f"_through_{c}"] = F.when(at_end, F.col(f"_sum_end{i}")).otherwise(upto)
    for c, how in so_far.items():
        brought, inside = F.when(F.col("_r") == 1, F.col(f"_brought_{c}")), F.col(f"_far_{c}")
        both = brought + inside if how == "sum" else F.greatest(brought, inside)
        added[f"so_far_{c}"] = F.coalesce(both, brought, inside)
    for side, near, border in (("prev", "_prev", "_above"), ("next", "_next", "_below")) if beside else ():
        row = F.coalesce(near, border)
        for c in beside:
            added[f"{side}_{c}"] = F.when(row["_key"].eqNullSafe(F.col("_key")), row[c])
    return x.select(*df.columns, *[e.alias(n) for n, e in added.items()])


def place_in_key() -> Column:
    """1-based place of a `ranked` row among the rows with its key."""
    return (F.col("_pos") - F.col("_rank") + F.lit(1)).cast("int")


def ntile(pos: Column, n: Column, tiles: int) -> Column:
    """Tile 1..tiles of 1-based position `pos` among `n` rows, larger tiles first."""
    q = F.floor(n / F.lit(tiles))
    m = n - q * F.lit(tiles)
    big = m * (q + F.lit(1))
    return (
        F.when(pos <= big, F.floor((pos - F.lit(1)) / (q + F.lit(1))) + F.lit(1))
        .otherwise(m + F.floor((pos - F.lit(1) - big) / q) + F.lit(1))
        .cast(T.IntegerType())
    )


def percent_rank(rank: Column, n: Column) -> Column:
    """(rank - 1) / (n - 1), 0 when n is 1."""
    return F.when(n <= 1, F.lit(0.0)).otherwise(
        (rank - F.lit(1)).cast("double") / (n - F.lit(1)).cast("double")
    )
