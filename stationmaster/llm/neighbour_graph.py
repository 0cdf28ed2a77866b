"""Near-duplicate vectors through a neighbour graph refined by neighbours of neighbours.

Each vector keeps a short list of its nearest others.  Lists start from vectors on the same side of random
planes, and then get better in rounds: two neighbours of one vector are compared with each other, and
each keeps the nearest it has met.  Pairs at the threshold or above are links.

A list can be full of links, as in a large group of near copies, and would hide those to another group.  So
lists only lead the search: wherever vectors meet, each is tied to the least one that it reaches by links
there, and the ties make the groups.  In the end each group is compared in full, block by block, which
lists every link inside a group of any size.

There are as many sets of planes as an isolated pair at the threshold needs to meet.  Before the search, a
sample of vectors is compared with all others until it holds enough with few links, the hardest to find.
Rounds with further planes follow until the groups hold `recall` of the links of a sampled vector on average,
of those with few links and of those with many alike.  Where links are too rare for a full sample, they also go
on until a round finds hardly any new ones.  A search that ends below that fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmaster.llm.components import components
from stationmaster.session import ensure_checkpoint_dir

#: Vectors compared at once.
BLOCK = 512
#: Vectors with few links that the sample should hold, vectors added to it at once, and how often at most.
AUDITED, SAMPLED, SAMPLES = 256, 2048, 32


def _unit(rows: pd.Series | list) -> np.ndarray:
    x = np.stack([np.asarray(r, dtype=np.float64) for r in rows])
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps very large and very small vectors in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_group(df: DataFrame, work: Callable[[list, list, list], pd.DataFrame], schema: str) -> DataFrame:
    """`work(ids, sides, vectors)` for the rows of each `group`."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for x in batches for r in zip(x["group"], x["id"], x["side"], x["v"], strict=True))
        for _, group in groupby(rows, key=lambda r: r[0]):
            _, ids, sides, vectors = zip(*group, strict=True)
            yield work(ids, sides, vectors)

    return df.select("group", "id", "side", "v").repartition("group").sortWithinPartitions("group", "id").mapInPandas(run, schema)


def _reached(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that it reaches."""
    first = np.arange(len(near))
    a, b = np.nonzero(near)
    while len(a):
        before = first.copy()
        np.minimum.at(first, a, before[b])
        first = first[first]
        if (first == before).all():
            break
    return first


def _nearest(ids: tuple, _: tuple, vectors: tuple, keep: int, threshold: float) -> pd.DataFrame:
    """For each vector of a group its `keep` nearest others in the group, and its tie if it has links there."""
    own, k = np.array(ids), min(keep, len(ids) - 1)
    if k < 1:
        return pd.DataFrame({"id": own[:0], "other": own[:0], "cosine": np.zeros(0), "tie": np.zeros(0, dtype=bool)})
    x = _unit(vectors)
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    first = _reached(cosine >= threshold)
    tied = np.flatnonzero(first != np.arange(len(own)))
    return pd.DataFrame({
        "id": np.concatenate([np.repeat(own, k), own[tied]]), "other": np.concatenate([own[best].ravel(), own[first[tied]]]),
        "cosine": np.concatenate([np.take_along_axis(cosine, best, axis=1).ravel(), cosine[tied, first[tied]]]),
        "tie": np.arange(len(own) * k + len(tied)) >= len(own) * k,
    })


def _sides(v: Column, dims: int, planes: int, seed: int) -> Column:
    """On which side of each of `planes` random planes a vector lies, as the bits of a number."""

    @F.pandas_udf("bigint")
    def side(x: pd.Series) -> pd.Series:
        plane = np.random.default_rng(seed).standard_normal((dims, planes))
        return pd.Series((_unit(x) @ plane > 0) @ (1 << np.arange(planes)), dtype="int64") if len(x) else pd.Series([], dtype="int64")

    return side(v)


def _same_side(vectors: DataFrame, dims: int, planes: int, seed: int) -> DataFrame:
    """Groups of vectors on the same side of all planes; a crowded one is dealt into blocks at random."""
    placed = vectors.withColumn("cell", _sides(F.col("v"), dims, planes, seed))
    crowd = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias("blocks"))
    dealt = placed.join(crowd, "cell").withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("blocks")))
    return dealt.select(F.xxhash64("cell", "block", F.lit(seed)).alias("group"), "id", F.lit(0).alias("side"), "v")


def _full_counts(ids: tuple, sides: tuple, vectors: tuple, cosine: float) -> pd.DataFrame:
    """Links of each vector inside its slice, or between two slices, weighted by the copies of the other."""
    own = np.array(ids)
    weight, side = np.array(sides) >> 1, np.array(sides) & 1
    x, found = _unit(vectors), np.zeros(len(own), dtype=np.int64)
    across = side.any() and not side.all()
    for a in range(0, len(own), BLOCK):
        near = x[a : a + BLOCK] @ x.T >= cosine
        near[np.arange(len(near)), a + np.arange(len(near))] = False
        if across:
            near &= side[a : a + BLOCK, None] != side[None, :]
        found[a : a + BLOCK] = near @ weight
    return pd.DataFrame({"id": own, "links": found})


def near_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95,
    neighbours: int = 10, tables: int = 6, recall: float = 0.98, max_rounds: int = 6,
) -> DataFrame:
    """`key`, `n_links` and `component_id`, the least key reachable by links, for every row.

    Two vectors link with a cosine of at least `cosine`, in double precision.  Vectors that are NULL, empty, zero
    or hold a NULL or non-finite number link with nothing, nor do vectors of different length.  Equal vectors
    count one by one but are compared once.  Keys must be unique.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    all_ids = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = all_ids.where(usable)
    classes = rows.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "v", "copies").checkpoint()
    sizes = [r[0] for r in classes.select(F.size("v")).distinct().collect()]  # one number for each length in use
    linked = []
    for dims in sizes:
        same = classes.where(F.size("v") == dims)
        linked.append(_links(same, dims, cosine, neighbours, tables, recall, max_rounds))
    out = all_ids
    if linked:
        counts = linked[0]
        for more in linked[1:]:
            counts = counts.unionAll(more)
        counts = classes.select("id", "v", "copies").join(counts, "id", "left")
        counts = counts.select(F.col("v").alias("_v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        out = all_ids.withColumn("_v", F.when(usable, F.col("v"))).join(counts, "_v", "left")
    else:
        out = all_ids.withColumns({"n_links": F.lit(0), "component_id": F.col("id")})
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _links(same: DataFrame, dims: int, cosine: float, neighbours: int, tables: int, recall: float, max_rounds: int) -> DataFrame:
    """`id`, `component` and weighted `links` of the vectors of one length that have a link."""
    kind = same.schema["id"].dataType.simpleString()
    pairs = f"id {kind}, other {kind}, cosine double, tie boolean"
    nearest = lambda ids, sides, vectors: _nearest(ids, sides, vectors, neighbours, cosine)
    n = same.count()
    planes = min(40, max(1, round(np.log2(max(2, n) / 64))))
    tables = max(tables, _tables_for(planes, cosine, recall))
    vectors = same.select("id", "v")
    known, enough = _sampled_links(vectors, n, cosine, neighbours, kind)
    lists: DataFrame | None = None
    joined = 0
    for turn in range(max_rounds):
        met = [_by_group(_same_side(vectors, dims, planes, 1 + turn * tables + t), nearest, pairs) for t in range(tables)]
        lists = _best([*met, *([lists] if lists is not None else [])], neighbours).checkpoint()
        # Everyone and its neighbours form a group: neighbours of neighbours meet there.
        near = lists.where("not tie")
        around = near.select(F.col("id").alias("group"), F.col("other").alias("id")).unionAll(near.select(F.col("id").alias("group"), "id").distinct())
        around = around.join(vectors, "id").withColumn("side", F.lit(0))
        lists = _best([lists, _by_group(around, nearest, pairs)], neighbours).checkpoint()
        groups = components(lists.where("tie"), "id", "other").checkpoint()
        before, joined = joined, groups.where("node != component").count()
        found = _recall(known, groups, neighbours)
        if found >= recall and (enough or joined - before <= (1 - recall) * joined):
            break
    else:
        raise RuntimeError(f"near vectors: {found:.4f} of the sampled links found after {max_rounds} rounds, {joined - before} of {joined} joins in the last; {recall} is asked for")

    slices = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(4 * BLOCK)).cast("int").alias("slices"))
    placed = groups.join(slices, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    # A group is one slice, or two of which the later one has side 1; the copies travel in the other bits.
    group = F.xxhash64("component", F.least("own", "with"), F.greatest("own", "with"))
    placed = placed.select(F.col("node").alias("id"), group.alias("group"), (F.col("own") > F.col("with")).cast("bigint").alias("later"))
    full = placed.join(same, "id").withColumn("side", F.col("copies") * 2 + F.col("later"))
    counts = _by_group(full, lambda ids, sides, x: _full_counts(ids, sides, x, cosine), f"id {kind}, links bigint")
    return groups.select(F.col("node").alias("id"), "component").join(counts.groupBy("id").agg(F.sum("links").alias("links")), "id").select("id", "component", "links")


def _best(found: list[DataFrame], keep: int) -> DataFrame:
    """The `keep` nearest others of each vector in all of `found`, and all its ties."""
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionAll(more)
    pair = F.struct("cosine", "other", "tie")
    near = F.slice(F.sort_array(F.collect_list(F.when(~F.col("tie"), pair)), asc=False), 1, keep)
    each = rows.groupBy("id", "other", "tie").agg(F.max("cosine").alias("cosine")).groupBy("id")
    both = each.agg(F.concat(near, F.collect_list(F.when(F.col("tie"), pair))).alias("n"))
    return both.select("id", F.explode("n").alias("n")).select("id", "n.other", "n.cosine", "n.tie")


def _tables_for(planes: int, cosine: float, recall: float) -> int:
    """Sets of `planes` random planes after which a pair at `cosine` has been on one side of all with probability `recall`."""
    together = (1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi) ** planes
    return 1 if together >= 1 else int(np.ceil(np.log(max(1 - recall, 1e-3)) / np.log1p(-together)))


def _sampled_links(vectors: DataFrame, n: int, cosine: float, few: int, kind: str) -> tuple[DataFrame, bool]:
    """Links `a`, `b` of sampled vectors `a`, and whether enough of these have at most `few` links or all are sampled.

    Of a vector with more links only some are listed, but more than `few`.
    """
    parts = max(1, -(-n // SAMPLED))
    links: DataFrame | None = None
    for part in range(min(parts, SAMPLES)):
        sample = vectors.where(F.pmod(F.xxhash64("id", F.lit(-1)), F.lit(parts)) == part).collect()
        if sample:
            more = _links_of(vectors, sample, cosine, few + 1, kind).checkpoint()
            links = more if links is None else links.unionAll(more)
            if links.groupBy("a").count().where(F.col("count") <= few).count() >= AUDITED:
                return links, True
    return links, parts <= SAMPLES


def _links_of(vectors: DataFrame, sample: list, cosine: float, most: int, kind: str) -> DataFrame:
    """Links `a`, `b` between the sample and all vectors, from each task at most `most` for each sampled one."""
    ids, x = np.array([r["id"] for r in sample]), _unit([r["v"] for r in sample])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), 4 * BLOCK):
                b = batch.iloc[start : start + 4 * BLOCK]
                others = b["id"].to_numpy()
                q, at = np.nonzero((x @ _unit(b["v"]).T >= cosine) & (ids[:, None] != others[None, :]))
                some = np.arange(len(q)) - np.searchsorted(q, q) + listed[q] < most
                listed += np.bincount(q, minlength=len(ids))
                yield pd.DataFrame({"a": ids[q[some]], "b": others[at[some]]})

    return vectors.mapInPandas(compare, f"a {kind}, b {kind}")


def _recall(known: DataFrame, groups: DataFrame, few: int) -> float:
    """Mean share of a sampled vector's links inside its group: the lower one of vectors with few and with many links."""
    a, b = (groups.select(F.col("node").alias(c), F.col("component").alias(f"in_{c}")) for c in "ab")
    inside = F.coalesce(F.col("in_a") == F.col("in_b"), F.lit(False)).cast("int")
    each = known.join(a, "a", "left").join(b, "b", "left").groupBy("a").agg(F.avg(inside).alias("share"), (F.count(F.lit(1)) <= few).alias("few"))
    return min((r["share"] for r in each.groupBy("few").agg(F.avg("share").alias("share")).collect()), default=1.0)
