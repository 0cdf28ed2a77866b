"""Near-duplicate texts by the Jaccard similarity of their word n-grams, joined in prefix trees.

A text's set is its distinct runs of `size` words.  Two texts link when the intersection of their sets is
at least `percent` % of the union.  The join is exact up to 64-bit hashes of n-grams:

1. Texts with equal sets form one class, and only the first of a class goes on.
2. All n-grams have one global order, rare ones first, from a count over the whole corpus in a table of
   fixed size.  A linked text may lack (100 - percent) % of the n-grams.  So of the first twice as many and
   two, at least half must be among the first of other texts, which few texts fulfil.  Which n-grams those
   are is found from packed hashes, about three bytes each; a filter of them then stops the other texts
   where they lie, and only what is left becomes rows.
   These n-grams are then counted exactly.  Linked sets share one of the rarer half of them, so sets are
   brought together by these, and hardly ever by a passage that many different texts quote.  Whatever is
   connected that way forms a block.
3. Each block's sets are stored in a prefix tree, frequent n-grams first.  One walk serves all sets of the
   block: the overlap with the path is counted once for everything below it, and a set leaves the walk
   where even all n-grams that remain on both sides could not make it similar enough, or where it is
   already connected with everything below.  Blocks of more than `slice_grams` n-grams are compared slice by slice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationmaster.llm import bloom
from stationmaster.llm.components import components
from stationmaster.llm.hashing import Prefixes, mixed
from stationmaster.llm.memory import give_back
from stationmaster.llm.text import whole
from stationmaster.session import ensure_checkpoint_dir

#: Counters in the table that orders n-grams, and the parts in which it is summed.
COUNTERS, _SEGMENTS = 1 << 22, 64
#: Rows of one n-gram that are looked at together.
_GRAM_ROWS = 20_000
#: Bits that choose the group in which hashes are compared, and hashes that a task packs at once.
_GROUP_BITS, _PACKED = 10, 1 << 21
_BLANK = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))


def shingle_sets(texts: Iterable[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `size` words, A-Z in lower case.

    A text of fewer words has one, of all its words; a text without words has none.  Texts are hashed
    together, about a megabyte at a time.
    """
    some, total = [], 0
    for text in texts:
        some.append((text or "").encode("utf-8").lower())  # bytes: A-Z only
        total += len(some[-1])
        if total >= 1 << 20:
            yield from _hashed_together(some, size)
            some, total = [], 0
    yield from _hashed_together(some, size)


def _hashed_together(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    data = b" ".join([b"", *texts, b""])
    blank = _BLANK[np.frombuffer(data, dtype=np.uint8)]
    edges = 1 + np.flatnonzero(blank[1:] != blank[:-1])
    starts = edges[::2]
    w = Prefixes(data).of(starts, edges[1::2])
    runs = _runs(w, size)
    ends = np.searchsorted(starts, 1 + np.cumsum([len(t) + 1 for t in texts])) if texts else []
    begin = 0
    for end in ends:
        h = runs[begin : end - size + 1] if end - begin >= size else _runs(w[begin:end], end - begin)
        begin = end
        h = np.sort(h)
        yield h[np.append(True, h[1:] != h[:-1])] if len(h) else h


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words."""
    n = len(words) - size + 1
    if n < 1 or not size:
        return np.zeros(0, dtype=np.uint64)
    h = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + (words[i : n + i] ^ np.uint64(i))
    return mixed(h)


def _counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often n-grams of each counter occur, as a coarse logarithm; `COUNTERS` bytes for any corpus."""
    span = COUNTERS // _SEGMENTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(COUNTERS, dtype=np.uint32)
        for x in batches:
            for s in shingle_sets(x.iloc[:, 0], size):
                np.add.at(found, s & np.uint64(COUNTERS - 1), np.uint32(1))
        if found.any():
            yield pd.DataFrame({"segment": range(_SEGMENTS), "counts": [zlib.compress(found[s * span : (s + 1) * span].tobytes(), 1) for s in range(_SEGMENTS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for x in batches:
            for s, c in zip(x["segment"], x["counts"], strict=True):
                total[s] = total.get(s, 0) + np.frombuffer(zlib.decompress(c), dtype=np.uint32).astype(np.uint64)
        for s, c in total.items():
            yield pd.DataFrame({"segment": [s], "logs": [(4 * np.log2(c + 1)).astype(np.uint8).tobytes()]})

    out = np.zeros(COUNTERS, dtype=np.uint8)
    for row in texts.mapInPandas(count, "segment int, counts binary").repartition("segment").mapInPandas(add, "segment int, logs binary").collect():
        out[row["segment"] * span :][:span] = np.frombuffer(row["logs"], dtype=np.uint8)
    return out


def _packed(hashes: np.ndarray) -> pd.DataFrame:
    """Hashes by `group`, their first bits.  Of the next 32 bits only the steps from one to the next are kept.

    The bytes of the steps are sorted by place, so that the upper ones, nearly all zero, take no room when compressed.
    """
    h = np.sort(hashes >> np.uint64(32 - _GROUP_BITS))
    groups, begin = np.unique(h >> np.uint64(32), return_index=True)
    steps = [np.diff(x.astype("<u4"), prepend=np.uint32(0)) for x in np.split(h, begin[1:])]
    return pd.DataFrame({"group": groups.astype(np.int32), "steps": [x.view(np.uint8).reshape(-1, 4).T.tobytes() for x in steps]})


def _unpacked(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.uint32)


def _cut_off(hashes: np.ndarray) -> np.ndarray:
    """What packing keeps of each hash, stirred anew."""
    return mixed(hashes >> np.uint64(32 - _GROUP_BITS))


def met_twice(packed: DataFrame) -> DataFrame:
    """`h`, the stirred rest of every hash that was packed twice or more."""

    def twice(group: int, parts: list[bytes]) -> pd.DataFrame:
        x = np.sort(np.concatenate([_unpacked(p) for p in parts]))
        again = np.unique(x[1:][x[1:] == x[:-1]]).astype(np.uint64) | np.uint64(group << 32)
        return pd.DataFrame({"h": mixed(again).view(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for x in batches for r in zip(x["group"], x["steps"], strict=True))
        for group, own in groupby(rows, key=lambda r: r[0]):
            yield twice(int(group), [steps for _, steps in own])
        give_back()

    return packed.repartition("group").sortWithinPartitions("group").mapInPandas(compare, "h bigint")


def tree_join(sets: list[np.ndarray], percent: int = 80) -> np.ndarray:
    """For each set, the least index of the sets it is connected with by links, itself included."""
    k = len(sets)
    sizes, label = np.array([len(s) for s in sets]), np.arange(k)
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    shared = int((counts > 1).sum())  # n-grams of a single set add to no overlap: they are left out of the tree
    owner, r = np.repeat(np.arange(k), sizes), rank[inverse]
    owner, r = owner[r < shared], r[r < shared]
    paths = [x.astype(">u4") for x in np.split(r[np.lexsort((r, owner))], np.cumsum(np.bincount(owner, minlength=k))[:-1])]
    by_text = sorted(range(k), key=lambda i: paths[i].tobytes())
    rows, at = [paths[i].astype(np.int64) for i in by_text], np.array(by_text)
    length = np.array([len(x) for x in rows])
    flat = np.sort(owner * (shared + 1) + r)  # for each set its path, one after the other
    begin = np.searchsorted(flat, np.arange(k) * (shared + 1))
    holders = owner[np.argsort(r, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(r, minlength=shared))])

    stack = [(0, k, 0, np.arange(k), np.zeros(k, dtype=np.int64))]
    while stack:
        lo, hi, depth, alive, overlap = stack.pop()
        below = label[at[lo:hi]]
        if (below == below[0]).all():
            other = label[alive] != below[0]
            alive, overlap = alive[other], overlap[other]
        if not len(alive):
            continue
        a, b = rows[lo], rows[hi - 1]
        n = min(len(a), len(b))
        apart = np.flatnonzero(a[depth:n] != b[depth:n])
        end = depth + int(apart[0]) if len(apart) else n
        if end > depth:
            step = np.concatenate([holders[first[t] : first[t + 1]] for t in a[depth:end]])
            overlap = overlap + np.bincount(step, minlength=k)[alive]
            passed = np.searchsorted(flat, alive * (shared + 1) + a[end - 1], side="right") - begin[alive]
        else:
            passed = overlap if not depth else np.searchsorted(flat, alive * (shared + 1) + a[depth - 1], side="right") - begin[alive]
        own = np.append(begin[1:], len(flat))[alive] - begin[alive]
        most = overlap + np.minimum(own - passed, length[lo:hi].max() - end)
        can = (100 + percent) * most >= percent * (sizes[alive] + sizes[at[lo:hi]].min())
        alive, overlap = alive[can], overlap[can]
        while lo < hi and length[lo] == end:  # sets that end here
            y = at[lo]
            near = alive[(100 + percent) * overlap >= percent * (sizes[alive] + sizes[y])]
            joined = np.unique(label[np.append(near, y)])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
            lo += 1
        if lo < hi and len(alive):
            nexts = np.array([x[end] for x in rows[lo:hi]])
            edges = [lo, *(lo + 1 + np.flatnonzero(nexts[1:] != nexts[:-1])).tolist(), hi]
            stack += [(s, e, end, alive, overlap) for s, e in zip(edges[:-1], edges[1:], strict=True)]
    return label


def blocks_of(grams: DataFrame) -> DataFrame:
    """`node` and `component` of the texts that may have links, from the first n-grams of all texts.

    `grams` has one row for each with the text's `id`, how many of them it must share (`need`), the `gram` and
    in how many `parts` its rows are looked at.  A text with n shared ones may lack n - need of them in a linked
    text, so the two have one in common among the rarest n - need + 1 of each.
    """
    grams = grams.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    holders, own = Window.partitionBy("gram", "part"), Window.partitionBy("id")
    shared = grams.withColumn("others", F.min("id").over(holders) != F.max("id").over(holders))
    # All rows of an n-gram need the same count; one in parts is frequent anyway.
    shared = shared.withColumn("held", F.when(F.col("parts") == 1, F.count(F.lit(1)).over(holders)))
    shared = shared.where(F.col("others") | (F.col("parts") > 1)).drop("others")
    near = shared.withColumn("spare", F.count(F.lit(1)).over(own) - F.col("need"))
    near = near.withColumn("at", F.row_number().over(own.orderBy("parts", "held", "gram"))).where("at <= spare + 1 and spare >= 0")
    # All holders of an n-gram hang from the least of them; the parts of a frequent one hang from the
    # n-gram itself, which is one more node.
    links = near.withColumn("least", F.min("id").over(holders))
    links = links.select("id", F.when(F.col("id") != F.col("least"), F.col("least")).when(F.col("parts") > 1, F.col("gram")).alias("to"))
    return components(links.where("to is not null"), "id", "to")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80, slice_grams: int = 200_000) -> DataFrame:
    """`key`, `n_shingles` and `component_id`, the least key reachable by links, for every row.

    NULL, empty and blank texts have no n-gram and link with nothing.  Keys must be unique.  Every link
    takes part, including those of groups of any size; they are not returned, as a group of near copies
    has as many as its size squared.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(key).alias("id"), whole(text).alias("text"))
    logs = _counts(texts.select("text"), size)
    usual = 2 * 2 ** (float(np.median(logs)) / 4)  # what a counter holds without a frequent n-gram
    order = spark.sparkContext.broadcast(logs)

    @F.arrow_udf("struct<n: bigint, same: binary>")
    def whole_set(batch: pa.Array) -> pa.Array:
        sets = shingle_sets((t.as_py() for t in batch), size)
        sums = np.array([(len(s), s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)) for s in sets], dtype=np.uint64).reshape(-1, 3)
        give_back()
        return pa.StructArray.from_arrays([pa.array(sums[:, 0].astype(np.int64)), pa.array([x.tobytes() for x in sums], pa.binary())], names=["n", "same"])

    members = texts.select("id", whole_set("text").alias("o")).select("id", "o.*").checkpoint()
    classes = members.where("n > 0").groupBy("same").agg(F.min("id").alias("first")).checkpoint()
    # Copies of an earlier text stay out, but for the few that the filter lets through.
    firsts = spark.sparkContext.broadcast(bloom.of(classes.select(F.xxhash64("first"))))

    def rarest(batch: Iterable[str | None], ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each text how many of its first n-grams it must share, these, and in how many parts their rows are looked at."""
        wanted = bloom.found(ids, firsts.value)
        for s in shingle_sets((t if w else None for t, w in zip(batch, wanted, strict=True)), size):
            logs = order.value[s & np.uint64(COUNTERS - 1)]
            apart = len(s) - -(-percent * len(s) // 100)  # n-grams that a linked text may lack
            first = np.argsort(logs, kind="stable")[: 2 * apart + 2]  # s is sorted: ties go by the n-gram itself
            parts = np.ceil(np.maximum((np.exp2(logs[first] / 4.0) - usual) / _GRAM_ROWS, 1)).astype(np.int32)
            yield min(apart + 1, len(first)), s[first], parts

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        some, total = [], 0
        for x in batches:
            for _, grams, parts in rarest(x["text"], x["h"].to_numpy()):
                some.append(grams[parts == 1])  # the others are frequent anyway
                total += len(some[-1])
                if total >= _PACKED:
                    yield _packed(np.concatenate(some))
                    some, total = [], 0
        if total:
            yield _packed(np.concatenate(some))
        give_back()

    packed = texts.select("text", F.xxhash64("id").alias("h")).mapInPandas(pack, "group int, steps binary")
    shared = spark.sparkContext.broadcast(bloom.of(met_twice(packed).checkpoint()))

    @F.arrow_udf("struct<need: int, grams: array<struct<gram: bigint, parts: int>>>")
    def held_by_others(batch: pa.Array, ids: pa.Array) -> pa.Array:
        some, all_parts, sizes, needs = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [0], []
        for need, grams, parts in rarest((t.as_py() for t in batch), ids.to_numpy(zero_copy_only=False)):
            held = bloom.found(_cut_off(grams), shared.value) | (parts > 1)
            if held.sum() < need:
                held[:] = False
            some.append(grams[held].view(np.int64))
            all_parts.append(parts[held])
            sizes.append(len(some[-1]))
            needs.append(need)
        give_back()
        columns = [pa.array(np.concatenate(some)), pa.array(np.concatenate(all_parts))]
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.StructArray.from_arrays(columns, names=["gram", "parts"]))
        return pa.StructArray.from_arrays([pa.array(needs, pa.int32()), lists], names=["need", "grams"])

    grams = texts.select("id", held_by_others("text", F.xxhash64("id")).alias("r"))
    grams = grams.select("id", "r.need", F.explode("r.grams").alias("g")).select("id", "need", "g.*")
    blocks = blocks_of(grams).checkpoint()
    inside = bloom.picker(blocks.select(F.xxhash64("node")))

    blocks = blocks.join(members.select(F.col("id").alias("node"), "n"), "node")
    slices = blocks.groupBy("component").agg(F.ceil(F.sum("n") / F.lit(slice_grams)).cast("int").alias("slices"))
    placed = blocks.join(slices, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
    # Two slices meet in one group, whose name is the smaller and the larger of them; a single slice stays alone.
    others = F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda i: (i != F.col("own")) | (F.col("slices") == 1))
    placed = placed.withColumn("other", F.explode(others))
    placed = placed.select("node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    together = texts.where(inside(F.xxhash64("id"))).join(placed, texts["id"] == placed["node"]).select("group", "id", "text")
    together = together.repartition("group").sortWithinPartitions("group", "id")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for x in batches for r in zip(x["group"], x["id"], shingle_sets(x["text"], size), strict=True))
        for _, group in groupby(rows, key=lambda r: r[0]):
            _, ids, sets = zip(*group, strict=True)
            ids = np.array(ids)
            yield pd.DataFrame({"a": ids, "b": ids[tree_join(list(sets), percent)]})
        give_back()

    kind = docs.schema[key].dataType.simpleString()
    found = components(together.mapInPandas(link, f"a {kind}, b {kind}"))
    rows = members.join(classes, "same", "left")
    out = rows.join(found, rows["first"] == found["node"], "left")
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
