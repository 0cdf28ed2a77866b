"""Removal of long passages that occur more than once, compared by polynomial prefix hashes.

A byte goes if it lies in a string of `length` bytes that also starts anywhere else in the corpus.  Every such
string has an anchor, the place in it with the least hash of `_GRAM` bytes.  Equal strings have equal anchors
at the same distance, so only strings around equal anchors need comparing:

1. A Bloom filter of anchors seen twice finds the few that can belong to a repeated string.
2. Around each of those, the stretch of text with all strings of this anchor is cut out.  Equal stretches,
   which exact copies consist of, count as one that occurs often.
3. Different stretches of one anchor meet in a group.  The hashes of all their strings, each a difference
   of two prefix hashes, are sorted together; equal neighbours are repeated strings.

Sorting the suffixes of all texts would take several bytes for every byte of text; this needs a few for
every hundred bytes, and texts leave their task only where something in them is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmaster.llm import bloom
from stationmaster.llm.hashing import Prefixes
from stationmaster.llm.text import whole

_GRAM = 48


class Anchored:
    """The strings of `length` bytes in a text by their anchors.

    Strings `first[i]` to `last[i]` (by their starts) have the anchor `anchor[i]`; `stretch[i]` is a hash
    of all the bytes that they cover.
    """

    def __init__(self, data: bytes, length: int) -> None:
        n = len(data) - length + 1
        if n < 1:
            self.anchor = self.stretch = np.zeros(0, dtype=np.uint64)
            self.first = self.last = np.zeros(0, dtype=np.int64)
            return
        gram = min(_GRAM, length)
        at = np.arange(len(data) - gram + 1)
        prefixes = Prefixes(data)
        h = prefixes.of(at, at + gram)
        least = _sliding_min((h >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), length - gram + 1)
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.first = np.concatenate([[0], 1 + np.flatnonzero(place[1:] != place[:-1])])
        self.last = np.append(self.first[1:] - 1, n - 1)
        self.anchor = h[place[self.first]]
        # Where the anchor stands in the stretch is part of its hash.
        self.stretch = prefixes.of(self.first, self.last + length) ^ (place[self.first] - self.first).astype(np.uint64)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values: of the end of one block and the beginning of the next."""
    blocks = np.append(x, np.full(-len(x) % width, np.iinfo(x.dtype).max, dtype=x.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _repeated(stretches: list[bytes], often: np.ndarray, length: int) -> list[np.ndarray]:
    """For each different stretch, which of its strings occur elsewhere; all stretches of an anchor are there."""
    sizes = np.array([len(s) for s in stretches])
    strings = sizes - length + 1
    stops = np.cumsum(strings)
    at = np.arange(stops[-1]) + np.repeat(np.cumsum(sizes) - sizes - (stops - strings), strings)
    hashes = Prefixes(b"".join(stretches)).of(at, at + length)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    found = np.repeat(often, strings)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return np.split(found, stops[:-1])


def _cut(data: bytes, marks: dict[int, bytes], length: int) -> tuple[bytes, int]:
    """`data` without its repeated strings, and the number of runs removed."""
    a, edge = Anchored(data, length), np.zeros(len(data) + 1, dtype=np.int64)
    for first, last, stretch in zip(a.first.tolist(), a.last.tolist(), a.stretch.view(np.int64).tolist(), strict=True):
        if bits := marks.get(stretch):
            starts = first + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), count=last - first + 1))
            edge[starts] += 1
            edge[starts + length] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), spans


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """`key`, `kept` (the remaining bytes), `n_bytes` (before), `n_removed` and `n_spans` for every row.

    Texts are their UTF-8 bytes, NULL an empty one; a passage may begin or end inside a character, so
    `kept` is binary.  Passages do not cross texts.  All copies go, the first included, and a string counts as
    repeated in its own text too, even where the two overlap.  Keys must be unique.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), whole(text).cast("binary").alias("data"))
    long = texts.where(F.octet_length("data") >= length)

    @F.arrow_udf("array<bigint>")
    def anchors(batch: pa.Array) -> pa.Array:
        def once_or_twice(data: bytes) -> np.ndarray:
            values, counts = np.unique(Anchored(data, length).anchor, return_counts=True)
            return np.concatenate([values, values[counts > 1]]).view(np.int64)

        return pa.array([once_or_twice(x.as_py()) for x in batch], pa.list_(pa.int64()))

    seen = long.select(F.explode(anchors("data")).alias("h"))
    size = long.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    twice = spark.sparkContext.broadcast(bloom.fill(seen, bloom.bits_for(2 * size // length), times=2))

    def suspected(data: bytes) -> tuple[Anchored, np.ndarray, np.ndarray]:
        """The different stretches around anchors that may be repeated, and how often each occurs."""
        a = Anchored(data, length)
        at = np.flatnonzero(bloom.found(a.anchor, twice.value))
        _, some, counts = np.unique(a.stretch[at], return_index=True, return_counts=True)
        return a, at[some], counts

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            for data in x["data"]:
                a, at, counts = suspected(bytes(data))
                if len(at):
                    yield pd.DataFrame({
                        "anchor": a.anchor[at].view(np.int64), "stretch": a.stretch[at].view(np.int64), "n": counts,
                        "bytes": [bytes(data[s:e]) for s, e in zip(a.first[at].tolist(), (a.last[at] + length).tolist(), strict=True)],
                    })

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def marked(rows: list[tuple]) -> pd.DataFrame:
            _, names, n, stretches = zip(*rows, strict=True)
            found = _repeated(list(stretches), np.array(n) > 1, length)
            return pd.DataFrame([(s, np.packbits(m).tobytes()) for s, m in zip(names, found, strict=True) if m.any()], columns=["stretch", "bits"])

        rows = (r for x in batches for r in zip(x["anchor"], x["stretch"], x["n"], x["bytes"], strict=True))
        some: list[tuple] = []  # whole groups, compared together: equal strings have equal anchors anyway
        for _, group in groupby(rows, key=lambda r: r[0]):
            own = list(group)
            if len(own) > 1 or own[0][2] > 1:
                some += own
            if len(some) >= 1000:
                yield marked(some)
                some = []
        if some:
            yield marked(some)

    pieces = long.select("data").mapInPandas(cut_out, "anchor bigint, stretch bigint, n bigint, bytes binary")
    different = pieces.groupBy("anchor", "stretch", "bytes").agg(F.sum("n").alias("n")).select("anchor", "stretch", "n", "bytes")
    marks = different.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "stretch bigint, bits binary").checkpoint()

    @F.arrow_udf("array<bigint>")
    def stretches(batch: pa.Array) -> pa.Array:
        def names(data: bytes) -> np.ndarray:
            a, at, _ = suspected(data)
            return a.stretch[at].view(np.int64)

        return pa.array([names(x.as_py()) for x in batch], pa.list_(pa.int64()))

    holders = long.select("id", F.explode(stretches("data")).alias("stretch")).join(marks, "stretch")
    holders = holders.groupBy("id").agg(F.collect_list(F.struct("stretch", "bits")).alias("marks")).checkpoint()
    touched = bloom.picker(holders.select(F.xxhash64("id")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            rows = []
            for i, data, found in zip(x["id"], x["data"], x["marks"], strict=True):
                kept, spans = (bytes(data), 0) if found is None else _cut(bytes(data), {m["stretch"]: m["bits"] for m in found}, length)
                rows.append((i, kept, len(data), len(data) - len(kept), spans))
            yield pd.DataFrame(rows, columns=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    marked = texts.withColumn("_touched", touched(F.xxhash64("id")))
    moved = marked.where("_touched").drop("_touched").join(holders, "id", "left")
    still = marked.where("not _touched").select("id", F.col("data").alias("kept"), F.octet_length("data").cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"))
    out = still.unionByName(moved.mapInPandas(cut, f"id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"))
    return out.withColumnRenamed("id", key)
