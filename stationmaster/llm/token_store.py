"""Token files: Parquet with one row per document, in the order of the documents.

Ids are a list column with dictionary encoding, 16 bits or less an id for usual vocabularies; counts and
offsets are delta- or run-length-friendly narrow columns of their own.  Small row groups and pages, with
the page index that Spark's writer adds, let a reader fetch the figures without the tokens, or the tokens
of a few documents without the rest.
"""

from __future__ import annotations

import codecs
import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationmaster.llm.text import whole

#: How byte-level BPE splits a text before merging.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Marks that are a part of their own behind a letter and before a space.
MARKS = ".,;:!?)"
WORDS_KEPT, LONGEST_KEPT = 350_000, 64
#: Bytes of text encoded together.
BATCH = 4 << 20


class _Words(dict):
    """Token ids of words after a space, found out when first asked for; None for what white space begins or ends.

    When these are `WORDS_KEPT`, they become the older ones; words used again come back from there.
    A word with a mark behind it is not kept beside the word itself.
    """

    def __init__(self, encode: Callable[[str], bytes], marks: dict[str, bytes]) -> None:
        super().__init__()
        self._encode, self._marks = encode, marks
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes | None:
        if word[-1:] in self._marks and word[:-1].isalpha():
            return self[word[:-1]] + self._marks[word[-1]]
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class ByteEncoder:
    """Encodes whole texts as the byte-level BPE tokenizer in the file `path` does; one per worker.

    A split always falls before a space that stands between two other characters than white space.  So
    texts are taken apart at their spaces, and each different word of a batch is looked up once.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self._tokenizer: Tokenizer | None = None

    def _load(self) -> None:
        t = self._tokenizer = Tokenizer.from_file(self.path)
        t.no_truncation()
        t.no_padding()
        self._merge = t.model.tokenize
        self._special = [x.content for x in t.get_added_tokens_decoder().values()]
        # Bytes that print stand for themselves in the vocabulary, the others for characters from 256 on.
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(256, 512))
        self._letters = "".join(chr(b if b in plain else next(others)) for b in range(256))
        self._words = _Words(self._word, {mark: self._whole(mark) for mark in MARKS})
        self._parts: dict[str, bytes] = {}

    def _whole(self, part: str) -> bytes:
        """Token ids of a part that is not split before merging."""
        letters, _ = codecs.charmap_decode(part.encode("utf-8"), "strict", self._letters)
        ids = [t.id for t in self._merge(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _part(self, part: str) -> bytes:
        if part[0] == " " and part[1:].isalpha():
            return self._words[part[1:]]
        found = self._parts.get(part)
        if found is None:
            found = self._whole(part)
            if len(part) <= LONGEST_KEPT:
                if len(self._parts) >= WORDS_KEPT:
                    self._parts.clear()
                self._parts[part] = found
        return found

    def _run(self, run: str) -> bytes:
        return b"".join(map(self._part, PATTERN.findall(run)))

    def _word(self, word: str) -> bytes:
        return self._whole(" " + word) if word.isalpha() else self._run(" " + word)

    def _alone(self, text: str) -> bytes:
        """A text with special tokens, or with spaces beside other white space: those do not split it."""
        if any(x in text for x in self._special):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        first, *rest = text.split(" ")
        out, run = [], [first]
        for piece in rest:
            if run[-1] and not run[-1][-1].isspace() and piece and not piece[0].isspace():
                word = self._words[run[1]] if len(run) == 2 and not run[0] else None
                out.append(word or self._run(" ".join(run)))
                run = ["", piece]
            else:
                run.append(piece)
        return b"".join([*out, self._run(" ".join(run))])

    def encode(self, texts: pa.StringArray, end_id: int) -> pa.ListArray:
        """Token ids of each text, followed by `end_id`; no text is NULL."""
        if self._tokenizer is None:
            self._load()
        pieces = pc.split_pattern(texts, " ")
        first, rest = pc.list_element(pieces, 0).to_pylist(), pc.list_slice(pieces, 1)
        words, counts = rest.flatten().dictionary_encode(), rest.value_lengths().to_numpy()
        found = list(map(self._words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False).tolist()))  # faster than to_pylist
        at, text_of = words.indices.to_numpy(), np.repeat(np.arange(len(texts)), counts)
        alone = np.array([not x or x[-1].isspace() for x in first], dtype=bool) & (counts > 0)
        alone[text_of[np.array([x is None for x in found], dtype=bool)[at]]] = True
        for special in self._special:
            alone |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        own = [self._alone(texts[i].as_py()) if a else self._run(x) for i, (a, x) in enumerate(zip(alone.tolist(), first, strict=True))]
        # Behind the words come what each text has of its own, and the end.  Texts encoded alone have no other words.
        at, counts = at[~alone[text_of]], np.where(alone, 0, counts)
        stops = np.cumsum(counts, dtype=np.int64)
        end = len(found) + len(own)
        edges = np.column_stack([np.arange(len(found), end), np.full(len(own), end)]).ravel()
        at = np.insert(at, np.column_stack([stops - counts, stops]).ravel(), edges)
        lists = _lists([x or b"" for x in found] + own + [struct.pack("<I", end_id)]).take(pa.array(at))
        ends = lists.offsets.to_numpy()[np.append(0, stops + 2 * np.arange(1, len(own) + 1))]
        return pa.ListArray.from_arrays(pa.array(ends), lists.values)


def _lists(ids: list[bytes]) -> pa.ListArray:
    stops = np.cumsum([0, *map(len, ids)]) // 4
    flat = pa.Array.from_buffers(pa.int32(), int(stops[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), flat)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text",
    parts: int | None = None, row_group_mb: int = 32, page_rows: int = 1000,
) -> None:
    """Encode every whole text and write the files below `path`, a folder that does not exist yet.

    Documents are range-partitioned by `key`: file after file, and inside each, keys rise.  Each row has
    the key, `part` and `ahead` (its file and the ids before it there), `n_tokens` and `tokens`, which end
    with `end_id`.  NULL and empty texts have the end id only.  A task that runs again writes the same file.
    """
    kept = docs.sparkSession.sparkContext.broadcast({})  # each worker keeps its encoder here from task to task
    kind = docs.schema[key].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept.value.setdefault("encoder", ByteEncoder(tokenizer_path))
        ahead = 0
        for batch in batches:
            if not len(batch):
                continue
            filled = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // BATCH
            edges = [0, *(1 + np.flatnonzero(np.diff(filled))).tolist(), len(batch)]
            for start, stop in pairwise(edges):
                rows = batch.slice(start, stop - start)
                tokens = encoder.encode(rows.column(1), end_id)
                sizes = tokens.value_lengths().to_numpy().astype(np.int64)
                stops = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(ahead + stops - sizes), pa.array(sizes), tokens], names=[key, "part", "ahead", "n_tokens", "tokens"])
                ahead += int(stops[-1])

    narrow = docs.select(key, whole(text).alias("_text"))
    ordered = (narrow.repartitionByRange(parts, key) if parts else narrow.repartitionByRange(key)).sortWithinPartitions(key)
    schema = f"{key} {kind.simpleString()}, part int, ahead bigint, n_tokens bigint, tokens array<int>"
    (
        ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, schema).write
        .option("compression", "zstd").option("parquet.enable.dictionary", "true").option("parquet.dictionary.page.size", str(1 << 20))
        .option("parquet.block.size", str(row_group_mb << 20)).option("parquet.page.row.count.limit", str(page_rows))
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows written below `path` with `start`, the number of ids of all documents before each.

    Offsets need the narrow columns only, and one row per file; a query without `tokens` never reads them.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(files), "part").withColumn("start", F.col("_before") + F.col("ahead")).drop("_before", "part", "ahead")


def ids_crc32(tokens: str) -> Column:
    """Unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def crc32(lists: pa.Array) -> pa.Array:
        flat = memoryview(np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), dtype="<u4")).cast("B")
        stops = 4 * np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True)], pa.int64())

    return crc32(F.col(tokens))
