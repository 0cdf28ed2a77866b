"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash over the bytes of a text decides where it is cut, so equal passages are cut alike
wherever they stand.  A chunk that a worker still remembers, from any document, is not encoded again.  A cut may
split a word, so the ends of two neighbouring chunks are joined and encoded anew: from the last blank of
the one to the first blank of the other, where both agree with the encoding of the whole text, because no
token and no rule of the tokenizer reaches across a blank.

This holds for tokenizers that drop white space between words; `ChunkEncoder` refuses others.
Inside a new chunk, words already met are looked up too.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationmaster.llm.memory import give_back

#: Bytes that the rolling hash spans, the mean and the least chunk size, and how much a worker remembers.
WINDOW, MEAN_CHUNK, LEAST_CHUNK = 16, 1024, 256
CHUNKS_KEPT, WORDS_KEPT, LONGEST_KEPT = 8_000, 150_000, 64
_BLANKS = b"\t\n\x0b\x0c\r "
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def cuts(data: bytes) -> list[int]:
    """Ends of the chunks of `data`; whether a place is one depends on the `WINDOW` bytes before it."""
    h = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    span = 1
    while span < WINDOW:  # h covers `span` bytes; two neighbours make twice the span
        h[span:] = h[span:] + (h[:-span] << np.uint32(span))
        span *= 2
    ends, last = [], 0
    for at in (np.flatnonzero(h & np.uint32((MEAN_CHUNK - 1) << 16) == 0) + 1).tolist():
        if at - last >= LEAST_CHUNK:
            ends.append(at)
            last = at
    if last < len(data):
        ends.append(len(data))
    return ends


class ChunkEncoder:
    """Encodes and decodes whole texts as the tokenizer in the file `path` does; one per worker."""

    def __init__(self, path: str) -> None:
        self.path = path
        self._tokenizer: Tokenizer | None = None

    def _load(self) -> None:
        t = Tokenizer.from_file(self.path)
        t.no_truncation()
        t.no_padding()
        if len(t.encode("a  b", add_special_tokens=False).ids) != len(t.encode("a b", add_special_tokens=False).ids) or json.loads(t.to_str())["decoder"]:
            raise ValueError("chunk reuse needs a tokenizer that drops white space and joins tokens with spaces")
        self._tokenizer = t
        self._tokens = [t.id_to_token(i) for i in range(t.get_vocab_size())]
        self._words: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._chunks: dict[bytes, tuple[bytes, bytes, bytes]] = {}

    def _new_word(self, word: bytes) -> bytes:
        """Token ids of a run of bytes without blanks that isn't among the latest words.

        When these are `WORDS_KEPT`, they become the older ones; words used again come back from there.
        """
        out = self._older.get(word)
        if out is None:
            ids = self._tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
            out = np.array(ids, dtype="<u4").tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self._words) >= WORDS_KEPT:
                self._words, self._older = {}, self._words
            self._words[word] = out
        return out

    def _join(self, words: list[bytes]) -> bytes:
        found = list(map(self._words.get, words))
        if None in found:
            found = [x if x is not None else self._words.get(w) or self._new_word(w) for w, x in zip(words, found, strict=True)]
        return b"".join(found)

    def _chunk(self, data: bytes) -> tuple[bytes, bytes, bytes] | None:
        """The piece of a word at either end of a chunk and the ids of all between; None for a chunk without blanks."""
        known = self._chunks.get(data)
        if known is None:
            inner = data.split()
            if not inner or len(inner) == 1 and data[:1] not in _BLANKS and data[-1:] not in _BLANKS:
                return None if inner else (b"", b"", b"")
            head = b"" if data[0] in _BLANKS else inner.pop(0)
            tail = b"" if data[-1] in _BLANKS else inner.pop()
            known = head, self._join(inner), tail
            if len(self._chunks) >= CHUNKS_KEPT:
                self._chunks.clear()
            if len(data) <= 8 * MEAN_CHUNK:
                self._chunks[data] = known
        return known

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if self._tokenizer is None:
            self._load()
        data, out, start, open_word = text.encode("utf-8"), [], 0, []
        for end in cuts(data):
            parts = self._chunk(data[start:end])
            if parts is None:
                open_word.append(data[start:end])
            else:
                head, ids, tail = parts
                open_word.append(head)
                if word := b"".join(open_word):
                    out.append(self._join([word]))
                out.append(ids)
                open_word = [tail]
            start = end
        if word := b"".join(open_word):
            out.append(self._join([word]))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included."""
        if self._tokenizer is None:
            self._load()
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Every row with `ids`, the token ids of its whole text, and `decoded`, the text that they give back.

    `ids` is binary, each id a little-endian unsigned 32-bit integer.  NULL is read as an empty text, and
    texts without a word have no ids.  Texts stay in their task.
    """
    kept = docs.sparkSession.sparkContext.broadcast({})  # each worker keeps its encoder here from task to task

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept.value.setdefault("encoder", ChunkEncoder(tokenizer_path))
        for texts in batches:
            found = [encoder.encode(x.as_py() or "") for x in texts]
            plain = pa.array([encoder.decode(x) for x in found], pa.string())
            yield pa.StructArray.from_arrays([pa.array(found, pa.binary()), plain], names=["ids", "decoded"])
        give_back()

    return docs.withColumn("_both", both(F.col(text))).withColumns({ids: F.col("_both.ids"), decoded: F.col("_both.decoded")}).drop("_both")
