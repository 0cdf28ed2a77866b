"""Bloom filters over 64-bit hashes, filled by many tasks and small enough to send to each of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts in which a filter is merged, and its largest size: 128 MB.
_SEGMENTS, MAX_BITS = 256, 1 << 30


def bits_for(hashes: int, max_bits: int = MAX_BITS) -> int:
    """A size at which few other hashes are found; at `max_bits` and beyond more are."""
    return min(max_bits, 1 << max(16, (8 * hashes).bit_length()))


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two bits of each hash, one row per hash."""
    h = hashes.view(np.uint64)
    return np.stack([h & np.uint64(bits - 1), (h >> np.uint64(32)) & np.uint64(bits - 1)], axis=1)


def fill(hashes: DataFrame, bits: int, times: int = 1) -> np.ndarray:
    """The filter of hashes that the only column of `hashes` holds `times` (1 or 2) times or more, as packed bits.

    Each task sends the bits that it set, and those it set for a repeated hash.  A bit set by two tasks
    counts as set for a repeated one: that holds for every hash that both have met.
    """
    span = max(8, bits // _SEGMENTS)

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [x.iloc[:, 0].to_numpy(dtype=np.int64) for x in batches]
        if not parts:
            return
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        once, twice = np.unique(_places(values, bits)), np.unique(_places(values[counts > 1], bits))
        for s in np.unique(once // np.uint64(span)).astype(int):
            own = [x[np.searchsorted(x, np.uint64(s * span)) : np.searchsorted(x, np.uint64((s + 1) * span))] - np.uint64(s * span) for x in (once, twice)]
            yield pd.DataFrame({"segment": [s], "once": [own[0].astype(np.uint32).tobytes()], "twice": [own[1].astype(np.uint32).tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        maps: dict[int, np.ndarray] = {}
        for x in batches:
            for s, once, twice in zip(x["segment"], x["once"], x["twice"], strict=True):
                seen = maps.setdefault(s, np.zeros(span, dtype=np.uint8))  # 1: set once, 2: set again
                at = np.frombuffer(once, dtype=np.uint32)
                seen[at] = np.minimum(seen[at] + 1, 2)
                seen[np.frombuffer(twice, dtype=np.uint32)] = 2
        for s, seen in maps.items():
            yield pd.DataFrame({"segment": [s], "bits": [np.packbits(seen >= times, bitorder="little").tobytes()]})

    sent = hashes.mapInPandas(collect, "segment int, once binary, twice binary").repartition("segment")
    out = np.zeros(bits // 8, dtype=np.uint8)
    for row in sent.mapInPandas(merge, "segment int, bits binary").collect():
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        out[row["segment"] * (span // 8) :][: len(part)] = part
    return out


def found(hashes: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; never False for one that is."""
    at = _places(hashes, 8 * len(filled))
    return ((filled[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def of(hashes: DataFrame) -> np.ndarray:
    """The filter of all `hashes`, of a size to suit them."""
    return fill(hashes, bits_for(hashes.count()))


def picker(hashes: DataFrame) -> Callable[[Column], Column]:
    """A condition on hashes that holds for all those in `hashes` and for few others."""
    filled = hashes.sparkSession.sparkContext.broadcast(of(hashes))

    @F.arrow_udf("boolean")
    def picked(h: pa.Array) -> pa.Array:
        return pa.array(found(h.to_numpy(zero_copy_only=False), filled.value))

    return picked
