"""Polynomial hashes of byte ranges, vectorised over a text.

Arithmetic is modulo 2**64.  A prefix sum of scaled bytes gives the hash of any range in a few operations.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {b: np.ones(1, dtype=np.uint64) for b in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1); kept and doubled as longer texts come."""
    p = _powers[base]
    while len(p) < n:
        p = np.concatenate([p, p * np.uint64(pow(base, len(p), 1 << 64))])
    if len(p) <= 1 << 22:
        _powers[base] = p
    return p[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with all bits stirred, so that any of them can serve as a bucket or an order."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Prefixes:
    """Hashes of ranges of `data`."""

    def __init__(self, data: bytes) -> None:
        b = np.frombuffer(data, dtype=np.uint8)
        self._sums = np.zeros(len(b) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[b] * powers(_BASE, len(b)), out=self._sums[1:])
        self._back = powers(_INVERSE, len(b) + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of each range; equal ranges have equal hashes wherever they start."""
        return mixed((self._sums[stop] - self._sums[start]) * self._back[start])
