"""Text quality from how well a text compresses against good and against bad examples.

Two zstandard dictionaries are trained on labelled text, one per class.  A text resembling the good
examples compresses better with the good dictionary, and the other way round.  Texts are compressed
in pieces, so a dictionary counts throughout a long text, and each piece gives the normalised
difference of its two sizes.  A logistic curve over that difference (of the whole text and of its
worst piece) and the compression rates turns sizes into a probability of being good.

Fitting uses a bounded sample: at most `per_class` labelled texts of each class, the first in the
order of a hash of their ids, and of these only texts of at most `max_chars` characters.  Scoring reads
every whole text and moves nothing between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmaster.llm.text import whole

PIECE = 2048
_LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Two trained dictionaries and the weights of the calibration curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self) -> _Scorer:
        return _Scorer(self)


class _Scorer:
    def __init__(self, model: CompressionModel) -> None:
        self._good, self._bad = _compressor(model.good), _compressor(model.bad)
        self._weights = np.array(model.weights)

    def sizes(self, text: str | None) -> list[float]:
        """Features of one text: size differences and compression rates, all without a unit."""
        data = (text or "").encode("utf-8", "surrogatepass")
        good, bad, raw = [], [], []
        for start in range(0, max(len(data), 1), PIECE):
            piece = data[start : start + PIECE]
            good.append(len(self._good.compress(piece)))
            bad.append(len(self._bad.compress(piece)))
            raw.append(len(piece) + 16)
        g, b, n = np.array(good, float), np.array(bad, float), np.array(raw, float)
        apart = (b - g) / (b + g)
        enough = n >= min(n.max(), 256)  # a short last piece says little
        total = n.sum()
        rate = (g.sum() + b.sum()) / (2 * total)
        low = ((g + b) / (2 * n))[enough].min()
        whole_apart = (b.sum() - g.sum()) / (b.sum() + g.sum())
        worst = apart[enough].min()
        short = 1 / np.sqrt(total)
        return [1.0, whole_apart, worst, np.tanh(20 * whole_apart), np.tanh(20 * worst), rate, rate * rate, low, low * low, short, short * short, short * rate]

    def scores(self, texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(_curve(np.array([self.sizes(t) for t in texts]), self._weights))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, source_size=PIECE, dict_size=len(dictionary), write_content_size=False, write_dict_id=False
    )
    return zstandard.ZstdCompressor(dict_data=data, compression_params=params)


def _curve(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def _dictionary(texts: list[str], size: int) -> bytes:
    pieces = [d[i : i + PIECE] for d in (t.encode("utf-8", "surrogatepass") for t in texts) for i in range(0, len(d), PIECE)]
    try:
        return zstandard.train_dictionary(size, pieces, level=_LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the examples themselves are the dictionary
        return b"".join(pieces)[-size:]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights by Newton's method, with a small penalty so that separable classes stay finite."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = _curve(x, w)
        gradient = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
        w -= np.clip(step, -25, 25)
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(texts: list[str], good: list[bool], dictionary_size: int = 32_768) -> CompressionModel:
    """Train on labelled texts.

    Even-numbered texts of each class make the dictionaries and the others the curve, so the curve is
    fitted on texts that the dictionaries have not seen.  With one class only, or no text, every score
    is the smoothed share of good texts.
    """
    y = np.array(good, dtype=float)
    share = (y.sum() + 1) / (len(y) + 2)
    if len(y) < 20 or not 0 < y.sum() < len(y):
        return CompressionModel(b"", b"", (float(np.log(share / (1 - share))), *[0.0] * 11))
    turn = np.where(y == 1, np.cumsum(y == 1), np.cumsum(y == 0)) % 2
    dictionaries = [_dictionary([t for t, g, k in zip(texts, y, turn, strict=True) if g == c and k == 0], dictionary_size) for c in (1, 0)]
    draft = CompressionModel(*dictionaries, (0.0,) * 12).scorer()
    seen = [(draft.sizes(t), g) for t, g, k in zip(texts, y, turn, strict=True) if k == 1]
    return CompressionModel(*dictionaries, tuple(_logistic(np.array([s for s, _ in seen]), np.array([g for _, g in seen]))))


def fit_from_tables(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    allowed: Column | None = None, per_class: int = 3000, max_chars: int = 20_000,
) -> CompressionModel:
    """Fit on a bounded sample of the labelled rows for which `allowed` holds.

    Rows without a label, or whose document is missing, are left out.  At most 2 * `per_class` ids are
    broadcast and as many texts of at most `max_chars` characters reach the driver.
    """
    usable = labels.where(F.col(label).isNotNull() & (F.lit(True) if allowed is None else allowed)).select(key, F.col(label).alias("_good"))
    order = [F.xxhash64(key), F.col(key)]
    sample = reduce(DataFrame.unionAll, [usable.where(F.col("_good") == c).orderBy(*order).limit(per_class) for c in (0, 1)])
    found = docs.select(key, whole(text).alias("_text")).where(F.length("_text") <= max_chars).join(F.broadcast(sample), key)
    rows = sorted(found.select(key, "_text", "_good").collect(), key=lambda r: (r[0], r[1]))
    return fit([r["_text"] for r in rows], [bool(r["_good"]) for r in rows])


def score(docs: DataFrame, model: CompressionModel, text: str = "text", name: str = "score") -> DataFrame:
    """Every row with `name`, the probability (0 to 1) that its text is good.

    NULL and empty texts are scored alike, as a text without content.  Equal texts get equal scores.
    """

    @F.pandas_udf("double")
    def good(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield scorer.scores(texts)

    return docs.withColumn(name, good(F.col(text)))
