"""Whitening of vectors: projections on the principal components, each with variance 1 and uncorrelated.

The covariance is summed by many tasks from centred vectors; only one matrix of its size reaches the driver.
Its eigenvectors are found in single precision, where that is fast, and then corrected by the iteration of
Ogita and Aishima: a few matrix products in double precision, each of which doubles the right digits.
Eigenvalues too close together to be told apart are solved again among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Corrections after which double precision is reached, unless they stop changing anything before.
CORRECTIONS = 12


def complete(vector: str | Column) -> Column:
    """Whether a vector is there and has finite entries only."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(v.isNotNull() & finite, F.lit(False))


def _rows(batch: pd.DataFrame | pa.Array, size: int) -> np.ndarray:
    """The vectors of a batch as the rows of a matrix."""
    return batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, centre: np.ndarray | None) -> np.ndarray:
    """The count and sum of all vectors or, with a `centre`, the sum of their distances from it and of the products of these."""
    height = 1 if centre is None else size + 1

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, size + (centre is None)))
        for batch in batches:
            x = _rows(batch.column(0), size)
            if centre is None:
                total[0] += [*x.sum(axis=0), len(x)]
            else:
                x = x - centre
                total[0] += x.sum(axis=0)
                total[1:] += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(height, dtype=np.int32)), pa.array(list(total))], names=["row", "sums"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for x in batches:
            for row, sums in zip(x["row"], x["sums"], strict=True):
                total[row] = total.get(row, 0) + sums
        if total:
            yield pd.DataFrame({"row": list(total), "sums": list(total.values())})

    parts = vectors.mapInArrow(part, "row int, sums array<double>").repartition("row").mapInPandas(add, "row int, sums array<double>")
    return np.array([r["sums"] for r in sorted(parts.collect())])  # one row for each dimension


def mean_and_covariance(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors of `size` entries the only column holds, their mean, and their covariance (divisor n).

    Vectors are centred before they are multiplied, so a mean far from zero costs no digits; what rounding
    the mean leaves is taken off at the end.
    """
    *total, n = _summed(vectors, size, None)[0]
    mean = np.array(total) / max(n, 1)
    rest, *products = _summed(vectors, size, mean) / max(n, 1)
    return int(n), mean + rest, np.array(products) - np.outer(rest, rest)


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, to double precision."""
    scale = np.abs(matrix).max() or 1.0
    a, one = matrix / scale, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    last = np.inf
    for _ in range(CORRECTIONS):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        close = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        x = x + x @ np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        order = np.argsort(values)
        for cluster in np.split(order, 1 + np.flatnonzero(np.diff(values[order]) > close)):
            if len(cluster) > 1:  # turned until it is diagonal, whatever the other eigenvalues are
                own = x[:, cluster]
                middle = values[cluster].mean()
                x[:, cluster] = own @ np.linalg.eigh(own.T @ (a @ own - middle * own))[1]
        if close >= last / 2:  # only rounding is left
            break
        last = close
    x += x @ (one - x.T @ x) / 2  # right angles once more
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values)
    return values[order] * scale, x[:, order]


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: `(vector - mean) @ weights` has variance 1 in every component and no correlation."""

    n: int
    mean: np.ndarray
    weights: np.ndarray
    #: Share of the variance that each component explains.
    explained: list[float]

    def of(self, vector: str | Column) -> Column:
        """The whitened components of a `complete` vector column, most variance first."""
        mean, weights = self.mean, self.weights

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            out = (_rows(vectors, len(mean)) - mean) @ weights
            stops = np.arange(len(out) + 1, dtype=np.int32) * weights.shape[1]
            return pa.ListArray.from_arrays(pa.array(stops), pa.array(out.ravel()))

        return project(vector)


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """The whitening of all vectors of a table.

    Every vector must be `complete`, and all of one length.  Components in which the vectors do not vary can't
    be scaled and are left out, so there may be fewer than `components`: none for a table that is empty or
    has equal vectors only.  Repeated vectors count as often as they occur.
    """
    data = vectors.select(F.col(vector).cast("array<double>").alias("v"))
    size = data.agg(F.max(F.size("v"))).first()[0] or 0
    n, mean, covariance = mean_and_covariance(data, size) if size else (0, np.zeros(0), np.zeros((0, 0)))
    if not n or not covariance.any():
        return Whitening(n, mean, np.zeros((size, 0)), [])
    values, axes = eigen(covariance)
    kept = min(components, int((values > values[0] * size * 1e-14).sum()))
    return Whitening(n, mean, axes[:, :kept] / np.sqrt(values[:kept]), (values[:kept] / np.trace(covariance)).tolist())


def identity_error(whitened: DataFrame, size: int) -> float:
    """How far the covariance of `size` whitened components, the only column, is from the identity at most."""
    return float(np.abs(mean_and_covariance(whitened, size)[2] - np.eye(size)).max()) if size else 0.0
