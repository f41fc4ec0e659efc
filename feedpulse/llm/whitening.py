"""Whitening of embeddings: uncorrelated components of equal spread.

Components are found from the triangular factor R of the centred rows, not from their
covariance, whose squared condition number would cost half of the digits. Shifted
CholeskyQR gets R with three passes: each adds up the rows' Gram matrix, whose Cholesky
factor then makes the rows more orthogonal. The first pass alone is unstable; a small
shift keeps its factor defined even for dependent dimensions, and the later passes repair
what the shift changed. The rows are never stored in orthogonal form: every task solves its
own with the factors so far. The singular values and vectors of R are those of all rows.

Method: T. Fukaya et al., Shifted Cholesky QR for computing the QR factorization of
ill-conditioned matrices, 2020.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.vectors import SLICE_NUMBERS, add_up, dimension, fixed_point, matrix, slices

PASSES = 3
#: Components whose singular value is a smaller part of the largest one are rounding errors.
LEAST_SPREAD = 1e-10


@dataclass(frozen=True)
class Whitening:
    """The fitted rows' number and sums, and one column of ``axes`` per component.

    ``axes`` are unit vectors divided by their standard deviation, by falling variance;
    ``explained`` is each component's share of the whole variance.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Distances from the mean; exact before the final division."""
        return (self.n * points - self.sums) / self.n

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Squared distances from the mean times ``n`` squared, as exact whole numbers."""
        apart = self.n * points - self.sums
        rough = (apart.astype(float) ** 2).sum(axis=1)
        exact = (apart * apart).sum(axis=1)
        # A sum from 2 ** 63 up to 2 ** 64 shows as a negative number; only larger ones need the rough sum.
        if (float(np.abs(points).max(initial=0)) * self.n >= 2 ** 62 or rough.max(initial=0) >= 1.5 * 2 ** 63
                or exact.min(initial=0) < 0):
            raise OverflowError("the exact deviation of a vector does not fit into 64 bits")
        return exact

    def transform(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ self.axes


def fit(points: DataFrame, components: int) -> Whitening:
    """Fit up to ``components`` components to every row of ``points`` (column ``point``).

    Fewer come back where the rows span fewer dimensions, none for an empty table and for
    equal rows.
    """
    dim = dimension(points)
    sums = add_up(points, dim, lambda rows: np.append(rows.sum(axis=0), len(rows)), int) if dim else np.zeros(1, np.int64)
    mean = Whitening(int(sums[-1]), sums[:-1], np.zeros((dim, 0)), np.zeros(0))
    if not mean.n:
        return mean
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        out = mean.centred(rows).T
        for factor in factors:
            out = np.linalg.solve(factor.T, out)
        return (out @ out.T).ravel()

    # Rows are multiplied slice by slice, so rounding grows with a slice and not with the table.
    shift = 11 * (SLICE_NUMBERS + dim * (dim + 1)) * np.finfo(float).eps / 2
    for _ in range(PASSES - 1):
        squares = add_up(points, dim, gram, float).reshape(dim, dim)
        if not squares.any():
            return mean
        factors.append(np.linalg.cholesky(squares + shift * np.trace(squares) * np.eye(dim)).T)
    # Nothing is solved with the last factor, so it may be singular and needs no shift.
    values, vectors = np.linalg.eigh(add_up(points, dim, gram, float).reshape(dim, dim))
    last = np.linalg.qr(np.sqrt(values.clip(0))[:, None] * vectors.T)[1]
    _, spread, axes = np.linalg.svd(np.linalg.multi_dot([last, *factors[::-1]]))
    kept = min(components, int((spread > LEAST_SPREAD * spread[0]).sum()))
    return Whitening(mean.n, mean.sums, axes[:kept].T * np.sqrt(mean.n) / spread[:kept], (spread ** 2 / (spread ** 2).sum())[:kept])


def identity_error(points: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened rows' covariance and the identity."""
    kept = model.axes.shape[1]
    if not kept:
        return 0.0

    def squares(rows: np.ndarray) -> np.ndarray:
        white = model.transform(rows)
        return (white.T @ white).ravel()

    covariance = add_up(points, len(model.sums), squares, float).reshape(kept, kept) / model.n
    return float(np.abs(covariance - np.eye(kept)).max())


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for every row of ``points``; ``whitened`` has one number per component."""
    shared = points.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(shared.value.sums)):
            rows = matrix(batch["point"])
            white = shared.value.transform(rows)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(shared.value.deviations(rows)), pa.ListArray.from_arrays(offsets, white.ravel())],
                ["vec_id", "deviation", "whitened"])

    return points.select(F.col("vec_id").cast("long").alias("vec_id"), "point").mapInArrow(
        apply, "vec_id long, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """Every embedding's leading whitened components, with the share of the variance that each explains."""
    points = fixed_point(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 1024, 100_000)
    model = fit(points, components)
    error = identity_error(points, model)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whiten(points, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
