"""Embedding vectors as whole numbers, and sums over them that Spark adds up.

Sums of floating-point numbers depend on the order of their rows, and so on how a cluster
splits them. Vectors are therefore turned into fixed-point numbers first: their sums are
exact and the same everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Arrow batches are cut to this many numbers before they are converted.
SLICE_NUMBERS = 1 << 20


def fixed_point(table: DataFrame, scale: int, shift: int = 0, vector: str = "embedding") -> DataFrame:
    """``table`` with ``vector`` as ``point``, an array of longs ``floor(scale * x) + shift``.

    Rows without a vector, or with a null, infinite or undefined number in it, are left out.
    A column of ``table`` that is named ``point`` is replaced.
    """
    numbers = F.col(vector).cast("array<double>")
    unusable = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.where(F.col(vector).isNotNull() & ~unusable)
            .withColumn("point", F.transform(numbers, lambda x: F.floor(x * F.lit(float(scale))) + F.lit(shift).cast("long"))))


def dimension(points: DataFrame) -> int:
    """The length of the vectors; 0 without any. Vectors of different lengths are an error."""
    shortest, longest = points.agg(F.min(F.size("point")), F.max(F.size("point"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have different lengths, from {shortest} to {longest}")
    return longest or 0


def matrix(column: pa.Array, dtype=np.int64) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row each."""
    return column.flatten().to_numpy().astype(dtype, copy=False).reshape(len(column), -1)


def slices(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of bounded size."""
    rows = max(1, SLICE_NUMBERS // max(dim, 1))
    for batch in batches:
        for lo in range(0, batch.num_rows, rows):
            yield batch.slice(lo, rows)


def add_up(points: DataFrame, dim: int, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``part(rows)`` over all rows, where ``part`` maps a matrix of points to a flat array.

    Each task adds up its own rows; Spark adds the tasks' arrays place by place, so the
    driver gets one array, however many tasks there are. ``kind`` is int or float.
    """
    name, dtype = ("long", np.int64) if kind is int else ("double", np.float64)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in slices(batches, dim):
            own = part(matrix(batch["point"])).astype(dtype, copy=False)
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    rows = (points.select("point").mapInArrow(sums, f"at int, value {name}")
            .groupBy("at").agg(F.sum("value").alias("value")).toArrow())
    out = np.zeros(rows.num_rows, dtype)
    out[rows["at"].to_numpy()] = rows["value"].to_numpy()
    return out
