"""Compressing vectors to a few bytes by product quantization in whole numbers.

Vectors are cut into parts, and each part becomes the number of its nearest entry in that
part's codebook. Codebooks are trained by alternating assignment and averaging over all
rows; all numbers are whole, so the codes do not depend on how the rows are split.

The nearest entry is looked up in a geometric near-neighbour access tree (S. Brin, 1995).
A node's split points know how near and how far the entries of every branch lie. By the
triangle inequality a part's distance to the split points then rules out whole branches
that cannot hold an entry as near as the best one so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.storage import written
from feedpulse.llm.vectors import add_up, dimension, fixed_point, matrix, slices

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Branches of a node; smaller sets of entries are compared one by one.
BRANCHES = 4
#: Numbers up to this size keep every squared distance exact in 64 bits.
MOST = 1 << 27


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """One row per point and one column per entry."""
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


@dataclass(frozen=True)
class Node:
    """Entries by their numbers in the codebook; the first ``len(near)`` of them split the others.

    ``near[i, j]`` and ``far[i, j]`` are bounds of the distance from split point i to the
    entries of branch j, rounded outwards.
    """

    numbers: np.ndarray
    entries: np.ndarray
    near: np.ndarray
    far: np.ndarray
    branches: tuple[Node | None, ...]

    @classmethod
    def of(cls, numbers: np.ndarray, entries: np.ndarray) -> Node | None:
        if not len(numbers):
            return None
        if len(numbers) <= BRANCHES:
            return cls(numbers, entries, np.empty((0, 0)), np.empty((0, 0)), ())
        splits = [0]
        while len(splits) < BRANCHES:
            # The entry that lies farthest from all split points so far is the next one.
            apart = squared_distances(entries, entries[splits]).min(axis=1)
            apart[splits] = -1
            splits.append(int(apart.argmax()))
        rest = np.setdiff1d(np.arange(len(numbers)), splits)
        apart = squared_distances(entries[rest], entries[splits])
        home = apart.argmin(axis=1)
        distance = np.sqrt(apart)
        near, far = np.full((BRANCHES, BRANCHES), np.inf), np.full((BRANCHES, BRANCHES), -np.inf)
        for j in np.unique(home):
            near[:, j], far[:, j] = outwards(distance[home == j].min(axis=0), -1), outwards(distance[home == j].max(axis=0), 1)
        return cls(numbers[splits], entries[splits], near, far,
                   tuple(cls.of(numbers[rest[home == j]], entries[rest[home == j]]) for j in range(BRANCHES)))

    def search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        """Improve ``best`` (squared distances) and ``number`` of the points in ``rows``.

        Equal distances go to the lower number. A branch is left out only if all its entries
        are farther than the best one, so ties are always decided by exact distances.
        """
        apart = squared_distances(points[rows], self.entries)
        for k, own in enumerate(self.numbers):
            better = (apart[:, k] < best[rows]) | ((apart[:, k] == best[rows]) & (own < number[rows]))
            best[rows[better]], number[rows[better]] = apart[better, k], own
        distance = np.sqrt(apart)
        for j, branch in enumerate(self.branches):
            if branch is not None:
                reach = outwards(np.sqrt(best[rows]), 1)[:, None]
                ruled_out = (outwards(distance, -1) - self.far[:, j] > reach) | (self.near[:, j] - outwards(distance, 1) > reach)
                left = rows[~ruled_out.any(axis=1)]
                if len(left):
                    branch.search(points, left, best, number)


def outwards(distance: np.ndarray, sign: int) -> np.ndarray:
    """A distance moved down or up by more than all rounding errors of a comparison."""
    return distance * (1 + sign * 1e-12) + sign * 1e-9


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and position, with a search tree per part."""

    entries: np.ndarray
    trees: tuple[Node, ...]

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebooks:
        return cls(entries, tuple(Node.of(np.arange(entries.shape[1]), part) for part in entries))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry and its squared distance, by row and part."""
        if np.abs(points).max(initial=0) > MOST:
            raise OverflowError(f"numbers beyond {MOST} would make squared distances inexact")
        parts = points.reshape(len(points), len(self.entries), -1)
        numbers = np.full(parts.shape[:2], self.entries.shape[1])
        best = np.full(parts.shape[:2], np.iinfo(np.int64).max)
        for p, tree in enumerate(self.trees):
            tree.search(parts[:, p], np.arange(len(points)), best[:, p], numbers[:, p])
        return numbers, best

    def sha256(self) -> str:
        """Digest of all entries' numbers in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def train(points: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for the rows of ``points`` (``vec_id`` and ``point``); None without rows.

    They start with the parts of the rows with the smallest ids, fewer than ``entries`` in a
    small table. Every round assigns all parts and moves each entry to the mean of its own,
    rounded down; entries without parts stay.
    """
    dim = dimension(points)
    if not dim:
        return None
    if dim % parts:
        raise ValueError(f"vectors of {dim} numbers can't be cut into {parts} equal parts")
    first = points.orderBy(F.asc_nulls_last("vec_id"), "point").select("point").limit(entries).toArrow()
    start = matrix(first["point"].combine_chunks())
    books = Codebooks.of(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        shape = books.entries.shape

        def assigned(rows: np.ndarray) -> np.ndarray:
            """Sums of each entry's parts, followed by their number."""
            numbers, _ = books.nearest(rows)
            out = np.zeros((*shape[:2], shape[2] + 1), np.int64)
            cut = rows.reshape(len(rows), parts, -1)
            for p in range(parts):
                np.add.at(out[p, :, :-1], numbers[:, p], cut[:, p])
                out[p, :, -1] = np.bincount(numbers[:, p], minlength=shape[1])
            return out.ravel()

        sums = add_up(points, dim, assigned, int).reshape(*shape[:2], -1)
        count = sums[:, :, -1:]
        books = Codebooks.of(np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books.entries))
    return books


def encode(points: DataFrame, books: Codebooks | None) -> DataFrame:
    """``(vec_id, label, codes, error)`` for every row; ``error`` sums the parts' squared distances."""
    shared = points.sparkSession.sparkContext.broadcast(books)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, shared.value.entries[:, 0].size if shared.value else 1):
            numbers, apart = shared.value.nearest(matrix(batch["point"]))
            offsets = np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.ListArray.from_arrays(offsets, numbers.ravel().astype(np.int32)),
                 pa.array(apart.sum(axis=1))], ["vec_id", "label", "codes", "error"])

    return points.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "point").mapInArrow(
        apply, "vec_id long, label long, codes array<int>, error long")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in eight bytes, with what the compression loses for it and for its label."""
    points = fixed_point(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 4096)
    books = train(points)
    # Stored before the join: one label may hold a large part of the rows, which Spark can then split.
    coded = written(encode(points, books))
    by_label = written(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(books.sha256() if books else None).cast("string").alias("codebooks_sha256"))
