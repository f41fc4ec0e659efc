"""Finding benchmark text inside training documents.

A benchmark item's windows are its runs of 13 consecutive words, or the whole item if
it is shorter. Their hashes are broadcast in blocks of bounded size; each document is
scanned once per block, window by window, and every hash hit is confirmed word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.storage import drop, row_key, written
from feedpulse.llm.words import ALNUM_LOWER, Words, iter_words, ngram_hashes

WINDOW = 13
#: Most benchmark windows that are broadcast at once.
BLOCK_WINDOWS = 1_000_000
_FOUND = "row_key long, covered array<int>, items array<string>"


def normalised(words: Words, at: int, n: int) -> bytes:
    return b" ".join(words.text(i) for i in range(at, at + n)).lower()


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``(hash, n, words, item_id)`` of every distinct window of every item."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, words in zip(batch["item_id"].to_pylist(), iter_words(batch["text"], ALNUM_LOWER)):
                n = min(WINDOW, len(words.hashes))
                if n and item is not None:
                    hashes = ngram_hashes(words.hashes, n).view(np.int64).tolist()
                    rows += [(h, n, normalised(words, i, n), item) for i, h in enumerate(hashes)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.string()))],
                ["hash", "n", "words", "item_id"])

    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
            .mapInArrow(cut, "hash long, n int, words binary, item_id string").distinct())


@dataclass(frozen=True)
class WindowSet:
    """One block of windows: sorted hashes per window length, and their words and items by hash."""

    hashes: dict[int, np.ndarray]
    items: dict[int, list[tuple[bytes, str]]]

    @classmethod
    def of(cls, rows: list) -> WindowSet:
        by_length: dict[int, set[int]] = {}
        items: dict[int, list[tuple[bytes, str]]] = {}
        for r in rows:
            by_length.setdefault(r["n"], set()).add(r["hash"] & (1 << 64) - 1)
            items.setdefault(r["hash"] & (1 << 64) - 1, []).append((bytes(r["words"]), r["item_id"]))
        return cls({n: np.array(sorted(h), np.uint64) for n, h in by_length.items()}, items)

    def find(self, words: Words) -> tuple[np.ndarray, set[str]]:
        """Positions of the words inside any occurrence of a window, and the items that occur."""
        covered, items = np.zeros(len(words.hashes), bool), set()
        for n, known in self.hashes.items():
            hashes = ngram_hashes(words.hashes, n)
            near = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for i in np.flatnonzero(known[near] == hashes).tolist():
                text = normalised(words, i, n)
                same = {item for want, item in self.items[int(hashes[i])] if want == text}
                if same:
                    covered[i:i + n] = True
                    items |= same
        return np.flatnonzero(covered).astype(np.int32), items


def find_benchmark(documents: DataFrame, benchmark: DataFrame,
                   block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``(row_key, doc_id, n_words, covered, items)`` for every row of ``documents``.

    ``covered`` lists the positions of the words that benchmark windows cover, ``items``
    the sorted ids of the items that occur, as strings. Both are empty for null and empty
    texts and for an empty benchmark; items without an id are ignored. A very long text is
    searched as a whole, by one task.

    The documents are scanned once per block of windows, and each block's finds are stored
    before the next one is broadcast, so tasks hold a single block whatever the benchmark's size.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).select(
        row_key().alias("row_key"), "doc_id", "text")
    windows = written(benchmark_windows(benchmark))
    blocks = -(-windows.count() // block_windows)
    finds = []
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == block).collect()
        shared = documents.sparkSession.sparkContext.broadcast(WindowSet.of(rows))
        finds.append(written(documents.select("row_key", "text").mapInArrow(_scan(shared), _FOUND)))
        shared.destroy()
    drop(windows)
    counted = documents.mapInArrow(_count_words, "row_key long, doc_id long, n_words long")
    none = F.array()
    if not finds:
        return counted.withColumns({"covered": none.cast("array<int>"), "items": none.cast("array<string>")})
    merged = reduce(DataFrame.unionAll, finds).groupBy("row_key").agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("covered", "items")))
    return counted.join(merged, "row_key", "left").select(
        "row_key", "doc_id", "n_words", *(F.coalesce(c, none).alias(c) for c in ("covered", "items")))


def _scan(shared):
    """The rows in which windows occur, with the words they cover and their items."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [(i, *shared.value.find(words)) for i, words in enumerate(iter_words(batch["text"], ALNUM_LOWER))]
            hits = [hit for hit in hits if len(hit[1])]
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"].take(pa.array([i for i, *_ in hits], pa.int64())), pa.array([at for _, at, _ in hits], pa.list_(pa.int32())),
                 pa.array([sorted(items) for *_, items in hits], pa.list_(pa.string()))], ["row_key", "covered", "items"])
    return scan


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.array([len(words.hashes) for words in iter_words(batch["text"], ALNUM_LOWER)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["row_key"], batch["doc_id"], counts], ["row_key", "doc_id", "n_words"])


def report(found: DataFrame) -> DataFrame:
    """Counts per row of ``find_benchmark``; contaminated from one covered word in twenty."""
    n_hit = F.size("covered").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), "items", "row_key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return report(find_benchmark(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet")))
