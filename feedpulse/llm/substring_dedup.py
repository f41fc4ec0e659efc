"""Removing long passages that earlier documents already hold.

A passage repeats if a window of 50 consecutive words also starts in a document with a
smaller id. Storing every window would cost several times the text, so windows are
represented by a De Bruijn graph over few of their word k-mers:

* of each window's 25 k-mers of 26 words, the one with the smallest hash is kept. The
  choice depends on the window's words alone, so equal windows keep equal k-mers;
* kept k-mers are the graph's edges. Edges found in one document only are dropped;
* where every occurrence of one edge is followed by the same edge at the same distance,
  and the other way round, the two form a nonbranching path. Joining edges to these
  link facts compacts each document's edges into a few spans of whole paths;
* a window inside one span repeats exactly where the path does. Windows that reach
  over a span's end are looked up by the hash of their 50 words, which settles the
  places where paths meet.

Text is shuffled once, to the spans; after that only documents with repeated edges are
looked at again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.key_filter import key_filter, may_hold
from feedpulse.llm.storage import drop, row_key, written
from feedpulse.llm.words import SPACED, Words, iter_words, ngram_hashes, running_sum, span_hashes

WINDOW = 50
KMER = 26
#: k-mers per window; neighbouring edges then always overlap, so a path fixes all its words.
CHOICES = WINDOW - KMER + 1


def sliding(values: np.ndarray, n: int, least: np.ufunc) -> np.ndarray:
    """``least`` over every run of ``n`` values."""
    width = 1
    while 2 * width <= n:
        values = least(values[width:], values[:-width])
        width *= 2
    return values if width == n else least(values[n - width:], values[:len(values) - n + width])


def edges(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the k-mers that some window keeps, and the hash that each window keeps."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = ngram_hashes(words, KMER)
    smallest = sliding(hashes, CHOICES, np.minimum)
    around = np.zeros(len(hashes) + CHOICES - 1, np.uint64)
    around[CHOICES - 1:len(hashes)] = smallest
    at = np.flatnonzero(sliding(around, CHOICES, np.maximum) == hashes)
    return at, hashes[at], smallest


def _edge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [edges(w.hashes)[1] for w in iter_words(batch["text"], SPACED)]
        rows = pa.array(np.repeat(np.arange(len(found)), [len(hashes) for hashes in found]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(rows), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "edge"])


def runs_of(rows: np.ndarray, places: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of neighbouring places within a row, and a hash of each run's values."""
    opens = np.ones(len(rows), bool)
    opens[1:] = (np.diff(rows) != 0) | (np.diff(places) != 1)
    cuts = np.append(np.flatnonzero(opens), len(rows))
    return cuts, span_hashes(running_sum(values), cuts[:-1], cuts[1:]).view(np.int64)


def edge_runs(documents: DataFrame, keys: Broadcast) -> DataFrame:
    """``(row_key, start, run, edges, steps)``: neighbouring edges that ``keys`` may hold, as one row.

    ``steps`` are the edges' distances from ``start`` in words. Documents that share a passage
    have the same run there, with the same hash ``run``.
    """
    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, at, hashes = [], [], [], []
            for row, words in enumerate(iter_words(batch["text"], SPACED)):
                all_at, all_hashes, _ = edges(words.hashes)
                place = np.flatnonzero(may_hold(keys.value, all_hashes))
                rows.append(np.full(len(place), row))
                places.append(place)
                at.append(all_at[place])
                hashes.append(all_hashes[place])
            rows, places, at, hashes = (np.concatenate(x) for x in (rows, places, at, hashes))
            cuts, _ = runs_of(rows, places, hashes)
            steps = at - np.repeat(at[cuts[:-1]], np.diff(cuts))
            # Equal edges at other distances are another run.
            _, runs = runs_of(rows, places, hashes + steps.astype(np.uint64))
            bounds = pa.array(cuts.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"].take(pa.array(rows[cuts[:-1]])), pa.array(at[cuts[:-1]].astype(np.int32)), pa.array(runs),
                 pa.ListArray.from_arrays(bounds, pa.array(hashes.view(np.int64))),
                 pa.ListArray.from_arrays(bounds, pa.array(steps.astype(np.int32)))],
                ["row_key", "start", "run", "edges", "steps"])

    return documents.mapInArrow(join_up, "row_key long, start int, run long, edges array<long>, steps array<int>")


def run_paths(runs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``(run, paths)``: the compacted paths of every distinct run, as ``(start, end, first_doc)`` from the run's start."""
    in_run = Window.partitionBy("run").orderBy("place")

    def neighbour(shift) -> Column:
        """The edge right before or behind and its distance; null at a gap, an end or an edge found once."""
        beside = F.abs(shift("place").over(in_run) - F.col("place")) == 1
        return F.when(beside, F.xxhash64(shift("edge").over(in_run), F.abs(shift("at").over(in_run) - F.col("at"))))

    distinct = (runs.groupBy("run").agg(F.first(F.struct("edges", "steps")).alias("of"))
                .select("run", F.posexplode(F.arrays_zip("of.edges", "of.steps")).alias("place", "of"))
                .select("run", "place", F.col("of.edges").alias("edge"), F.col("of.steps").alias("at")))
    placed = written(distinct.join(repeated, "edge")
                     .withColumns({"behind": neighbour(F.lead), "before": neighbour(F.lag)}))

    def always_same(column: str) -> Column:
        return (F.count(column) == F.count(F.lit(1))) & (F.min(column) == F.max(column))

    links = written(placed.groupBy("edge").agg(always_same("behind").alias("one_behind"), always_same("before").alias("one_before")))
    joined = placed.select("edge", "run", "at", "place", "first_doc").join(links, "edge")
    goes_on = (F.col("one_before") & F.lag("one_behind").over(in_run) &
               (F.lag("place").over(in_run) == F.col("place") - 1))
    paths = (joined.withColumn("opens", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
             .withColumn("path", F.sum("opens").over(in_run)))
    found = written(paths.groupBy("run", "path")
                    .agg(F.min("at").alias("start"), (F.max("at") + KMER).alias("end"), F.max("first_doc").alias("first_doc"))
                    .groupBy("run").agg(F.collect_list(F.struct("start", "end", "first_doc")).alias("paths")))
    drop(placed, links)
    return found


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Per row with repeated edges, ``spans`` of ``(start, end, first_doc)`` in word positions.

    Each span is one compacted path, and ``first_doc`` the smallest id that has it. Edges are
    looked up once per distinct run of them, not once per document that has the run.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(row_key().alias("row_key"), "doc_id", "text")
    # Stored aggregates keep both sides of the joins plain shuffles, whose hot keys Spark can split.
    repeated = written(texts.mapInArrow(_edge_rows, "doc_id long, edge long").groupBy("edge")
                       .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                       .where("first_doc < last_doc").drop("last_doc"))
    runs = written(edge_runs(texts.select("row_key", "text"), key_filter(repeated, "edge")))
    paths = run_paths(runs, repeated)
    moved = F.transform("paths", lambda p: F.struct(
        (F.col("start") + p["start"]).alias("start"), (F.col("start") + p["end"]).alias("end"), p["first_doc"].alias("first_doc")))
    found = written(runs.select("row_key", "start", "run").join(paths, "run").select("row_key", moved.alias("spans"))
                    .groupBy("row_key").agg(F.flatten(F.collect_set("spans")).alias("spans")))
    drop(repeated, runs, paths)
    return found


def border_windows(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Starts of the windows that keep a repeated edge but reach over the end of every span."""
    at, hashes, smallest = edges(words)
    order = np.argsort(starts)
    span = np.searchsorted(starts[order], at, "right") - 1
    repeated = (span >= 0) & (at + KMER <= ends[order][np.maximum(span, 0)])
    whole = ends - starts >= WINDOW
    inside = np.zeros(len(smallest) + 1, np.int64)
    np.add.at(inside, starts[whole], 1)
    np.add.at(inside, ends[whole] - WINDOW + 1, -1)
    return np.flatnonzero((np.cumsum(inside)[:-1] == 0) & np.isin(smallest, hashes[repeated]))


def _spans_of(cell) -> np.ndarray:
    return np.stack([cell.values.field(k).to_numpy() for k in range(3)]).astype(np.int64)


def _border_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 512):
            part = batch.slice(lo, 512)
            at, hashes = [], []
            for words, spans in zip(iter_words(part["text"], SPACED), part["spans"]):
                start, end, _ = _spans_of(spans)
                windows = border_windows(words.hashes, start, end)
                at.append(windows.astype(np.int32))
                hashes.append(ngram_hashes(words.hashes, WINDOW)[windows].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part["row_key"], part["doc_id"], pa.array(hashes, pa.list_(pa.int64())), pa.array(at, pa.list_(pa.int32()))],
                ["row_key", "doc_id", "windows", "at"])


def window_runs(borders: DataFrame, keys: Broadcast) -> DataFrame:
    """``(row_key, doc_id, start, run, windows)``: neighbouring windows that ``keys`` may hold, as one row.

    Documents that share a passage have the same runs at its ends, with the same hash ``run``.
    """
    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, at = batch["windows"].flatten().to_numpy(), batch["at"].flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), batch["at"].value_lengths().to_numpy())
            found = may_hold(keys.value, windows)
            windows, at, row = windows[found], at[found], row[found]
            cuts, runs = runs_of(row, at, windows.view(np.uint64))
            start = cuts[:-1]
            rows = pa.array(row[start])
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"].take(rows), batch["doc_id"].take(rows), pa.array(at[start]), pa.array(runs),
                 pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(windows))],
                ["row_key", "doc_id", "start", "run", "windows"])

    return borders.mapInArrow(join_up, "row_key long, doc_id long, start int, run long, windows array<long>")


def repeated_windows(shared: DataFrame) -> DataFrame:
    """``(row_key, windows)``: starts of the border windows that a document with a smaller id has too.

    Windows are looked up once per distinct run, not once per document that has the run.
    """
    borders = written(shared.mapInArrow(_border_rows, "row_key long, doc_id long, windows array<long>, at array<int>")
                      .where(F.size("at") > 0))
    first = written(borders.select("doc_id", F.explode("windows").alias("window")).groupBy("window")
                    .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                    .where("first_doc < last_doc").drop("last_doc"))
    runs = written(window_runs(borders, key_filter(first, "window")))
    known = written(runs.groupBy("run").agg(F.first("windows").alias("windows"))
                    .select("run", F.posexplode("windows").alias("place", "window")).join(first, "window")
                    .groupBy("run").agg(F.collect_list(F.struct("place", "first_doc")).alias("known")))
    earlier = F.filter("known", lambda w: w["first_doc"] < F.col("doc_id"))
    found = written(runs.select("row_key", "doc_id", "start", "run").join(known, "run")
                    .select("row_key", F.transform(earlier, lambda w: F.col("start") + w["place"]).alias("at"))
                    .where(F.size("at") > 0).groupBy("row_key").agg(F.flatten(F.collect_set("at")).alias("windows")))
    drop(borders, first, runs, known)
    return found


def removed_words(n: int, spans: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which of ``n`` words lie in a repeated span of at least a window, or in a repeated window."""
    start, end = spans[0], spans[1]
    whole = end - start >= WINDOW
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.concatenate([start[whole], windows]), 1)
    np.add.at(change, np.concatenate([end[whole], windows + WINDOW]), -1)
    return np.cumsum(change)[:-1] > 0


def cut(words: Words, removed: np.ndarray, around: tuple[int, int]) -> bytes:
    """The text between the byte offsets ``around`` without the removed words and the space behind each."""
    follows = np.append(words.start[1:], around[1])
    keep = np.ones(around[1] - around[0], bool)
    for a, b in zip((words.start[removed] - around[0]).tolist(), (follows[removed] - around[0]).tolist()):
        keep[a:b] = False
    return words.data[around[0]:around[1]][keep].tobytes()


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        counts, digests, kept = [], [], []
        for i, words in enumerate(iter_words(batch["text"], SPACED)):
            spans = _spans_of(batch["spans"][i])
            spans = spans[:, spans[2] < batch["doc_id"][i].as_py()]
            windows = batch["windows"][i]
            windows = windows.values.to_numpy().astype(np.int64) if windows.is_valid else np.empty(0, np.int64)
            removed = removed_words(len(words.hashes), spans, windows)
            counts.append(int(removed.sum()))
            lead = len(texts[i]) - len(texts[i].lstrip())
            first = int(words.start[0]) - lead
            kept.append(cut(words, removed, (first, first + len(texts[i]))))
            digests.append(digest(kept[-1]))
        yield pa.RecordBatch.from_arrays(
            [batch["row_key"], pa.array(counts, pa.int64()), pa.array(digests), pa.array(kept, pa.binary()).cast(pa.string())],
            ["row_key", "n_removed", "kept_sha256", "kept_text"])


def digest(text: bytes) -> str:
    """SHA-256 of a text's words joined by one space."""
    return hashlib.sha256(b" ".join(text.split())).hexdigest()


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``(row_key, n_removed, kept_sha256, kept_text)`` of the documents that share long passages.

    Expects ``doc_id`` and ``text``. The text keeps its spacing around what stays. Rows
    that repeat a document give one row here; rows of one id never count as earlier than
    each other. Rows without an id or with fewer than 50 words have nothing to remove and
    are left out, as are all documents without a shared passage.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = written(documents.withColumn("row_key", row_key()).join(repeated_spans(documents), "row_key")
                     .select("row_key", "doc_id", "text", "spans"))
    return (shared.join(repeated_windows(shared), "row_key", "left")
            .select("row_key", "doc_id", "text", "spans", "windows")
            .mapInArrow(_cut_rows, "row_key long, n_removed long, kept_sha256 string, kept_text string")
            .where("n_removed > 0").dropDuplicates(["row_key"]))


def _whole_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [t.split() if t else [] for t in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["row_key"], batch["doc_id"], pa.array([len(w) for w in words], pa.int64()),
             pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words])],
            ["row_key", "doc_id", "n_words", "whole_sha256"])


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    whole = documents.select(row_key().alias("row_key"), "doc_id", "text").mapInArrow(
        _whole_rows, "row_key long, doc_id long, n_words long, whole_sha256 string")
    changed = cut_repeats(documents).select("row_key", "n_removed", "kept_sha256")
    return whole.join(changed, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
