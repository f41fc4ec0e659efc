"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A grouped prefix join. Shingles are ordered from rare to common; two similar sets must
then share a shingle within a short prefix of each. Documents with equal sets are one
node; nodes with equal prefixes and sizes form one group, and only groups are joined on
their prefix shingles and filtered. Surviving group pairs expand to their members, whose
whole sets are compared.

Most pairs that share a rare shingle are otherwise unlike. Each node therefore carries a
sketch of 1,024 bits or more, set for every place that an odd number of its shingles falls on. Sets
differ in at least as many shingles as their sketches in bits, so most pairs end without
a look at their texts, and none that is similar enough is lost.

Links matter only as far as they connect documents. So the members of each shingle's list
are first compared with one pivot, the node with most copies; afterwards only pairs that
no common pivot connects are compared. A group of thousands of near copies thus costs
about one comparison per member instead of one per pair, and no link between components
is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.components import connected_components
from feedpulse.llm.key_filter import key_filter, may_hold
from feedpulse.llm.storage import drop, row_key, written
from feedpulse.llm.words import SPACED_LOWER, iter_words, ngram_hashes

#: Counters that estimate how common a shingle is; their number bounds what is broadcast.
COUNTERS = 1 << 17
SKETCH_BITS = 1 << 10
#: Larger sets fill such a sketch, so theirs has eight times the bits.
LARGE_SET = 1000


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-word shingles; shorter texts have their whole word sequence as one."""
    return np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else np.empty(0, np.uint64)


def shingle_counts(documents: DataFrame, n: int) -> np.ndarray:
    """How many documents' shingles fall on each counter, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for words in iter_words(batch["text"], SPACED_LOWER):
                np.add.at(total, (shingle_set(words.hashes, n) % np.uint64(COUNTERS)).astype(np.int64), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["counter", "n"])

    rows = (documents.select("text").mapInArrow(count, "counter int, n long")
            .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(COUNTERS, np.int64)
    out[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return out


def least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Shingles that sets of sizes ``a`` and ``b`` share at least if they are similar enough."""
    return F.ceil(F.lit(percent) * (a + b) / F.lit(100 + percent))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles on each place, as 64-bit words."""
    bits = 8 * SKETCH_BITS if len(shingles) > LARGE_SET else SKETCH_BITS
    places = (shingles % np.uint64(bits)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1).view(np.int64)


def maybe_similar(percent: int) -> Column:
    """Whether sizes and sketches of nodes a and b leave room for enough shared shingles.

    Sketches of different lengths say nothing.
    """
    bits = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.when(F.size("sketch_a") == F.size("sketch_b"), F.aggregate(bits, F.lit(0), lambda n, x: n + x)).otherwise(0)
    least = least_overlap(F.col("size_a"), F.col("size_b"), percent)
    return (least <= F.least("size_a", "size_b")) & (F.col("size_a") + F.col("size_b") - apart >= 2 * least)


def node_of(shingles: np.ndarray) -> int | None:
    """The key that equal sets share; none for an empty set."""
    return int(ngram_hashes(shingles, len(shingles)).view(np.int64)[0]) if len(shingles) else None


def row_nodes(documents: DataFrame, n: int) -> DataFrame:
    """``(row_key, doc_id, n_shingles, node)`` for every row of ``documents``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = [], []
            for words in iter_words(batch["text"], SPACED_LOWER):
                found = shingle_set(words.hashes, n)
                sizes.append(len(found))
                nodes.append(node_of(found))
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                ["row_key", "doc_id", "n_shingles", "node"])

    return documents.mapInArrow(describe, "row_key long, doc_id long, n_shingles long, node long")


def described_rows(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``row_nodes`` with each set's ``prefix`` and ``sketch``, which take far more room than the rest."""
    counts = documents.sparkSession.sparkContext.broadcast(shingle_counts(documents, n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, prefixes, sketches = [], [], [], []
            for words in iter_words(batch["text"], SPACED_LOWER):
                found = shingle_set(words.hashes, n)
                sizes.append(len(found))
                nodes.append(node_of(found))
                common = counts.value[(found % np.uint64(COUNTERS)).astype(np.int64)]
                length = len(found) + percent * len(found) // -100 + 1 if len(found) else 0
                prefixes.append(found[np.lexsort((found, common))[:length]].view(np.int64))
                sketches.append(sketch(found))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(prefixes, longs), pa.array(sketches, longs)],
                ["row_key", "doc_id", "n_shingles", "node", "prefix", "sketch"])

    return documents.mapInArrow(
        describe, "row_key long, doc_id long, n_shingles long, node long, prefix array<long>, sketch array<long>")


def node_sets(documents: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``(node, shingles)`` of the nodes in ``wanted`` (``node, row_key``), from one document each.

    Sets are built where the texts are read; only those of wanted rows, and a few others that
    the filter lets through, go on to the join.
    """
    keys = key_filter(wanted, "row_key")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.filter(pa.array(may_hold(keys.value, batch["row_key"].to_numpy())))
            for lo in range(0, part.num_rows, 512):
                some = part.slice(lo, 512)
                sets = [shingle_set(w.hashes, n).view(np.int64) for w in iter_words(some["text"], SPACED_LOWER)]
                yield pa.RecordBatch.from_arrays([some["row_key"], pa.array(sets, pa.list_(pa.int64()))], ["row_key", "shingles"])

    return (documents.select("row_key", "text").mapInArrow(read, "row_key long, shingles array<long>")
            .join(wanted, "row_key").dropDuplicates(["node"]).select("node", "shingles"))


def verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole sets are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = written(nodes.select("node", "row_key").join(ends, "node"))
    sets = written(node_sets(documents, wanted, n))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    found = written(
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))
    drop(wanted, sets)
    return found


def shared_lists(nodes: DataFrame) -> DataFrame:
    """``(shingle, group, size, at, before, pivot)`` of the prefix shingles that several nodes have.

    ``at`` is the shingle's place in the prefix, ``before`` the listed shingle in front of it
    (null for the first) and ``pivot`` the key of the list's node with most copies. A first count needs one number per shingle and node. Afterwards a filter
    drops the shingles found once, most of all, before the lists themselves are shuffled.
    """
    busy = written(nodes.select(F.explode("prefix").alias("shingle"), "pivot_key").groupBy("shingle")
                   .agg(F.count(F.lit(1)).alias("n"), F.max("pivot_key").alias("pivot")).where("n > 1").drop("n"))
    keys = key_filter(busy, "shingle")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch["prefix"]
            row = np.repeat(np.arange(len(prefix)), prefix.value_lengths().to_numpy())
            shingles = prefix.flatten().to_numpy()
            at = np.arange(len(row)) - np.searchsorted(row, row)
            found = may_hold(keys.value, shingles)
            shingles, row, at = shingles[found], row[found], at[found]
            rows = pa.array(row)
            before = pa.array(np.roll(shingles, 1), mask=np.diff(row, prepend=-1) != 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles), batch["group"].take(rows), batch["size"].take(rows), pa.array(at), before],
                ["shingle", "group", "size", "at", "before"])

    lists = written(nodes.select("group", "size", "prefix").mapInArrow(keep, "shingle long, group long, size long, at long, before long")
                    .join(busy, "shingle").distinct())
    drop(busy)
    return lists


def first_shared(lists: DataFrame, percent: int) -> DataFrame:
    """``(xgroup, ygroup)`` for the groups of each shingle's list that could be similar enough.

    Prefixes have one order, so a pair is taken where the first shingle that both have stands.
    If both also have the same listed shingle in front of it, the pair stands in an earlier
    list: groups that share a long passage give one row, not one per shingle of it. Groups
    whose nodes all have one and the same label, from ``low`` to ``high``, are connected already.
    """
    x, y = (lists.select("shingle", *(F.col(c).alias(f"{side}{c}") for c in ("group", "size", "at", "before", "low", "high")))
            for side in "xy")
    first = F.coalesce(F.col("xbefore") != F.col("ybefore"), F.lit(True))
    apart = ~((F.col("xlow") == F.col("yhigh")) & (F.col("xhigh") == F.col("ylow")))
    # Whether enough shingles are left from here on.
    least = least_overlap(F.col("xsize"), F.col("ysize"), percent)
    close = (F.col("xsize") - F.col("xat") >= least) & (F.col("ysize") - F.col("yat") >= least)
    return (x.join(y, (x["shingle"] == y["shingle"]) & (F.col("xgroup") <= F.col("ygroup")) & first & apart & close)
            .select("xgroup", "ygroup"))


def near_duplicate_rows(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(row_key, doc_id, n_shingles, cluster, component_id)`` for every row of ``documents``.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` in 100. ``cluster`` is the same for all documents that links connect, and
    ``component_id`` the smallest id among them. Null, empty and blank texts have no shingles:
    they have no cluster and stand alone. Repeated rows each give a row, with the same
    ``row_key``; rows without an id are compared like all others. A very long text is compared
    as a whole, by one task.
    """
    documents = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                 .select(row_key().alias("row_key"), "doc_id", "text"))
    # Prefixes and sketches are stored once per node only; reading the texts again takes less than storing them per row.
    rows = written(row_nodes(documents, shingle_words))
    nodes = (described_rows(documents, shingle_words, percent).where("node IS NOT NULL").groupBy("node")
             .agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"),
                  F.first("n_shingles").alias("size"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch")))
    # Nodes with more copies have larger pivot keys: four bits of their number, then the node itself.
    weight = F.least(F.floor(F.log2("copies") / 2), F.lit(7)).cast("long")
    nodes = written(nodes.withColumns({
        "group": F.xxhash64("size", "prefix"),
        "pivot_key": F.shiftleft(weight, 60).bitwiseOR(F.shiftrightunsigned("node", 4))}))
    listed = shared_lists(nodes)

    members = nodes.select("group", F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    pivots = nodes.select(F.col("pivot_key").alias("pivot"), F.col("node").alias("a"), F.col("size").alias("size_a"),
                          F.col("sketch").alias("sketch_a"))
    to_pivot = written(listed.select("pivot", "group").distinct().join(pivots, "pivot").join(members, "group")
                       .where(F.col("a") != F.col("b")).where(maybe_similar(percent)).select("a", "b").distinct())
    near_pivot = verified(to_pivot, nodes, documents, shingle_words, percent)

    # Nodes with the same label are linked to the same pivot, so they are connected already.
    labels = near_pivot.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("label"))
    labelled = written(nodes.select("node", "group", "size", "sketch").join(labels, "node", "left")
                       .withColumn("label", F.coalesce("label", "node")))
    spread = labelled.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    open_lists = listed.select("shingle", "group", "size", "at", "before").join(spread, "group")
    mixed = written(open_lists.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h"))
                    .where("l < h").select("shingle"))
    open_lists = written(open_lists.join(mixed, "shingle"))
    drop(listed, mixed)
    group_pairs = first_shared(open_lists, percent).distinct()
    a, b = (labelled.select(F.col("node").alias(n), F.col("label").alias(f"label_{n}"), F.col("group").alias(g),
                            F.col("size").alias(f"size_{n}"), F.col("sketch").alias(f"sketch_{n}"))
            for n, g in (("a", "xgroup"), ("b", "ygroup")))
    rest = written(
        group_pairs.join(a, "xgroup").join(b, "ygroup").where("label_a <> label_b").where(maybe_similar(percent))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(to_pivot.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    drop(open_lists, labelled, to_pivot)
    near_rest = verified(rest, nodes, documents, shingle_words, percent)
    found = connected_components(near_pivot.unionAll(near_rest))
    named = (nodes.select("node", "doc_id").join(found, "node", "left").withColumn("cluster", F.coalesce("component", "node")))
    smallest = named.groupBy("cluster").agg(F.min("doc_id").alias("component_id"))
    # Stored before the join: a node of many copies is then a plain shuffle key, which Spark can split.
    own = written(named.select("node", "cluster").join(smallest, "cluster"))
    drop(nodes, near_pivot, rest, near_rest)
    return rows.join(own, "node", "left").select(
        "row_key", "doc_id", "n_shingles", "cluster", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_components(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``, as in ``near_duplicate_rows``."""
    return near_duplicate_rows(documents, shingle_words, percent).select("doc_id", "n_shingles", "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_components(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 90)
