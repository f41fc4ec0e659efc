"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Labelled texts become TF-IDF vectors over the terms that tell the classes apart: whole
words and word beginnings, since inflected and compound words share only a stem.
Equal vectors are one example with a vote count per class. An inverted index over the
examples keeps, for each term and block of examples, the largest weight: a block is
scored only if its upper bound can still beat the k-th best similarity found, so the
neighbours are exact. Votes weighted by similarity give the score, and the neighbours
are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.labelled import class_counts, held_out, training_sample
from feedpulse.llm.words import ALNUM_LOWER, iter_words, running_sum, span_hashes

#: Most labelled documents of each class that the index holds.
SAMPLE_PER_CLASS = 3000
#: Most terms that the vectors use, and what they need: association with the label, and the share
#: of toxic texts among those that have them.
MOST_TERMS = 4096
LEAST_CHI2 = 10.0
LEAST_SHARE = 0.7
#: Lengths of word beginnings in UTF-8 bytes.
STEMS = (4, 5, 6, 7, 8)
NEIGHBOURS = 15
BLOCK = 64


def sieve(terms: np.ndarray) -> np.ndarray:
    """A table over hash remainders that is true wherever a term may stand."""
    table = np.zeros(1 << 20, bool)
    table[terms % np.uint64(len(table))] = True
    return table


def counted(texts: pa.Array, among: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct terms and how often they occur; with a sieve, only terms that pass it."""
    for words in iter_words(texts, ALNUM_LOWER):
        found = [words.hashes]
        if len(words.hashes):
            first, last = words.start[0], words.end[-1]
            sums = running_sum(ALNUM_LOWER.values[words.data[first:last]])
            start, end = words.start - first, words.end - first
            for n in STEMS:
                longer = end - start > n
                found.append(span_hashes(sums, start[longer], start[longer] + n) ^ np.uint64(n))
        terms = np.concatenate(found)
        if among is not None:
            terms = terms[among[terms % np.uint64(len(among))]]
        yield np.unique(terms, return_counts=True)


def telling_terms(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
                  class_weights: np.ndarray) -> np.ndarray:
    """Sorted hashes of the terms that speak for toxicity.

    Their presence depends on the label (chi-squared test), and most texts that have
    them are toxic, at the class weights given.
    """
    if not examples:
        return np.empty(0, np.uint64)
    terms, at = np.unique(np.concatenate([t for t, _ in examples]), return_inverse=True)
    sizes = [len(t) for t, _ in examples]
    weight = class_weights[labels]
    present = np.bincount(at, weights=np.repeat(weight, sizes), minlength=len(terms))
    toxic = np.bincount(at, weights=np.repeat(weight * labels, sizes), minlength=len(terms))
    n, share = weight.sum(), (weight * labels).sum() / weight.sum()
    spread = present * share * (1 - share) * (1 - present / n)
    chi2 = np.divide((toxic - present * share) ** 2, spread, out=np.zeros_like(spread), where=spread > 1e-9)
    fit = (chi2 >= LEAST_CHI2) & (np.bincount(at) >= 3) & (toxic >= LEAST_SHARE * present)
    best = np.flatnonzero(fit)
    return np.sort(terms[best[np.lexsort((terms[best], -chi2[best]))[:MOST_TERMS]]])


@dataclass(frozen=True)
class ToxicityIndex:
    """Postings sorted by term and example; ``starts[t, b]`` opens term t's postings in block b."""

    terms: np.ndarray
    idf: np.ndarray
    starts: np.ndarray
    postings: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    votes: np.ndarray
    doc_ids: np.ndarray
    prior: float
    without: float

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A text's telling terms and their unit-length TF-IDF weights."""
        return tfidf(self.terms, self.idf, terms, counts)

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosine, best first, ties by position; zero cosines are left out."""
        bound = weights @ self.block_max[terms]
        best_at, best = np.empty(0, np.int64), np.empty(0)
        for block in np.lexsort((np.arange(len(bound)), -bound)).tolist():
            if bound[block] <= 0 or (len(best) == NEIGHBOURS and bound[block] < best[-1] - 1e-12):
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                a, b = self.starts[term, block], self.starts[term, block + 1]
                scores[self.postings[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hit = np.flatnonzero(scores)
            best_at, best = np.append(best_at, hit + block * BLOCK), np.append(best, scores[hit])
            keep = np.lexsort((best_at, -np.round(best, 12)))[:NEIGHBOURS]
            best_at, best = best_at[keep], best[keep]
        return best_at, best

    def score(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Probability of toxicity, and the neighbours with their cosines."""
        if not len(terms):
            return self.without, np.empty(0, np.int64), np.empty(0)
        at, cosine = self.nearest(terms, weights)
        votes = self.votes[at] * cosine[:, None] ** 2
        return float((votes[:, 1].sum() + self.prior) / (votes.sum() + 1)), self.doc_ids[at], cosine


def tfidf(known: np.ndarray, idf: np.ndarray, terms: np.ndarray, counts: np.ndarray):
    if not len(known):
        return np.empty(0, np.int64), np.empty(0)
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    hit = known[at] == terms
    weights = (1 + np.log(counts[hit])) * idf[at[hit]]
    return at[hit], weights / max(np.sqrt(weights @ weights), 1e-12)


def document_frequencies(documents: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of texts, and of those with each term, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, among = np.zeros(len(terms) + 1, np.int64), sieve(terms)
        for batch in batches:
            total[-1] += batch.num_rows
            for found, _ in counted(batch["text"], among):
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                    total[at[terms[at] == found]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    rows = (documents.select("text").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(len(terms) + 1, np.int64)
    out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return int(out[-1]), out[:-1]


def build_index(terms: np.ndarray, idf: np.ndarray, doc_ids: np.ndarray, labels: np.ndarray,
                examples: list[tuple[np.ndarray, np.ndarray]], class_weights: np.ndarray) -> ToxicityIndex:
    """Index the distinct vectors of the examples, similar ones side by side."""
    groups: dict[tuple, list] = {}
    without = np.zeros(2)
    for doc_id, label, (found, counts) in zip(doc_ids.tolist(), labels.tolist(), examples):
        at, weights = tfidf(terms, idf, found, counts)
        if not len(at):
            without[label] += class_weights[label]
            continue
        key = (tuple(at.tolist()), tuple(np.round(weights, 9).tolist()))
        entry = groups.setdefault(key, [np.zeros(2), doc_id])
        entry[0][label] += class_weights[label]
        entry[1] = min(entry[1], doc_id)
    keys = sorted(groups)
    blocks = len(keys) // BLOCK + 1
    rows = np.repeat(np.arange(len(keys)), [len(k[0]) for k in keys]).astype(np.int64)
    of = np.array([t for k in keys for t in k[0]], np.int64)
    weights = np.array([w for k in keys for w in k[1]], float)
    order = np.lexsort((rows, of))
    rows, of, weights = rows[order], of[order], weights[order]
    cell = of * blocks + rows // BLOCK
    edges = np.searchsorted(cell, np.arange(len(terms) * blocks + 1))
    starts = np.lib.stride_tricks.sliding_window_view(edges, blocks + 1)[::blocks] if len(terms) else np.zeros((0, 2), int)
    block_max = np.zeros(len(terms) * blocks)
    np.maximum.at(block_max, cell, weights)
    total = sum((g[0] for g in groups.values()), without)
    prior = (total[1] + 0.5) / (total.sum() + 1)
    return ToxicityIndex(
        terms, idf, np.ascontiguousarray(starts), rows, weights, block_max.reshape(len(terms), blocks),
        np.array([groups[k][0] for k in keys]).reshape(-1, 2), np.array([groups[k][1] for k in keys], np.int64),
        float(prior), float((without[1] + prior) / (without.sum() + 1)))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityIndex:
    """Index a bounded sample of labelled documents; word statistics come from all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(counted(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["label"],
                 pa.array([t.view(np.int64) for t, _ in rows], pa.list_(pa.int64())),
                 pa.array([n.astype(np.int32) for _, n in rows], pa.list_(pa.int32()))],
                ["doc_id", "label", "terms", "counts"])

    sample = (training_sample(documents, labels, "toxic", per_class)
              .mapInArrow(count, "doc_id long, label int, terms array<long>, counts array<int>").toArrow())
    doc_ids, label = sample["doc_id"].to_numpy(), sample["label"].to_numpy()
    terms, counts = sample["terms"].combine_chunks(), sample["counts"].combine_chunks()
    examples = [(terms[i].values.to_numpy().view(np.uint64), counts[i].values.to_numpy()) for i in range(len(label))]
    everywhere = np.array(class_counts(labels, "toxic"), float)
    weights = np.maximum(everywhere, 1) / np.maximum(np.bincount(label, minlength=2), 1)
    weights /= weights.max()
    telling = telling_terms(examples, label, weights)
    n, having = document_frequencies(documents, telling)
    return build_index(telling, np.log((n + 1) / (having + 1)) + 1, doc_ids, label, examples, weights)


def score(documents: DataFrame, index: ToxicityIndex) -> DataFrame:
    """``(doc_id, score, neighbours, similarities)`` for every row.

    Null and empty texts, and texts without a telling term, score the rate of toxicity
    among such examples and have no neighbours.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, among = shared.value, sieve(shared.value.terms)
        for batch in batches:
            rows = [index.score(*index.vector(*found)) for found in counted(batch["text"], among)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([r[0] for r in rows], pa.float64()),
                 pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                 pa.array([r[2] for r in rows], pa.list_(pa.float64()))],
                ["doc_id", "score", "neighbours", "similarities"])

    return documents.select("doc_id", "text").mapInArrow(
        apply, "doc_id long, score double, neighbours array<long>, similarities array<double>")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, with the labelled examples that say so."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = fit(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(documents, index).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours", "similarities")
