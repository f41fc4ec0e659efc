"""Document quality from supervised subword embeddings.

Every word and character n-gram of a text has a learned vector, found by hashing; so
has the event that a word follows itself, which no single word can show. A document is the average of its vectors, and a softmax over that average gives the
probability of each class. Vectors and output weights are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled documents.

Once trained, averaging and output are linear, so each hashed feature shrinks to one
number and scoring a text is an average of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.labelled import class_counts, held_out, training_sample
from feedpulse.llm.words import SPACED_LOWER, iter_characters, iter_words, ngram_hashes, slices, text_bytes

BUCKETS = 1 << 17
NGRAMS = (3, 5)
DIMENSIONS = 8
#: Most labelled documents of each class that training reads.
SAMPLE_PER_CLASS = 1500
KEEP_FROM = 0.3
#: Text that is filtered at once; a longer document stands alone.
TEXT_BYTES = 1 << 21
#: Stands for a word that equals the word before it.
AGAIN = np.uint64(1)


@dataclass(frozen=True)
class QualityModel:
    """``weights[f]`` is feature f's share in the log odds of good quality."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        """Probability of good quality; a text without features gets the bias alone."""
        mean = float(self.weights[features].mean(dtype=np.float64)) if len(features) else 0.0
        return float(1 / (1 + np.exp(-np.clip(mean + self.bias, -50, 50))))


def iter_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed features of each text: its words, their immediate repeats and its character n-grams."""
    for words, characters in zip(iter_words(texts, SPACED_LOWER), iter_characters(texts)):
        again = np.count_nonzero(words.hashes[1:] == words.hashes[:-1])
        found = [words.hashes, np.full(again, AGAIN), *(ngram_hashes(characters, n) for n in NGRAMS)]
        yield (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], prior: tuple[int, int],
          epochs: int = 8, rate: float = 0.3, seed: int = 7) -> QualityModel:
    """Fit on ``(features, their shares in the text, label)`` triples.

    ``prior`` holds the number of 0 and 1 labels in the whole table: it undoes the
    class balance of the sample in the bias.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.uniform(-0.1, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            features, shares, label = examples[i]
            step = rate * (1 - done / steps)
            done += 1
            hidden = shares @ vectors[features]
            odds = np.exp(hidden @ output + bias - (hidden @ output + bias).max())
            error = odds / odds.sum()
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            # Shares are tiny in long texts; this scale moves the average by one step for any length.
            vectors[features] -= np.outer(shares * (step / float(shares @ shares)), back)
    seen = np.bincount([label for *_, label in examples], minlength=2) + 1
    shift = np.log((prior[1] + 1) / (prior[0] + 1)) - np.log(seen[1] / seen[0])
    direction = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ direction).astype(np.float32), float(bias[1] - bias[0] + shift))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Train on a bounded sample of labelled documents; without labels every text scores the same."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.unique(f, return_counts=True) for f in iter_features(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["label"],
                 pa.array([f.astype(np.int32) for f, _ in rows], pa.list_(pa.int32())),
                 pa.array([n.astype(np.float32) / max(1, n.sum()) for _, n in rows], pa.list_(pa.float32()))],
                ["doc_id", "label", "features", "shares"])

    sample = (training_sample(documents, labels, "quality", per_class)
              .mapInArrow(count, "doc_id long, label int, features array<int>, shares array<float>").toArrow())
    order = np.lexsort((sample["label"].to_numpy(), sample["doc_id"].to_numpy()))
    columns = [sample[c].combine_chunks() for c in ("features", "shares", "label")]
    examples = [(columns[0][i].values.to_numpy(), columns[1][i].values.to_numpy(), columns[2][i].as_py())
                for i in order.tolist()]
    return train([e for e in examples if len(e[0])], class_counts(labels, "quality"))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row; null and empty texts get the score of no evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(f) for f in iter_features(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(apply, "doc_id long, score double")


def good_documents(documents: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``documents`` with a score of at least ``keep_from``, all columns as they were."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(text_bytes(batch["text"])[1], TEXT_BYTES):
                part = batch.slice(lo, hi - lo)
                yield part.filter(pa.array([shared.value.score(f) >= keep_from for f in iter_features(part["text"])], pa.bool_()))

    return documents.mapInArrow(apply, documents.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, and whether it is good enough to keep.

    Repeated rows each give a row. ``held_out`` marks documents that training never sees.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
