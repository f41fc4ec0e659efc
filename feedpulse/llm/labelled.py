"""Labelled examples: which rows a model may learn from, and a bounded sample of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training to measure the model: one id in five, by CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, label, text)`` of at most ``per_class`` labelled documents of each class.

    The sample takes the ids with the smallest hashes, so it is the same in every run
    and on every cluster. Rows without an id or a 0/1 label are not used.
    """
    usable = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
              .dropDuplicates(["doc_id"]))
    picked = reduce(DataFrame.unionAll, [
        usable.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for c in (0, 1)])
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text")


def class_counts(labels: DataFrame, label: str) -> tuple[int, int]:
    """How many usable labels say 0 and 1, over the whole table."""
    row = (labels.where(~held_out(F.col("doc_id")))
           .agg(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).first())
    return row[0], row[1]
