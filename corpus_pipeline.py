"""From raw documents to token ids of a training corpus.

Each stage reads what the stage before it kept, and stores its own result: a failed run
loses one stage at most, and no plan grows over the whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import decontaminate, near_duplicates, quality_classifier, substring_dedup, tokenization
from feedpulse.llm.storage import drop, row_key, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_classifier.good_documents(docs, model)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in ``dropped`` (column ``row_key``)."""
    keys = dropped.select(F.col("row_key").alias("_row_key")).distinct()
    return docs.withColumn("_row_key", row_key()).join(keys, "_row_key", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Documents without an id come after all others. Texts without words are in no group and stay.
    """
    found = written(near_duplicates.near_duplicate_rows(docs).where("cluster IS NOT NULL").select("row_key", "doc_id", "cluster"))
    first = written(found.groupBy("cluster").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first"))
        .select(F.col("first.row_key").alias("row_key")))
    kept = without(docs, found.join(first, "row_key", "left_anti"))
    repeated = written(found.join(first, "row_key").groupBy("row_key").count().where("count > 1").select("row_key"))
    if repeated.isEmpty():
        return kept
    again = docs.withColumn("_row_key", row_key()).join(repeated.select(F.col("row_key").alias("_row_key")), "_row_key")
    return without(kept, repeated).unionByName(again.dropDuplicates(["_row_key"]).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that a document with a smaller id already holds."""
    changed = substring_dedup.cut_repeats(docs).select(F.col("row_key").alias("_row_key"), F.col("kept_text").alias("_kept_text"))
    cut = F.col("_kept_text").isNotNull()
    new = {"text": F.when(cut, F.col("_kept_text")).otherwise(F.col("text")),
           "n_chars": F.when(cut, F.length("_kept_text").cast("long")).otherwise(F.col("n_chars"))}
    return (docs.withColumn("_key", row_key()).join(changed, F.col("_key") == F.col("_row_key"), "left")
            .select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns)))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents of which benchmark items cover at least one word in twenty."""
    found = decontaminate.find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without(docs, written(decontaminate.report(found).where("contaminated").select("row_key")))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn every remaining document into SentencePiece ids."""
    return tokenization.encode(docs, tokenization.tokenizer_file(tokenization.MODEL_FILE)).select(
        "doc_id", F.size("input_ids").cast("long").alias("n_tokens"), "input_ids", "lossless")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document that all stages keep."""
    before, docs = None, spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, written(stage(spark, docs, data_dir))
        if stage is not STAGES[0][1]:
            drop(before)
    return docs
