"""Encoding documents to SentencePiece ids and back."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.pieces import Encoder, Vocabulary
from feedpulse.llm.words import slices, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
#: Text that is encoded at once; a longer document stands alone.
TEXT_BYTES = 1 << 21


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("set TOKENIZER_DIR or pass the folder that holds the tokenizer files")
    return os.path.join(folder, name)


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, input_ids, lossless)`` for every row of ``documents``.

    ``lossless`` tells whether decoding the ids gives the text back byte for byte; only
    texts with the tokenizer's own space sign lose it. Null and empty texts have no ids.
    The model file is read here, once; tasks get the vocabulary.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Encoder(Vocabulary.load(model_file)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(text_bytes(batch["text"])[1], TEXT_BYTES):
                part = batch.slice(lo, hi - lo)
                ids = shared.value.encode(part["text"])
                texts = part["text"].cast(pa.binary()).fill_null(b"")
                same = [t.as_py() == d for t, d in zip(texts, shared.value.decode(ids))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, pa.array(same, pa.bool_())],
                                                 ["doc_id", "input_ids", "lossless"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        apply, "doc_id long, input_ids array<int>, lossless boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, text)`` from ``doc_id`` and ``input_ids``; broken UTF-8 reads as U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(Encoder(Vocabulary.load(model_file)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.decode("utf-8", "replace") for t in shared.value.decode(batch["input_ids"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "input_ids").mapInArrow(
        apply, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them again."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode(documents, tokenizer_file(MODEL_FILE)).select(
        "doc_id", F.size("input_ids").cast("long").alias("n_tokens"), "input_ids", "lossless")
