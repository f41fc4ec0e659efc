"""Token ids of a corpus as Parquet files that serve whole scans and single documents.

A file holds a range of ascending document ids, with the ids as a list column. Token ids
are dictionary-encoded: a vocabulary of some ten thousand tokens then takes two bytes a
token. Document ids and positions grow from row to row and are stored as small
differences. Row groups have a bounded size, and pages a bounded number of rows; the page
index lets a reader of one document skip the others, and a reader of counts never opens
the ids.

Each row knows its position among the tokens of its own file. Where a file starts in the
corpus follows from the counts of the files before it, so no task sees more than one file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.storage import new_folder
from feedpulse.llm.tokenization import tokenizer_file
from feedpulse.llm.word_tokens import WordTokenizer
from feedpulse.llm.words import slices, text_bytes

VOCABULARY_FILE = "word_bpe_49k.json"
#: The id that ends every document.
END_ID = 1
#: Text that is encoded at once; a longer document stands alone.
TEXT_BYTES = 1 << 22
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000
LAYOUT = {
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    # Without a dictionary, whole numbers are stored as differences.
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_file": "false",
}
_ROW = "file int, doc_id long, start_in_file long, n_tokens long, input_ids array<int>"


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """A worker's tokenizer, kept for its next task with the words it knows."""
    return WordTokenizer(vocabulary)


def tokenize(documents: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every row, by ascending ``doc_id``, each file's rows in one task.

    ``vocabulary`` is the content of a tokenizer file. Null and empty texts have only the
    end id. Rows without an id come first; rows that share one are ordered by their text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        file, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, hi in slices(text_bytes(batch["text"])[1], TEXT_BYTES):
                ids, ends = tokenizer.encode(batch["text"].slice(lo, hi - lo), end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(hi - lo, file, np.int32)), batch["doc_id"].slice(lo, hi - lo), pa.array(at + ends[:-1]),
                     pa.array(np.diff(ends)), pa.ListArray.from_arrays(ends.astype(np.int32), ids)],
                    ["file", "doc_id", "start_in_file", "n_tokens", "input_ids"])
                at += int(ends[-1])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, _ROW))


def write_tokens(tokens: DataFrame, folder: str) -> None:
    """Write the rows of ``tokenize`` as one file a task, in the layout for selective reads."""
    tokens.write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, input_ids)`` of written files; ``start`` counts the tokens of all documents before.

    A filter on ``doc_id`` reads only the pages that may hold it, and a selection without
    ``input_ids`` none of the ids.
    """
    tokens = spark.read.schema(_ROW).parquet(folder)
    # One row per file: 30 MB for a million files, which hold 64 MB of text or more each.
    before = Window.orderBy("of_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (tokens.groupBy(F.col("file").alias("of_file")).agg(F.sum("n_tokens").alias("n"))
             .select("of_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start")))
    return tokens.join(F.broadcast(files), F.col("file") == F.col("of_file")).select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "input_ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` instead of ``input_ids``: CRC-32 of the ids as little-endian 32-bit numbers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["input_ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "input_ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files, read them back and list where each one stands."""
    with open(tokenizer_file(VOCABULARY_FILE), encoding="utf-8") as f:
        vocabulary = f.read()
    folder = new_folder(spark, "tokens")
    write_tokens(tokenize(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary), folder)
    return checksums(read_tokens(spark, folder))
