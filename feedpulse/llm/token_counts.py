"""Token counts of the sections of documents.

Tokenizing sections one by one gives other tokens than the whole text, so a document is
encoded once and its tokens are attributed afterwards: token spans and section spans are
both sorted intervals over the same characters, and a token that crosses a border counts
for the section that holds its first character. Section counts therefore add up to the
document's.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tokenization import tokenizer_file

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How text is cut before byte pairs merge, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space as the pattern knows it, in runs so long that the pattern would run out of memory.
LONG_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Tokenizer:
    """Byte pair encoding of whole texts from a rank file's content."""

    def __init__(self, known: dict[bytes, int]):
        self.words = tiktoken.Encoding("byte_pairs", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        self.spaces = tiktoken.Encoding("space_runs", pat_str=r"\s+", mergeable_ranks=known, special_tokens={})

    def encode_ordinary(self, text: str) -> list[int]:
        """The ids of a text. Long white space is one piece, but for a last sign that a word may follow."""
        ids, done = [], 0
        for run in LONG_SPACES.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.words.encode_ordinary(text[done:run.start()]) + self.spaces.encode_ordinary(text[run.start():end])
            done = end
        return ids + self.words.encode_ordinary(text[done:])


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tuple[Tokenizer, np.ndarray]:
    """The encoding of a rank file's content, and each token's length in bytes."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(known.values()) + 1, np.int64)
    for token, rank in known.items():
        sizes[rank] = len(token)
    return Tokenizer(known), sizes


def section_counts(text: str, encoding: Tokenizer, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(first character, end, tokens)`` of each line of a text, line ends included."""
    raw = np.frombuffer(text.encode(), np.uint8)
    borders = np.flatnonzero(raw == 0x0A) + 1
    borders = np.concatenate([[0], borders[borders < len(raw)], [len(raw)]])
    tokens = sizes[np.asarray(encoding.encode_ordinary(text), np.int64)]
    starts = np.cumsum(tokens) - tokens
    counts = np.diff(np.searchsorted(starts, borders))
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[borders]
    return list(zip(characters[:-1].tolist(), characters[1:].tolist(), counts.tolist()))


def count_sections(documents: DataFrame, ranks_file: str) -> DataFrame:
    """``(doc_id, section, first_char, end_char, n_tokens)`` for every line of every row.

    Sections count from 0. A null or empty text has one empty section without tokens.
    """
    with open(ranks_file, "rb") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = tokenizer(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                found = [section_counts(t or "", encoding, sizes) for t in part["text"].to_pylist()]
                rows = np.array([s for f in found for s in f], np.int64).reshape(-1, 3)
                lengths = [len(f) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), lengths))),
                     pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                     *(pa.array(rows[:, k]) for k in range(3))],
                    ["doc_id", "section", "first_char", "end_char", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        apply, "doc_id long, section int, first_char long, end_char long, n_tokens long")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in every line of every document."""
    return count_sections(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file(RANKS_FILE))
