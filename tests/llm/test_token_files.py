"""Stored token ids against the public tokenizer, their positions, and the layout of the files."""

from __future__ import annotations

import pathlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from feedpulse.llm import token_files
from feedpulse.llm.storage import new_folder
from feedpulse.llm.tokenization import tokenizer_file
from feedpulse.llm.word_tokens import WordTokenizer
from tests.llm.texts import corpus, frame


def vocabulary() -> str:
    return pathlib.Path(tokenizer_file(token_files.VOCABULARY_FILE)).read_text("utf-8")


def test_reused_words_give_the_tokenizers_ids():
    # Made-up strings of signs that a tokenizer may join, normalise or cut.
    signs = [*"aAbsStTdmlvre'’\"-.,<|>  \t\n019９\x00\x1c\x7f_éßÅİΣσς한국😀", "é", "̈", "\u0085", "‍", "'s", "'ll",
             "<|endoftext|>", "<|startoftext|>"]
    rng = random.Random(2)
    texts = [None, "", "  ", *("".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(5000)), "a" * 100_000]
    library, own = Tokenizer.from_str(vocabulary()), WordTokenizer(vocabulary())
    for lo in range(0, len(texts), 1000):
        part = texts[lo:lo + 1000]
        ids, ends = own.encode(pa.array(part), 7)
        want = [[*e.ids, 7] for e in library.encode_batch([t or "" for t in part], add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == want


def test_files_hold_every_document_in_order(spark):
    rows = [*corpus(), (None, "no id", 0), (5000, "last", 0)]
    folder = new_folder(spark, "tokens")
    token_files.write_tokens(token_files.tokenize(frame(spark, rows), vocabulary()), folder)
    library = Tokenizer.from_str(vocabulary())
    stored = token_files.read_tokens(spark, folder)
    start = 0
    found = sorted(stored.collect(), key=lambda r: r["start"])
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["input_ids"]) == (doc_id, start, len(ids), ids)
        start += len(ids)
    assert [r["start"] for r in stored.where("doc_id = 5000").collect()] == [start - 2]
    plan = stored.select("doc_id", "n_tokens").where("doc_id = 5000")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,5000)" in plan and "input_ids" not in plan


def test_layout_serves_selective_reads(spark):
    documents = spark.range(5000).selectExpr("id AS doc_id", "concat('word ', id % 7, ' and more') AS text").coalesce(1)
    folder = new_folder(spark, "tokens")
    token_files.write_tokens(token_files.tokenize(documents, vocabulary()).coalesce(1), folder)
    file = pq.ParquetFile(max(pathlib.Path(folder.removeprefix("file:")).glob("*.parquet"), key=lambda p: p.stat().st_size))
    columns = {c.path_in_schema.split(".")[0]: c for c in map(file.metadata.row_group(0).column, range(5))}
    assert "RLE_DICTIONARY" in columns["input_ids"].encodings and columns["doc_id"].encodings == ("DELTA_BINARY_PACKED",)
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())


def test_checksums_and_empty_tables(spark):
    stored = spark.createDataFrame([(1, 0, 2, [258, 1]), (2, 2, 1, [1])], "doc_id long, start long, n_tokens long, input_ids array<int>")
    want = {1: zlib.crc32(b"\x02\x01\0\0\x01\0\0\0"), 2: zlib.crc32(np.array([1], "<u4").tobytes())}
    assert {r["doc_id"]: r["ids_crc32"] for r in token_files.checksums(stored).collect()} == want
    folder = new_folder(spark, "tokens")
    token_files.write_tokens(token_files.tokenize(frame(spark, corpus()).where("false"), vocabulary()), folder)
    assert token_files.read_tokens(spark, folder).count() == 0
