"""Tokens against the public tokenizers, archives by round trip, classifiers by held-out labels."""

from __future__ import annotations

import hashlib
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from feedpulse.llm import quality_classifier, token_counts, tokenization, toxicity, warc
from feedpulse.llm.storage import new_folder
from tests.conftest import data_dir
from tests.llm.texts import corpus, frame

ODD = [None, "", " ", "   ", "Hello  wörld\nfoo \t x ", "a" * 300, "     " * 9 + "x", "ﬁ ① é́ 😀😀", "<0x41> <s> </s>", "\x00a"]


def test_pieces_match_the_public_library(spark):
    path = tokenization.tokenizer_file(tokenization.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(i, t, 0) for i, t in enumerate(ODD + [r[1] for r in corpus()])]
    encoded = tokenization.encode(frame(spark, rows), path)
    ids = {r["doc_id"]: r for r in encoded.collect()}
    assert all(ids[i]["input_ids"] == library.encode(t or "") and ids[i]["lossless"] for i, t, _ in rows)
    assert {r["doc_id"]: r["text"] for r in tokenization.decode(encoded, path).collect()} == {i: t or "" for i, t, _ in rows}
    assert tokenization.encode(frame(spark, rows).where("false"), path).count() == 0


def test_pages_without_an_id_are_archived(spark):
    same = "<p>same</p>" * 20
    pages = spark.createDataFrame([(None, "u", same), (None, None, "short"), (4, "u", same)], "page_id long, url string, html string")
    folder = new_folder(spark, "warc")
    chunks = warc.read_archives(warc.write_archives(warc.payload_chunks(pages), folder), folder).collect()
    assert sorted(((c["record_id"], c["record_type"], c["data"].decode()) for c in chunks), key=repr) == [
        (4, "response", same), (None, "response", same), (None, "response", "short")]


def test_section_counts_add_up(spark):
    path = tokenization.tokenizer_file(token_counts.RANKS_FILE)
    with open(path, "rb") as f:
        encoding, _ = token_counts.tokenizer(f.read())
    rows = [(i, t, 0) for i, t in enumerate([*ODD, "one\ntwo \n\n three", "é\né"])]
    found = token_counts.count_sections(frame(spark, rows), path).collect()
    for i, text, _ in rows:
        own = sorted((r for r in found if r["doc_id"] == i), key=lambda r: r["section"])
        assert sum(r["n_tokens"] for r in own) == len(encoding.encode_ordinary(text or ""))
        assert "".join((text or "")[r["first_char"]:r["end_char"]] for r in own) == (text or "")
        assert len(own) == len((text or "").removesuffix("\n").split("\n"))


def test_long_white_space_gives_the_same_tokens(spark):
    path = tokenization.tokenizer_file(token_counts.RANKS_FILE)
    with open(path, "rb") as f:
        encoding, _ = token_counts.tokenizer(f.read())
    for spaces in (" " * 20_000, "\t \n" * 5000, "\u3000" * 12_000):
        for text in (f"a{spaces}b", f"{spaces}b", f"a{spaces}", spaces, f"a{spaces}\tb {spaces}!"):
            assert encoding.encode_ordinary(text) == encoding.words.encode_ordinary(text)
    rows = token_counts.count_sections(frame(spark, [(1, "one" + " " * 2_000_000 + "two", 0)]), path).collect()
    assert len(rows) == 1 and rows[0]["n_tokens"] > 2 and rows[0]["end_char"] == 2_000_006


def test_archives_are_read_one_task_a_file(spark):
    pages = spark.range(600).selectExpr("id AS page_id", "'u' AS url", "repeat(id, 50) AS html").repartition(6)
    folder = new_folder(spark, "warc")
    files = warc.write_archives(warc.payload_chunks(pages), folder)
    read = warc.read_archives(files, folder).select("record_id", F.spark_partition_id().alias("task")).distinct()
    assert files.count() > 1 and read.select("task").distinct().count() == files.count()


def test_archives_round_trip(spark):
    same = "<p>same</p>" * 20
    rows = [(5, "http://a", same), (3, "http://b", same), (9, None, same), (1, "u", None), (2, "u", ""), (4, "u", "short"),
            (6, "u", "short"), (7, "u", "WARC/1.1\r\n\r\nü" * 4000)]
    folder = new_folder(spark, "warc")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    files = warc.write_archives(warc.payload_chunks(pages, 1000), folder)
    chunks = warc.read_archives(files, folder, 700).collect()
    for page_id, _, html in rows:
        own = sorted((c for c in chunks if c["record_id"] == page_id), key=lambda c: c["chunk"])
        payload = (html or "").encode()
        revisit = html == same and page_id != 3
        assert own[-1]["declared_digest"] == hashlib.sha256(payload).hexdigest() and own[-1]["payload_bytes"] == len(payload)
        assert (own[-1]["record_type"], own[-1]["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
        assert b"".join(c["data"] for c in own) == (b"" if revisit else payload)
        assert all(len(c["data"]) <= 700 for c in own) and [c["last"] for c in own].count(True) == 1


@pytest.mark.parametrize("scores, label, least", [(quality_classifier.quality_scores, "quality", 0.95),
                                                  (toxicity.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, scores, label, least):
    folder = data_dir("sf0.01")
    found = scores(spark, folder).join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id")
    held = found.where(f"held_out AND {label} IS NOT NULL").select("predicted", label).collect()
    assert len(held) > 50 and sum(r[0] == r[1] for r in held) >= least * len(held)


def test_classifiers_without_labels_or_texts(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = frame(spark, [(1, None, 0), (2, "", 0), (3, "a b", 0), (3, "a b", 0)])
    for module in (quality_classifier, toxicity):
        scored = module.score(rows, module.fit(rows, labels)).collect()
        assert len(scored) == 4 and all(0 <= r["score"] <= 1 for r in scored)


def test_broken_archive_fails():
    with pytest.raises(ValueError):
        list(warc.iter_records(iter([b"WARC/1.1\r\nContent-Length: 5"])))
