"""What each pipeline stage keeps, with missing and repeated ids and columns named like internal ones."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from tests.llm.texts import prose, spaced

COLUMNS = "doc_id long, text string, n_chars long, kept_text string, row_key int, cluster string"


def words(seed: int, n: int = 120) -> list[str]:
    return prose(random.Random(seed), n, 5000)


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, len(t) if t else 0, "mine", 7, "c") for i, t in rows], COLUMNS).repartition(3)


def kept(df) -> list[tuple]:
    assert df.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    rows = df.collect()
    assert all((r["kept_text"], r["row_key"], r["cluster"]) == ("mine", 7, "c") for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=repr)


def test_one_of_each_group_stays(spark):
    a, b, c, d = (" ".join(words(seed)) for seed in range(4))
    near = a + " more"
    rows = [(5, a), (3, near), (9, a), (None, a), (4, b), (4, c), (None, d), (None, d), (7, b), (7, b), (1, None), (1, None), (2, "")]
    want = [(3, near), (4, b), (4, c), (None, d), (1, None), (1, None), (2, "")]
    assert kept(corpus_pipeline.keep_one_of_near_duplicates(spark, table(spark, rows), "")) == sorted(want, key=repr)
    repeated = [(3, a), (3, a), (8, a)]
    assert kept(corpus_pipeline.keep_one_of_near_duplicates(spark, table(spark, repeated), "")) == [(3, a)]


def test_passages_are_cut_in_place(spark):
    own, shared, other = words(1), words(2, 60), words(3)
    rows = [(1, " ".join(own[:60] + shared)), (2, " ".join(other + shared)), (None, " ".join(shared)), (3, None)]
    found = corpus_pipeline.cut_repeated_passages(spark, table(spark, rows), "")
    assert {r["doc_id"]: r["n_chars"] for r in found.collect()}[2] == len(" ".join(other)) + 1
    texts = {i: spaced(t) for i, t in kept(found)}
    assert texts == {1: own[:60] + shared, 2: other, None: shared, 3: []}


def test_benchmark_text_goes_whatever_its_id(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    item, clean = words(5, 30), words(6)
    spark.createDataFrame([("q1", " ".join(item))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(None, " ".join(item)), (None, " ".join(clean)), (4, " ".join(clean)), (4, " ".join(item + clean)), (5, None)]
    want = [(None, " ".join(clean)), (4, " ".join(clean)), (5, None)]
    assert kept(corpus_pipeline.drop_benchmark_text(spark, table(spark, rows), folder)) == sorted(want, key=repr)


def test_quality_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = [(i, " ".join(words(i, 60))) for i in range(40)]
    bad = [(100 + i, "buy now !!! " * 20) for i in range(40)]
    labels = [(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    rows = good + bad + [(None, good[0][1]), good[0]]
    found = corpus_pipeline.keep_good_quality(spark, table(spark, rows), folder)
    assert kept(found) == sorted(good + rows[-2:], key=repr)
    encoded = {r["doc_id"]: r for r in corpus_pipeline.encode_tokens(spark, table(spark, [(1, "a b"), (2, None)]), folder).collect()}
    assert encoded[1]["n_tokens"] == len(encoded[1]["input_ids"]) == 2 and encoded[1]["lossless"] and encoded[2]["n_tokens"] == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_tables(spark, name, stage):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert stage(spark, table(spark, []), folder).count() == 0, name
