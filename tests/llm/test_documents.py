"""Every text operator against a brute-force version on small documents."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import decontaminate, license_scan, near_duplicates, quality_rules, substring_dedup
from feedpulse.llm.key_filter import key_filter
from feedpulse.llm.storage import row_key
from feedpulse.llm.words import SPACED, iter_words
from tests.llm.texts import LOWER, alnum, corpus, frame, prose, spaced


@pytest.fixture(scope="module")
def rows():
    return corpus()


def got(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates_reach_every_link(spark, rows, n, percent):
    sets = []
    for _, text, _ in rows:
        words = spaced((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = [row[0] for row in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    want = sorted(((row[0], len(s), g) for row, s, g in zip(rows, sets, group)), key=repr)
    found = near_duplicates.near_duplicate_components(frame(spark, rows), n, percent)
    assert got(found, "doc_id", "n_shingles", "component_id") == want


def test_repeated_passages_are_cut_from_later_documents(spark, rows):
    first: dict = {}
    for doc_id, text, _ in rows:
        words = spaced(text)
        for i in range(len(words) - 49):
            window = tuple(words[i:i + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    want = set()
    for doc_id, text, _ in rows:
        words, removed = spaced(text), set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < doc_id:
                removed |= set(range(i, i + 50))
        if removed:
            kept = " ".join(w for i, w in enumerate(words) if i not in removed)
            want.add((len(removed), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert want
    found = substring_dedup.cut_repeats(frame(spark, rows)).collect()
    assert {(r["n_removed"], r["kept_sha256"], " ".join(spaced(r["kept_text"]))) for r in found} == want


def test_passage_of_many_documents_is_looked_up_once(spark):
    rng = random.Random(5)
    passage = prose(rng, 300)
    rows = [(i, " ".join(f"d{i}_{k}" for k in range(60)) + " " + " ".join(passage), 0) for i in range(40)]
    documents = frame(spark, rows).select(row_key().alias("row_key"), "text")
    edges = {int(h) for w in iter_words(pa.array([" ".join(passage)]), SPACED) for h in substring_dedup.edges(w.hashes)[1].view("int64")}
    keys = key_filter(spark.createDataFrame([(h,) for h in edges], "edge long"), "edge")
    runs = substring_dedup.edge_runs(documents, keys).where(F.size("edges") > 5).collect()
    assert len(runs) == 40 and len({r["run"] for r in runs}) == 1
    cut = substring_dedup.cut_repeats(frame(spark, rows)).collect()
    assert sorted(r["n_removed"] for r in cut) == [300] * 39


def test_pairs_with_many_shared_shingles_are_listed_once(spark):
    shared = list(range(100, 130))
    nodes = spark.createDataFrame(
        [(g, 400, [g, *shared, 200 + g], g) for g in range(6)], "group long, size long, prefix array<long>, pivot_key long")
    lists = near_duplicates.shared_lists(nodes).withColumns({"low": F.col("group"), "high": F.col("group")})
    assert lists.count() == 6 * len(shared)
    pairs = got(near_duplicates.first_shared(lists, 80).where("xgroup < ygroup"), "xgroup", "ygroup")
    assert pairs == [(a, b) for a in range(6) for b in range(a + 1, 6)]


def test_near_duplicates_leave_little_on_storage(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(prose(rng, 900, 100_000)), 0) for i in range(300)]
    found = near_duplicates.near_duplicate_rows(frame(spark, rows))
    assert found.count() == 300
    stored = sum(os.path.getsize(urlparse(file).path) for file in found.inputFiles())
    assert 0 < stored < 200 * len(rows)


def test_benchmark_windows_cover_words(spark, rows):
    long_text = max((r[1] or "" for r in rows), key=len)
    items = [(1, " ".join(spaced(long_text)[50:90]).upper()), (2, "w1, w2"), (3, ""), (4, None), (10, "one"), (1, "w3 w3 w3")]
    windows = defaultdict(set)
    for item, text in items:
        words = alnum(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(str(item))
    want = []
    for doc_id, text, _ in rows:
        words, hit, names = alnum(text), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= of
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        want.append((doc_id, len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000_000, 7):
        found = decontaminate.report(decontaminate.find_benchmark(frame(spark, rows), benchmark, block))
        assert got(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(want, key=repr)


def test_quality_counts(spark, rows):
    rows = [*rows, (900, "a *b*\n\na *b*\n x \na *b*", 0)]
    want = []
    for doc_id, text, _ in rows:
        words = spaced(text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if spaced(line)]
        want.append((doc_id, len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                     len(lines) - len(set(lines)), len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    found = quality_rules.judge(frame(spark, rows))
    assert got(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
               "base_failed") == sorted(want, key=repr)
    assert found.where("kept AND base_failed").count() == 0


def test_quality_ratio_tells_symbols_from_prose(spark, rows):
    marked = [(1000 + i, " ".join(f"{w}***" for w in spaced(r[1])), 0) for i, r in enumerate(rows) if len(spaced(r[1])) in range(60, 200)]
    verdicts = {r["doc_id"]: r for r in quality_rules.judge(frame(spark, rows + marked[:8])).collect()}
    assert not any(verdicts[i]["kept"] for i, _, _ in marked[:8])


def test_quality_verdicts_hold_in_a_large_corpus(spark):
    # Made up for the test: prose full of words found once, and texts of marked words that only they share.
    rng = random.Random(5)
    clean = [(i, " ".join(w for k in range(500) for w in (f"c{i}x{k}", f"w{rng.randrange(200)}")), 0) for i in range(600)]
    marked = [(1000 + i, " ".join(f"w{rng.randrange(100)}***" for _ in range(100)), 0) for i in range(10)]
    one_symbol = [(2000, clean[0][1].replace("c0x", "d0x") + " #", 0)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(frame(spark, clean + marked + one_symbol)).collect()}
    assert kept == {i: i not in range(1000, 2000) for i in kept} and len(kept) == 611


def test_license_phrases_and_notices(spark):
    notice = license_scan.NOTICES["mit"]
    rows = [(1, "MIT License, mit\nlicense", 0), (2, None, 0), (3, "", 0), (4, "license mit", 0), (5, "x y " * 30 + notice, 0),
            (6, notice.replace("any person", "any other kind person"), 0), (7, "GNU General Public License; Apache License", 0),
            (7, "GNU General Public License; Apache License", 0), (8, " ".join(notice.split()[:6]), 0)]
    found = {r["doc_id"]: r for r in license_scan.scan(frame(spark, rows)).collect()}
    assert license_scan.scan(frame(spark, rows)).count() == len(rows)
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (2, 0, 2, "mit")
    assert [found[i]["labels"] for i in (2, 3, 4, 8)] == [""] * 4 and found[2]["first_word"] is None
    assert [(found[i]["base_labels"], found[i]["labels"]) for i in (5, 6)] == [("", "mit")] * 2
    assert found[5]["score"] == 1.0 and 0.5 <= found[6]["score"] < 1
    assert (found[7]["base_labels"], found[7]["n_base"]) == ("apache,gpl", 2)


def test_license_phrases_at_every_place(spark):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    rng = random.Random(5)
    words = ["MIT", "mit", "Apache", "General", "public", "License", "license", "licenses", "é", "x1"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", "\n", "-", ", "]) for _ in range(rng.choice([0, 1, 3, 12, 60]))), 0)
            for i in range(200)]
    rows.append((200, "x " * 300_000 + "mit license", 0))
    want = []
    for doc_id, text, _ in rows:
        found = alnum(text)
        places = [(i, label) for i in range(len(found)) for phrase, label in phrases.items()
                  if tuple(found[i:i + len(phrase)]) == phrase]
        at = [i for i, _ in places]
        want.append((doc_id, len(found), len(at), min(at, default=None), max(at, default=None),
                     ",".join(sorted({label for _, label in places}))))
    result = license_scan.scan(frame(spark, rows))
    assert got(result, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(want, key=repr)


def test_notices_with_longer_insertions(spark):
    words = license_scan.NOTICES["mit"].split()
    inserted = lambda n: " ".join(words[:14] + [f"x{i}" for i in range(n)] + words[14:])
    rows = [(1, inserted(5), 0), (2, inserted(200), 0), (3, " ".join(words[:12] + ["x"] * 5 + words[:12]), 0)]
    found = {r["doc_id"]: r for r in license_scan.scan(frame(spark, rows)).collect()}
    assert [found[i]["labels"] for i in (1, 2, 3)] == ["mit", "", ""] and found[1]["score"] == pytest.approx(23 / 26)


def test_empty_table(spark):
    none = frame(spark, corpus()).where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert substring_dedup.cut_repeats(none).count() == 0
    assert decontaminate.report(decontaminate.find_benchmark(none, benchmark)).count() == 0
    assert quality_rules.judge(none).count() == 0 and license_scan.scan(none).count() == 0
