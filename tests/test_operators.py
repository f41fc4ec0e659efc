"""Operators checked against brute-force versions on small made-up rows: fixed and
automatic histograms, one-pass message accounts and materialized tables."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import activity, histogram
from feedpulse.sources.stage import materialize


def _counts(rows):
    return {(r[0], r.bin): r.n for r in rows}


def auto_edges(x) -> np.ndarray:
    """Edges by the automatic rule, written out: width = min(Freedman-Diaconis, Sturges),
    or Sturges when the IQR is 0 (recent numpy also caps the count by a square-root rule)."""
    x = np.asarray(x, dtype=float)
    q75, q25 = np.percentile(x, [75, 25])
    ptp = float(x.max() - x.min())
    sturges = ptp / (np.log2(x.size) + 1.0)
    fd = 2.0 * (q75 - q25) * x.size ** (-1.0 / 3.0)
    width = min(fd, sturges) if fd > 0 else sturges
    bins = int(np.ceil(ptp / width)) if width > 0 else 1
    return np.linspace(x.min(), x.max(), bins + 1)


def test_fixed_histogram_against_numpy(spark):
    rng = np.random.default_rng(11)
    vals = {"a": rng.uniform(0, 1, 500).tolist() + [0.0, 1.0, 0.5, 0.5],
            "b": rng.beta(2, 5, 300).tolist(),
            # Made-up group with only NULL and NaN values: kept, all bins zero.
            "c": [None, float("nan")]}
    rows = [(g, v) for g, vs in vals.items() for v in vs]
    df = spark.createDataFrame(rows, "metric string, p_value double")
    got = histogram.fixed_histogram(df, "p_value", "metric", 0.0, 1.0, 100).collect()
    assert len(got) == 300
    counts = _counts(got)
    for g in ("a", "b"):
        want = np.histogram(vals[g], bins=100, range=(0.0, 1.0))[0]
        assert [counts[(g, b)] for b in range(100)] == list(want)
    assert all(counts[("c", b)] == 0 for b in range(100))
    edges = {r.bin: (r.lo, r.hi) for r in got if r.metric == "a"}
    assert edges[0] == (0.0, 0.01) and edges[99][1] == 1.0


def test_fixed_histogram_clamps_values_outside_the_range(spark):
    df = spark.createDataFrame([("m", -0.5), ("m", 1.5), ("m", 0.25)], "metric string, p_value double")
    counts = _counts(histogram.fixed_histogram(df, "p_value", "metric", 0.0, 1.0, 4).collect())
    assert counts == {("m", 0): 1, ("m", 1): 1, ("m", 2): 0, ("m", 3): 1}


@pytest.mark.parametrize("case", ["normal", "ties", "skewed", "tiny", "two_values"])
def test_auto_bins_match_numpy(spark, case):
    rng = np.random.default_rng(3)
    x = {"normal": rng.normal(0.2, 0.1, 2000),
         "ties": rng.integers(0, 5, 700) / 4.0,
         "skewed": rng.exponential(0.05, 1500),
         "tiny": np.array([0.1, 0.4, 0.35]),
         "two_values": np.array([0.0] * 50 + [1.0] * 50)}[case]
    df = spark.createDataFrame([(1, float(v)) for v in x], "g int, v double")
    got = sorted(histogram.equal_width_histogram(df, "v", "g", "auto").collect(), key=lambda r: r.bin)
    want_counts, want_edges = np.histogram(x, bins=auto_edges(x))
    assert [r.n for r in got] == list(want_counts)
    assert [r.lo for r in got] == pytest.approx(list(want_edges[:-1]), abs=1e-12)
    assert got[-1].hi == pytest.approx(want_edges[-1], abs=1e-12)


def test_auto_bins_share_edges_across_groups(spark):
    rng = np.random.default_rng(8)
    a, b = rng.normal(0.2, 0.05, 800), rng.normal(0.25, 0.08, 600)
    rows = [(1, float(v)) for v in a] + [(2, float(v)) for v in b] + [(2, None), (1, float("nan"))]
    df = spark.createDataFrame(rows, "g int, v double")
    edges = auto_edges(np.concatenate([a, b]))
    counts = _counts(histogram.equal_width_histogram(df, "v", "g", "auto").collect())
    for g, x in ((1, a), (2, b)):
        assert [counts[(g, i)] for i in range(len(edges) - 1)] == list(np.histogram(x, bins=edges)[0])


def test_auto_bins_for_one_distinct_value(spark):
    df = spark.createDataFrame([(1, 0.3), (2, 0.3), (2, None)], "g int, v double")
    got = sorted((r.g, r.bin, r.lo, r.hi, r.n)
                 for r in histogram.equal_width_histogram(df, "v", "g", "auto").collect())
    assert got == [(1, 0, 0.3, 0.3, 1), (2, 0, 0.3, 0.3, 1)]


def test_user_message_activity_against_python(spark):
    # Made-up messages: a NULL receiver, a self-message, a NULL sender, a repeated row.
    msgs = [(1, 2), (1, 2), (2, 1), (3, None), (4, 4), (None, 5), (5, 1)]
    df = spark.createDataFrame(msgs, "user_id long, receiver_id long")
    sent, received = collections.Counter(), collections.Counter()
    for s, r in msgs:
        sent[s] += 1
        if r is not None:
            received[r] += 1
    want = sorted(((u, sent[u], received[u]) for u in set(sent) | set(received)), key=repr)
    got = sorted((tuple(r) for r in activity.user_message_activity(df).collect()), key=repr)
    assert got == want


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 7).groupBy("k").count()
    staged = materialize(df)
    assert sorted(staged.collect()) == sorted(df.collect())
    assert "LogicalRDD" in staged._jdf.queryExecution().analyzed().toString()
    assert math.isclose(staged.agg(F.sum("count")).first()[0], 1000)
