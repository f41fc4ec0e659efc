"""Experiment units and statistics: known small-sample values, brute-force
cross-checks on random data, and DuckDB oracles on the shared tables."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import histogram, ranks, segments, significance
from feedpulse.plans import experiments as E
from tests.conftest import approx, assert_same_rows, data_dir, duck
from tests.tables import experiment_row, feed_row, write_tables
from tests.test_operators import auto_edges

ORACLES = {name: (getattr(E, name), getattr(E, name.upper() + "_SQL")) for name in [
    "active_users", "user_ctr", "user_ctr_attributes", "ctr_summary_by_arm", "boundary_ctr_counts",
    "arm_global_ctr", "smoothed_ctr", "linearized_likes", "hash_buckets", "bucket_ctr",
    "prob_superiority", "segment_profile", "segment_crosstab", "smoothed_ctr_summary",
    "ctr_histogram", "linearized_likes_histogram", "smoothed_ctr_histogram"]}
ORACLES["treatment_response_job"] = (E.treatment_response_job, E.TREATMENT_RESPONSE_SQL)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, dataset, name):
    fn, sql = ORACLES[name]
    assert_same_rows(fn(spark, data_dir(dataset)), duck(dataset), sql)


# Made-up units: (user, arm, likes, views). Arm 1 is control with pooled CTR 0.2,
# arm 2 treatment with pooled CTR 0.32.
UNITS = [(1, 1, 2, 10), (2, 1, 3, 10), (3, 1, 1, 5), (4, 1, 0, 5),
         (5, 2, 1, 10), (6, 2, 4, 10), (7, 2, 6, 20), (8, 2, 5, 10)]


@pytest.fixture(scope="module")
def small(spark, scratch):
    feed = []
    for user, arm, likes, views in UNITS:
        feed += [feed_row(user, 100, "view", "2024-04-23 10:00:00", exp_group=arm)] * views
        feed += [feed_row(user, 100, "like", "2024-04-24 10:00:00", exp_group=arm)] * likes
    # Rows outside the period or in another arm must not count.
    feed += [feed_row(1, 100, "like", "2024-04-29 00:00:00", exp_group=1),
             feed_row(9, 100, "view", "2024-04-23 10:00:00", exp_group=3)]
    return write_tables(spark, scratch, feed, [], [experiment_row(9001)])


def test_welch_on_raw_smoothed_and_linearized(spark, small):
    row = E.welch_ttest(spark, small, 9001).first()
    assert (row.n_treatment, row.n_control) == (4, 4)
    assert approx(row.t, 1.414214) and approx(row.dof, 5.515763) and approx(row.p_value, 0.211183)
    cmp = {(r.method, r.metric): r for r in E.method_comparison(spark, small, 9001).collect()}
    assert approx(cmp[("welch", "smoothed")].statistic, 1.968390)
    assert approx(cmp[("welch", "smoothed")].p_value, 0.107002)
    assert approx(cmp[("welch", "linearized")].statistic, 1.566699)
    assert approx(cmp[("welch", "linearized")].p_value, 0.187767)
    assert approx(cmp[("mann_whitney", "ctr")].statistic, 12.5)


def test_mann_whitney_and_superiority(spark, small):
    mw = E.mann_whitney_test(spark, small, 9001).first()
    assert mw.u == 12.5 and approx(mw.z, 1.168697) and approx(mw.p_value, 0.242526)
    ps = E.prob_superiority(spark, small, 9001).first()
    assert ps.p_greater == 0.75 and ps.p_tie == 0.0625
    assert ps.p_greater + ps.p_tie / 2 == mw.u / 16


def test_smoothed_and_linearized_values(spark, small):
    sm = {r.user_id: r.smoothed_ctr for r in E.smoothed_ctr(spark, small, 9001).collect()}
    want = {1: 0.2, 2: 0.266667, 3: 0.2, 4: 0.1, 5: 0.173333, 6: 0.373333, 7: 0.304, 8: 0.44}
    assert all(approx(sm[u], v) for u, v in want.items())
    lin = {r.user_id: r.linearized_likes for r in E.linearized_likes(spark, small, 9001).collect()}
    assert {u: round(v, 9) for u, v in lin.items()} == {1: 0, 2: 1, 3: 0, 4: -1, 5: -1, 6: 2, 7: 2, 8: 3}
    assert sum(lin[u] for u in (1, 2, 3, 4)) == pytest.approx(0.0, abs=1e-12)


def test_describe_treatment_arm(spark, small):
    units = E.experiment_units(spark, small, E.load_experiment(spark, small, 9001))
    row = ranks.describe(units, "ctr", ["exp_group"]).where("exp_group = 2").first()
    assert approx(row.mean, 0.325) and approx(row.std, 0.170783)
    assert (approx(row.q25, 0.25), approx(row.median, 0.35), approx(row.q75, 0.425)) == (True,) * 3


def test_units_with_likes_only(spark, scratch):
    # Made-up user with likes and no views: NULL ctr, counted as n_null, and a smoothed ctr
    # of (likes + 5g) / 5 = g + likes / 5, here g = 2 / 1.
    feed = [feed_row(1, 1, "like", "2024-04-23 10:00:00", exp_group=1),
            feed_row(2, 1, "view", "2024-04-23 10:00:00", exp_group=1),
            feed_row(2, 1, "like", "2024-04-23 10:00:00", exp_group=1),
            feed_row(3, 1, "view", "2024-04-23 10:00:00", exp_group=2)]
    d = write_tables(spark, scratch, feed, [], [experiment_row(9001)])
    units = {r.user_id: r for r in E.smoothed_ctr(spark, d, 9001).collect()}
    assert units[1].ctr is None and approx(units[1].smoothed_ctr, 2.2)
    b = {r.exp_group: r for r in E.boundary_ctr_counts(spark, d, "2024-04-22", "2024-04-28").collect()}
    assert (b[1].n_users, b[1].n_zero, b[1].n_one, b[1].n_null) == (2, 0, 1, 1)
    assert (b[2].n_zero, b[2].n_one) == (1, 0)


def _random_values(seed, n, k):
    rng = random.Random(seed)
    return [(i, rng.choice([1, 2]), rng.randrange(k) / 4) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_counts_against_all_pairs(spark, seed):
    rows = _random_values(seed, 300, 12) + [(1000, 1, None), (1001, 2, None)]
    df = spark.createDataFrame(rows, "user_id long, arm int, v double").repartition(5)
    got = significance.rank_counts(df, "v", "arm", 2, 1).first()
    t = [v for _, a, v in rows if a == 2 and v is not None]
    c = [v for _, a, v in rows if a == 1 and v is not None]
    assert got.greater == sum(1 for x, y in itertools.product(t, c) if x > y)
    assert got.ties == sum(1 for x, y in itertools.product(t, c) if x == y)
    counts = {}
    for v in t + c:
        counts[v] = counts.get(v, 0) + 1
    assert got.tie_term == sum(k ** 3 - k for k in counts.values())


def test_running_sums_and_dense_index(spark):
    rng = random.Random(7)
    rows = [(g, x, rng.randrange(5)) for g in range(3) for x in rng.sample(range(10_000), 400)]
    df = spark.createDataFrame(rows, "g int, x long, w long").repartition(7)
    got = {(r.g, r.x): r.w_below for r in ranks.running_sums_below(df, ["g"], "x", ["w"], 16).collect()}
    for g, x, _ in rows:
        assert got[(g, x)] == sum(w for gg, xx, w in rows if gg == g and xx < x)
    idx = ranks.dense_index(df, ["g"], "x", 8).collect()
    for g in range(3):
        assert sorted(r.idx for r in idx if r.g == g) == list(range(400))


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.gamma(2.0, 0.1, 501), 3)
    df = spark.createDataFrame([(int(i % 2), float(v)) for i, v in enumerate(vals)], "arm int, v double")
    got = {r.arm: r for r in ranks.describe(df, "v", ["arm"]).collect()}
    for arm in (0, 1):
        x = vals[arm::2]
        q = np.quantile(x, [0.25, 0.5, 0.75])
        r = got[arm]
        assert r.n == len(x) and approx(r.q25, q[0], 1e-12) and approx(r.median, q[1], 1e-12)
        assert approx(r.q75, q[2], 1e-12) and approx(r.std, float(np.std(x, ddof=1)), 1e-9)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 0.5), (2, 1.0), (2, 0.99), (2, None)], "g int, v double")
    rows = {(r.g, r.bin): r for r in histogram.equal_width_histogram(df, "v", "g", 4).collect()}
    assert len(rows) == 8 and rows[(2, 3)].n == 2 and rows[(1, 2)].n == 1 and rows[(2, 3)].hi == 1.0
    const = spark.createDataFrame([(1, 0.3), (2, 0.3)], "g int, v double")
    one = histogram.equal_width_histogram(const, "v", "g", 70).collect()
    assert sorted((r.g, r.bin, r.lo, r.hi, r.n) for r in one) == [(1, 0, 0.3, 0.3, 1), (2, 0, 0.3, 0.3, 1)]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(0, 1, 999)
    df = spark.createDataFrame([(1, float(v)) for v in vals], "g int, v double")
    got = [r.n for r in sorted(histogram.equal_width_histogram(df, "v", "g", 70).collect(), key=lambda r: r.bin)]
    assert got == list(np.histogram(vals, bins=70)[0])


def test_segment_crosstab_margins(spark):
    # Made-up units: NULL os is left out of the os table, margins included.
    rows = [(1, "iOS", "ads", "A", 0.1), (2, "iOS", "ads", "A", 0.5), (3, "Android", None, "B", None),
            (4, None, "organic", "B", 0.3)]
    df = spark.createDataFrame(rows, "user_id long, os string, source string, country string, ctr double")
    cells = {(r.attribute, r.segment, r.value): r.n_units for r in segments.segment_crosstab(df).collect()}
    assert cells[("os", "All", "All")] == 3 and cells[("os", "high_ctr", "Android")] == 0
    assert cells[("os", "low_ctr", "iOS")] == 1 and cells[("os", "low_ctr", "All")] == 2
    assert cells[("source", "All", "All")] == 3 and cells[("source", "low_ctr", "organic")] == 0
    assert cells[("country", "low_ctr", "B")] == 1 and cells[("country", "high_ctr", "B")] == 1


def test_welch_by_segment_keeps_null_segment(spark, small):
    rows = {r.segment: r for r in E.welch_ttest_by_segment(spark, small, 9001, by="os").collect()}
    assert set(rows) == {"Android"} and rows["Android"].n_treatment == 4


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ctr_histogram_auto_against_the_rule(spark, dataset):
    units = duck(dataset).execute(
        "SELECT exp_group, ctr FROM (" + E._ab_units_sql() + ") WHERE ctr IS NOT NULL").fetchall()
    pooled = np.array([c for _, c in units])
    edges = auto_edges(pooled)
    got = {(r.exp_group, r.bin): r for r in E.ctr_histogram_auto(spark, data_dir(dataset)).collect()}
    assert len(got) == 2 * (len(edges) - 1)
    for arm in sorted({a for a, _ in units}):
        want = np.histogram([c for a, c in units if a == arm], bins=edges)[0]
        assert [got[(arm, b)].n for b in range(len(edges) - 1)] == list(want)
        assert got[(arm, 0)].lo == pytest.approx(edges[0]) and got[(arm, len(edges) - 2)].hi == pytest.approx(edges[-1])


def test_treatment_response_follows_users_from_the_period_before(spark, scratch):
    # Made-up users of arm 1: user 1 moves from high (seen in arm 4) to low CTR and changes os, user 2 is new
    # and only likes; user 3 of arm 2 was without views. The day before the earlier period does not count.
    feed = [*[feed_row(1, 5, a, "2024-04-15 10:00:00", exp_group=4) for a in ("view", "like")],
            feed_row(1, 5, "view", "2024-04-22 00:00:00", os="Android"), feed_row(1, 5, "view", "2024-04-28 23:59:59", os="iOS"),
            feed_row(2, 5, "like", "2024-04-23 10:00:00", os=None),
            feed_row(3, 5, "like", "2024-04-21 10:00:00", exp_group=2), feed_row(3, 5, "view", "2024-04-14 10:00:00", exp_group=2),
            feed_row(3, 5, "view", "2024-04-22 10:00:00", exp_group=2), feed_row(3, 5, "view", "2024-04-22 10:00:00", exp_group=3)]
    d = write_tables(spark, scratch, feed, experiments=[experiment_row()])
    rows = {tuple(r)[:5]: (r.n_users, r.mean_views) for r in E.treatment_response_job(spark, d, 9001).collect()}
    assert {k: v for k, v in rows.items() if k[1] in ("all", "os")} == {
        (1, "all", "all", "high_ctr", "low_ctr"): (1, 2.0), (1, "all", "all", "no_views", "no_views"): (1, 0.0),
        (1, "os", "Android", "high_ctr", "low_ctr"): (1, 2.0), (1, "os", "iOS", "high_ctr", "low_ctr"): (1, 2.0),
        (2, "all", "all", "no_views", "low_ctr"): (1, 1.0), (2, "os", "Android", "no_views", "low_ctr"): (1, 1.0)}


@pytest.mark.parametrize("n, bins", [(2, 2), (3, 3), (64, 7), (65, 8)])
def test_automatic_bins_without_spread_in_the_middle(spark, n, bins):
    # One outlier leaves the quartiles equal once there are many values, so only the count decides.
    values = [(1, 0.0)] * (n - 1) + [(1, 0.7)]
    df = spark.createDataFrame(values, "exp_group int, x double")
    want = bins if n > 4 else max(bins, int(np.ceil(0.7 * n ** (1 / 3) / (2 * np.subtract(*np.percentile([v for _, v in values], [75, 25]))))))
    assert histogram.auto_bin_count(df, "x").first()[0] == want
