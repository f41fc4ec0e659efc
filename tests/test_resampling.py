"""Resampling: seeded determinism, independence from partitioning, weight laws
and A/A calibration."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import resampling
from feedpulse.plans import resampling as R
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def units(spark):
    # Made-up units: 300 users per arm with views 1..30 and binomial likes.
    rng = np.random.default_rng(11)
    rows = []
    for arm, p in ((1, 0.2), (2, 0.25)):
        for u in range(300):
            views = int(rng.integers(1, 31))
            rows.append((arm * 10_000 + u, arm, int(rng.binomial(views, p)), views))
    return spark.createDataFrame(rows, "user_id long, exp_group int, likes long, views long")


def test_bootstrap_is_seeded_and_partition_independent(spark, units):
    a = sorted(tuple(r) for r in resampling.poisson_bootstrap(units, 200, seed=5).collect())
    b = sorted(tuple(r) for r in resampling.poisson_bootstrap(units.repartition(7), 200, seed=5, spread_partitions=3).collect())
    c = sorted(tuple(r) for r in resampling.poisson_bootstrap(units, 200, seed=6).collect())
    assert a == b and a != c and len(a) == 400


def test_bootstrap_centres_on_the_pooled_ctr(spark, units):
    reps = resampling.poisson_bootstrap(units, 2000, seed=1)
    stats = {r.exp_group: r for r in reps.groupBy("exp_group").agg(
        F.avg("ctr").alias("m"), F.stddev("ctr").alias("s")).collect()}
    pooled = {r.exp_group: r.likes / r.views for r in units.groupBy("exp_group").agg(
        F.sum("likes").alias("likes"), F.sum("views").alias("views")).collect()}
    pdf = units.toPandas()
    for arm in (1, 2):
        x = pdf[pdf.exp_group == arm]
        g = pooled[arm]
        # Delta-method standard deviation of the Poisson-weighted ratio.
        s = math.sqrt(((x.likes - g * x.views) ** 2).sum()) / x.views.sum()
        assert abs(stats[arm].m - g) < 0.1 * s
        assert abs(stats[arm].s - s) < 0.1 * s


def test_bootstrap_weights_follow_their_law(spark, units):
    # With one view per unit, an arm's weighted views are the sum of its 300 weights.
    sums = resampling.weighted_sums(units.withColumn("views", F.lit(1).cast("long")), 2000, seed=4).toPandas()
    for arm in (1, 2):
        totals = sums[sums.exp_group == arm].views
        assert len(totals) == 2000 and abs(totals - 300).max() < 6 * math.sqrt(300)
        assert abs(totals.mean() - 300) < 4 * math.sqrt(300 / 2000) and 0.85 < totals.var() / 300 < 1.15


def test_weight_totals_are_plausible(spark, units):
    reps = 1000
    tot = resampling.bootstrap_weight_totals(units, reps, seed=3).collect()
    assert len(tot) == 600
    assert all(abs(r.total_weight - reps) <= 6 * math.sqrt(reps) for r in tot)
    mean = sum(r.total_weight for r in tot) / len(tot)
    assert abs(mean - reps) <= 4 * math.sqrt(reps / len(tot))


def test_bootstrap_difference_summary(spark, units):
    reps = resampling.poisson_bootstrap(units, 500, seed=2).persist()
    d = resampling.bootstrap_difference(reps, 2, 1).first()
    pdf = reps.toPandas().pivot(index="replicate", columns="exp_group", values="ctr")
    diff = pdf[2] - pdf[1]
    assert d.replicates == 500 and math.isclose(d.mean_diff, diff.mean(), rel_tol=1e-9)
    assert math.isclose(d.q025, float(np.quantile(diff, 0.025)), rel_tol=1e-9)
    assert math.isclose(d.share_below_zero, float((diff < 0).mean()))


def _pools(spark, n_per_arm=400, seed=0):
    rng = np.random.default_rng(seed)
    vals = rng.beta(2, 8, 2 * n_per_arm)
    rows = [("ctr", 1 + i % 2, i, float(v)) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "metric string, exp_group int, user_id long, value double")


def test_aa_is_seeded(spark):
    pools = _pools(spark)
    a = sorted(tuple(r) for r in resampling.aa_pvalues(pools, 50, 100, 9, 2, 1).collect())
    b = sorted(tuple(r) for r in resampling.aa_pvalues(pools.repartition(5), 50, 100, 9, 2, 1, 4).collect())
    assert a == b and len(a) == 50


def test_aa_calibration_on_one_population(spark):
    # Both arms draw from one pooled population, so p-values are uniform: about 5% at or below 0.05.
    pools = _pools(spark, 500, 4)
    pooled = pools.select("value", "user_id")
    both = (pooled.withColumn("exp_group", F.lit(1))
            .unionByName(pooled.withColumn("exp_group", F.lit(2)))
            .withColumn("metric", F.lit("ctr")))
    p = resampling.aa_pvalues(both, 4000, 200, 13, 2, 1, 8)
    fpr = p.agg(F.avg((F.col("p_value") <= 0.05).cast("double"))).first()[0]
    assert abs(fpr - 0.05) < 0.015
    hist = R.pvalue_histogram(p).collect()
    assert len(hist) == 100 and sum(r.n for r in hist) == 4000


def test_aa_job_outputs(spark, out_dir):
    d = data_dir("sf0.001")
    res = {r.metric: r for r in R.aa_test_job(spark, d, iterations=300, sample_size=50, out_dir=out_dir).collect()}
    assert set(res) == {"ctr", "smoothed_ctr"} and res["ctr"].iterations == 300
    assert 0 <= res["ctr"].fpr <= 1
    summary = spark.read.parquet(f"{out_dir}/aa/5101/ctr_summary").collect()
    assert {r.exp_group for r in summary} == {2, 3}
    assert spark.read.parquet(f"{out_dir}/aa/5101/pvalue_histogram").count() == 200


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_registry_scoreboard_matches_each_experiment(spark, dataset):
    from feedpulse.operators import experiments as X
    from feedpulse.plans import experiments as E
    d = data_dir(dataset)
    board = {r.exp_id: r for r in R.experiment_registry_job(spark, d).collect()}
    registry = spark.read.parquet(f"{d}/experiments.parquet").collect()
    assert set(board) == {r.exp_id for r in registry}
    for exp_id, row in board.items():
        welch = E.welch_ttest(spark, d, exp_id).first()
        mw = E.mann_whitney_test(spark, d, exp_id).first()
        exp = E.load_experiment(spark, d, exp_id)
        pooled = {r.exp_group: r for r in X.pooled_ctr(E.experiment_units(spark, d, exp)).collect()}
        assert (row.n_treatment, row.n_control) == (pooled[exp.treatment].n_users, pooled[exp.control].n_users)
        assert math.isclose(row.ctr_treatment, pooled[exp.treatment].global_ctr, rel_tol=1e-12)
        assert math.isclose(row.welch_t, welch.t, rel_tol=1e-9)
        assert math.isclose(row.welch_p, welch.p_value, rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(row.mw_u, mw.u, rel_tol=1e-12)


def test_bootstrap_histogram_bins_the_same_replicates(spark):
    d = data_dir("sf0.001")
    reps = [(r.exp_group, r.ctr) for r in R.poisson_bootstrap(spark, d, replicates=300).collect()]
    got = {(r.exp_group, r.bin): r.n for r in R.bootstrap_ctr_histogram(spark, d, replicates=300).collect()}
    values = np.array([c for _, c in reps if c is not None])
    edges = np.linspace(values.min(), values.max(), 51)
    for arm in sorted({a for a, _ in reps}):
        want = np.histogram([c for a, c in reps if a == arm and c is not None], bins=edges)[0]
        assert [got[(arm, b)] for b in range(50)] == list(want)
        assert sum(want) == 300
