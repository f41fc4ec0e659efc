"""Experiment jobs by the values they write, run times of scheduled jobs, and how often logs are read."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedpulse import jobs
from feedpulse.plans import experiments, ingest, monitoring, reports, resampling
from feedpulse.sources.logs import SchemaMismatch
from tests.conftest import data_dir, duck, norm_rows
from tests.tables import experiment_row, feed_row, message_row, write_tables


def same(a, b) -> bool:
    return norm_rows(a.collect()) == norm_rows(b.collect())


def test_ab_test_job_writes_what_the_queries_return(spark, out_dir):
    d = data_dir("sf0.001")
    rows = {(r.method, r.metric): r for r in resampling.ab_test_job(spark, d, replicates=200, out_dir=out_dir).collect()}
    assert len(rows) == 6
    welch, ranks = experiments.welch_ttest(spark, d).first(), experiments.mann_whitney_test(spark, d).first()
    assert math.isclose(rows["welch", "ctr"].statistic, welch.t, rel_tol=1e-9)
    assert math.isclose(rows["mann_whitney", "ctr"].statistic, ranks.u, rel_tol=1e-9)
    root = f"{out_dir}/ab/5102"
    assert same(spark.read.parquet(f"{root}/bootstrap"), resampling.poisson_bootstrap(spark, d, replicates=200))
    ctr = {(r.exp_group, r.replicate): r.ctr for r in spark.read.parquet(f"{root}/bootstrap").collect()}
    diffs = spark.read.parquet(f"{root}/bootstrap_differences").collect()
    assert sorted(r.replicate for r in diffs) == list(range(1, 201))
    assert all(math.isclose(r["diff"], ctr[2, r.replicate] - ctr[1, r.replicate], abs_tol=1e-12) for r in diffs)
    assert same(spark.read.parquet(f"{root}/prob_superiority"), experiments.prob_superiority(spark, d))
    assert same(spark.read.parquet(f"{root}/ctr_histogram"), experiments.ctr_histogram(spark, d))
    assert same(spark.read.parquet(f"{root}/segment_profile"), experiments.segment_profile(spark, d))
    assert same(spark.read.parquet(f"{root}/segment_crosstab"), experiments.segment_crosstab(spark, d))


def test_linearization_job_tests_both_comparisons(spark, out_dir):
    d = data_dir("sf0.001")
    rows = {(r.exp_id, r.metric): r for r in resampling.linearization_job(spark, d, out_dir=out_dir).collect()}
    assert set(rows) == {(e, m) for e in (5102, 5103) for m in ("ctr", "linearized_likes")}
    for exp_id, bins in ((5102, 70), (5103, 100)):
        assert math.isclose(rows[exp_id, "ctr"].t, experiments.welch_ttest(spark, d, exp_id).first().t, rel_tol=1e-9)
        written = spark.read.parquet(f"{out_dir}/linearization/{exp_id}/linearized_likes_histogram")
        assert same(written, experiments.linearized_likes_histogram(spark, d, exp_id, bins))


def test_aa_histogram_counts_the_same_p_values(spark):
    d = data_dir("sf0.001")
    p_values = resampling.aa_pvalues(spark, d, iterations=200, sample_size=50).collect()
    want: dict = {}
    for r in p_values:
        key = r.metric, min(int(r.p_value * 100), 99)
        want[key] = want.get(key, 0) + 1
    got = resampling.aa_pvalue_histogram(spark, d, iterations=200, sample_size=50).collect()
    assert len(got) == 200 and {(r.metric, r.bin): r.n for r in got if r.n} == want


def test_large_tables_take_shuffled_joins_with_the_same_rows(spark, monkeypatch):
    d = data_dir("sf0.001")
    board = norm_rows(resampling.experiment_registry_job(spark, d).collect())
    p_values = norm_rows(resampling.aa_pvalues(spark, d, iterations=50, sample_size=20).collect())
    monkeypatch.setattr(resampling, "MAX_BROADCAST_ARM_DAYS", 0)
    monkeypatch.setattr(resampling.resampling, "BROADCAST_MAX_UNITS", 0)
    assert norm_rows(resampling.experiment_registry_job(spark, d).collect()) == board
    assert norm_rows(resampling.aa_pvalues(spark, d, iterations=50, sample_size=20).collect()) == p_values


def test_units_without_views_count_in_the_smoothed_summary(spark, scratch):
    # Made-up arms: the control arm only has likes.
    feed = [feed_row(1, 5, "like", "2024-04-23 10:00:00"), feed_row(2, 5, "like", "2024-04-23 10:00:00"),
            feed_row(3, 5, "view", "2024-04-23 10:00:00", exp_group=2)]
    d = write_tables(spark, scratch, feed, experiments=[experiment_row()])
    rows = {r.exp_group: r for r in experiments.smoothed_ctr_summary(spark, d, 9001).collect()}
    assert (rows[1].n, rows[1].mean, rows[1].median) == (2, None, None)
    assert (rows[2].n, rows[2].mean) == (1, 0.0)


@pytest.mark.parametrize("query", [experiments.ctr_summary_by_arm, experiments.segment_crosstab,
                                   monitoring.empty_slots, reports.top_posts, reports.daily_top_posts_history])
def test_later_steps_read_stored_rows_not_the_log(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "parquet" not in plan.lower()


def test_ingest_rejects_a_folder_with_one_file_that_lacks_a_column(spark, scratch, out_dir):
    d = write_tables(spark, scratch, [feed_row(1, 5, "view", "2024-04-23 10:00:00")],
                     [message_row(1, 2, "2024-04-23 10:00:00")])
    assert ingest.ingest_events_job(spark, d, out_dir).count() == 2
    pq.write_table(pa.table({"user_id": pa.array([1], pa.int64())}), f"{d}/feed_actions.parquet/part-99999.parquet")
    with pytest.raises(SchemaMismatch, match="missing column post_id"):
        ingest.ingest_events_job(spark, d, out_dir)


def test_scheduled_jobs_report_the_day_before_they_run(spark, scratch, out_dir):
    now = dt.datetime.now()
    yesterday = (now - dt.timedelta(days=1)).replace(microsecond=0)
    d = write_tables(spark, scratch, [feed_row(1, 5, "view", yesterday.isoformat())],
                     [message_row(1, 2, yesterday.isoformat())])
    assert [r.day for r in jobs.run(spark, "daily-report", d, out_dir=out_dir).collect()] == [yesterday.date()]
    later = now + dt.timedelta(days=30)
    assert jobs.run(spark, "messenger-report", d, later, out_dir).count() == 0
    assert {r.date for r in jobs.run(spark, "daily-slices", d, out_dir=out_dir).collect()} == {now.date()}
    assert jobs.run(spark, "slot-alerts", d, out_dir=out_dir).count() == 6


def t_tail(t: float, dof: float) -> float:
    """Two-sided tail of Student's t by adding up its density."""
    log_scale = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    x = np.linspace(0, abs(t), 200_001)
    return 1 - 2 * np.trapezoid(np.exp(log_scale - (dof + 1) / 2 * np.log1p(x * x / dof)), x)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_guardrails_match_their_sql(spark, dataset):
    found = resampling.experiment_guardrail_job(spark, data_dir(dataset))
    want = duck(dataset).execute(resampling.EXPERIMENT_GUARDRAIL_SQL).fetchall()
    assert norm_rows(found.drop("p_value").collect()) == norm_rows(want)


def test_guardrails_count_silent_users_and_empty_arms(spark, scratch):
    # Made-up experiment: control users 1 and 2, treatment users 2 and 3; only user 1 writes, once outside the period.
    views = {(1, 1): 3, (2, 1): 1, (2, 2): 6, (3, 2): 5}
    feed = [feed_row(u, 5, "view", "2024-04-22 10:00:00", exp_group=arm) for (u, arm), n in views.items() for _ in range(n)]
    sent = [message_row(1, 2, f"2024-04-{day} 10:00:00") for day in (21, 22, 28)]
    d = write_tables(spark, scratch, feed, sent, [experiment_row(), experiment_row(9002, control=7, treatment=2), experiment_row(9003, control=7, treatment=8)])
    rows = {(r.exp_id, r.metric): tuple(r)[2:] for r in resampling.experiment_guardrail_job(spark, d).collect()}
    n_c, n_t, mean_c, mean_t, diff, t, p = rows[9001, "views"]
    assert (n_c, n_t, mean_c, mean_t, diff) == (2, 2, 2.0, 5.5, 1.75)
    # Variances 2 and 0.5 of two users each.
    assert math.isclose(t, 3.5 / math.sqrt(1.25)) and math.isclose(p, t_tail(t, 1.25 ** 2 / (1 + 1 / 16)), abs_tol=1e-6)
    assert rows[9001, "messages_sent"][:5] == (2, 2, 1.0, 0.0, -1.0)
    assert rows[9002, "views"] == (0, 2, None, 5.5, None, None, None)
    assert rows[9003, "messages_sent"] == (0, 0, None, None, None, None, None) and len(rows) == 6


def test_difference_histogram_counts_the_bootstrap_differences(spark):
    d = data_dir("sf0.001")
    ctr = {(r.exp_group, r.replicate): r.ctr for r in resampling.poisson_bootstrap(spark, d, replicates=400).collect()}
    counts, edges = np.histogram([ctr[2, r] - ctr[1, r] for r in range(1, 401)], 50)
    found = [sorted(map(tuple, resampling.bootstrap_difference_histogram(spark, d, replicates=400).collect())) for _ in range(2)]
    assert found[0] == found[1] and [row[3] for row in found[0]] == counts.tolist()
    assert np.allclose([row[1] for row in found[0]], edges[:-1]) and np.allclose([row[2] for row in found[0]], edges[1:])
