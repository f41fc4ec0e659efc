"""Bootstrap and A/A resampling queries, and the experiment jobs built on them."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import experiments as X
from feedpulse.operators import histogram, ranks, resampling, segments, significance
from feedpulse.plans import defaults as D
from feedpulse.plans.experiments import (ARM, SEGMENT_ATTRIBUTES, Experiment, compare_methods,
                                         experiment_units, load_experiment, method_metrics)
from feedpulse.sources import sinks
from feedpulse.sources.stage import materialize
from feedpulse.sources.logs import read_experiments, read_feed, read_messages, where_days

log = logging.getLogger("feedpulse.experiments")

# Largest (experiment, arm, day) table broadcast to the feed in the registry scoreboard.
MAX_BROADCAST_ARM_DAYS = 1_000_000
GUARD_METRICS = ["views", "messages_sent"]


def _spread(spark: SparkSession) -> int:
    """Partitions to spread generated draws over: the cluster's default parallelism."""
    return max(spark.sparkContext.defaultParallelism, 1)


# ------------------------------------------------------------------ Poisson bootstrap

def _bootstrap(spark, data_dir, exp_id, replicates, seed):
    exp = load_experiment(spark, data_dir, exp_id)
    units = experiment_units(spark, data_dir, exp)
    return exp, resampling.poisson_bootstrap(units, replicates, seed, _spread(spark))


def poisson_bootstrap(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                      replicates: int = D.BOOTSTRAP_REPLICATES, seed: int = D.SEED) -> DataFrame:
    """Per arm and replicate: pooled CTR with one Poisson(1) weight per user."""
    return _bootstrap(spark, data_dir, exp_id, replicates, seed)[1]


def bootstrap_difference(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                         replicates: int = D.BOOTSTRAP_REPLICATES, seed: int = D.SEED) -> DataFrame:
    """Mean, 95% interval and share below zero of the bootstrap treatment-minus-control CTR."""
    exp, reps = _bootstrap(spark, data_dir, exp_id, replicates, seed)
    return resampling.bootstrap_difference(reps, exp.treatment, exp.control)


def bootstrap_weight_totals(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                            replicates: int = D.BOOTSTRAP_REPLICATES, seed: int = D.SEED) -> DataFrame:
    """Each unit's total Poisson weight over all replicates.

    The draws follow the bootstrap's law but are separate from its own, which are made per
    distinct likes and views and not per unit.
    """
    exp = load_experiment(spark, data_dir, exp_id)
    units = experiment_units(spark, data_dir, exp)
    return resampling.bootstrap_weight_totals(units, replicates, seed, _spread(spark))


def bootstrap_ctr_histogram(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                            replicates: int = D.BOOTSTRAP_REPLICATES, bins: int = 50,
                            seed: int = D.SEED) -> DataFrame:
    """Histogram of bootstrap pooled-CTR replicates of both arms on shared equal-width bins.

    The edges and the bins are two passes over the replicates, so the small
    replicate table (arms x replicates rows) is materialized once instead of
    redrawing every weight twice.
    """
    reps = materialize(_bootstrap(spark, data_dir, exp_id, replicates, seed)[1])
    return histogram.equal_width_histogram(reps, "ctr", ARM, bins)


def bootstrap_difference_histogram(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                                   replicates: int = D.BOOTSTRAP_REPLICATES, bins: int = 50,
                                   seed: int = D.SEED) -> DataFrame:
    """Histogram of the bootstrap's treatment-minus-control CTR, to see whether it clears zero.

    Replicates in which an arm has no weighted views have no difference and are left out.
    """
    exp, reps = _bootstrap(spark, data_dir, exp_id, replicates, seed)
    diffs = materialize(resampling.replicate_differences(reps, exp.treatment, exp.control))
    return histogram.equal_width_histogram(diffs.withColumn("_all", F.lit(0)), "diff", "_all", bins).drop("_all")


# ------------------------------------------------------------------ A/A resampling

def aa_samples(units: DataFrame, alpha: float = D.SMOOTHING_ALPHA) -> DataFrame:
    """Pools to draw from: (metric, exp_group, user_id, value) for ctr and smoothed_ctr,
    non-NULL values only."""
    sm = X.smoothed_ctr(units, alpha)
    long = sm.select(ARM, "user_id", F.explode(F.array(
        F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")),
        F.struct(F.lit("smoothed_ctr").alias("metric"), F.col("smoothed_ctr").alias("value")),
    )).alias("m")).select("m.metric", ARM, "user_id", "m.value")
    return long.where(F.col("value").isNotNull())


def _aa(spark, data_dir, exp_id, iterations, sample_size, seed):
    exp = load_experiment(spark, data_dir, exp_id)
    units = experiment_units(spark, data_dir, exp)
    pvals = resampling.aa_pvalues(aa_samples(units), iterations, sample_size, seed,
                                  exp.treatment, exp.control, _spread(spark))
    return exp, units, pvals


def aa_pvalues(spark: SparkSession, data_dir: str, exp_id: int = D.AA_EXPERIMENT,
               iterations: int = D.AA_ITERATIONS, sample_size: int = D.AA_SAMPLE_SIZE,
               seed: int = D.SEED) -> DataFrame:
    """Per metric (ctr, smoothed_ctr) and iteration: Welch p-value of two resampled arms."""
    return _aa(spark, data_dir, exp_id, iterations, sample_size, seed)[2]


def pvalue_histogram(pvals: DataFrame) -> DataFrame:
    return histogram.fixed_histogram(pvals, "p_value", "metric", 0.0, 1.0, 100)


def aa_pvalue_histogram(spark: SparkSession, data_dir: str, exp_id: int = D.AA_EXPERIMENT,
                        iterations: int = D.AA_ITERATIONS, sample_size: int = D.AA_SAMPLE_SIZE,
                        seed: int = D.SEED) -> DataFrame:
    """Counts of A/A p-values in 100 equal bins on [0, 1], per metric."""
    return pvalue_histogram(aa_pvalues(spark, data_dir, exp_id, iterations, sample_size, seed))


def aa_test_job(spark: SparkSession, data_dir: str, exp_id: int = D.AA_EXPERIMENT,
                iterations: int = D.AA_ITERATIONS, sample_size: int = D.AA_SAMPLE_SIZE,
                seed: int = D.SEED, out_dir: str | None = None) -> DataFrame:
    """The A/A split check.

    Returns per metric the iterations, the share of p-values at or below 0.05
    (fpr) and the mean p-value. Side outputs under ``<out>/aa/<exp_id>/``: the
    per-arm CTR summary, boundary counts, and the p-value histogram.
    """
    exp, units, pvals = _aa(spark, data_dir, exp_id, iterations, sample_size, seed)
    pvals = materialize(pvals)
    root = f"{sinks.output_dir(spark, out_dir)}/aa/{exp.exp_id}"
    ranks.describe(units, "ctr", [ARM]).write.mode("overwrite").parquet(f"{root}/ctr_summary")
    X.boundary_counts(units).write.mode("overwrite").parquet(f"{root}/boundary_counts")
    pvalue_histogram(pvals).write.mode("overwrite").parquet(f"{root}/pvalue_histogram")
    return pvals.groupBy("metric").agg(
        F.count(F.lit(1)).alias("iterations"),
        (F.count_if(F.col("p_value") <= 0.05) / F.count(F.lit(1))).alias("fpr"),
        F.avg("p_value").alias("mean_p"))


# ------------------------------------------------------------------ A/B and linearization jobs

def ab_test_job(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                replicates: int = D.BOOTSTRAP_REPLICATES, seed: int = D.SEED,
                out_dir: str | None = None) -> DataFrame:
    """A/B test on user CTR: Welch and Mann-Whitney on raw, smoothed and bucketed CTR.

    Side outputs under ``<out>/ab/<exp_id>/``: bootstrap replicates, their
    differences and the summary of these, probability of superiority, CTR summary and
    histogram per arm, and the treatment arm's segment profile and cross-tabs.
    """
    exp = load_experiment(spark, data_dir, exp_id)
    units = experiment_units(spark, data_dir, exp)
    long = method_metrics(units, exp).replace(
        {"smoothed": "smoothed_ctr", "bucketed": "bucket_ctr"}, subset=["metric"])
    root = f"{sinks.output_dir(spark, out_dir)}/ab/{exp.exp_id}"
    reps = materialize(resampling.poisson_bootstrap(units, replicates, seed, _spread(spark)))
    reps.write.mode("overwrite").parquet(f"{root}/bootstrap")
    (resampling.replicate_differences(reps, exp.treatment, exp.control)
     .write.mode("overwrite").parquet(f"{root}/bootstrap_differences"))
    (resampling.bootstrap_difference(reps, exp.treatment, exp.control)
     .write.mode("overwrite").parquet(f"{root}/bootstrap_difference"))
    (significance.prob_superiority(units, "ctr", ARM, exp.treatment, exp.control)
     .write.mode("overwrite").parquet(f"{root}/prob_superiority"))
    ranks.describe(units, "ctr", [ARM]).write.mode("overwrite").parquet(f"{root}/ctr_summary")
    (histogram.equal_width_histogram(units, "ctr", ARM, 70)
     .write.mode("overwrite").parquet(f"{root}/ctr_histogram"))
    seg_units = materialize(X.user_ctr(
        X.experiment_rows(read_feed(spark, data_dir), exp.start_date, exp.end_date, [exp.treatment]),
        SEGMENT_ATTRIBUTES))
    segments.segment_profile(seg_units).write.mode("overwrite").parquet(f"{root}/segment_profile")
    segments.segment_crosstab(seg_units).write.mode("overwrite").parquet(f"{root}/segment_crosstab")
    return compare_methods(long, exp, ["ctr", "smoothed_ctr", "bucket_ctr"],
                           ["ctr", "smoothed_ctr", "bucket_ctr"])


def linearization_job(spark: SparkSession, data_dir: str,
                      exp_ids=D.LINEARIZATION_EXPERIMENTS, out_dir: str | None = None) -> DataFrame:
    """Welch t-tests on raw CTR and on linearized likes for each registered A/B comparison.

    Side outputs under ``<out>/linearization/<exp_id>/``: histograms per arm
    of ctr and linearized likes (70 bins for the first comparison, 100 after).
    """
    root = sinks.output_dir(spark, out_dir)
    out = None
    for i, exp_id in enumerate(exp_ids):
        exp = load_experiment(spark, data_dir, exp_id)
        lin = materialize(X.linearized_likes(experiment_units(spark, data_dir, exp), exp.control))
        bins = 70 if i == 0 else 100
        for col in ("ctr", "linearized_likes"):
            (histogram.equal_width_histogram(lin, col, ARM, bins)
             .write.mode("overwrite").parquet(f"{root}/linearization/{exp.exp_id}/{col}_histogram"))
        long = lin.select(ARM, F.explode(F.array(
            F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")),
            F.struct(F.lit("linearized_likes").alias("metric"), F.col("linearized_likes").alias("value")),
        )).alias("m")).select("m.metric", ARM, "m.value")
        tested = (significance.welch_ttest(long, "value", ARM, exp.treatment, exp.control, by=["metric"])
                  .select(F.lit(exp.exp_id).cast("long").alias("exp_id"), "metric", "n_treatment",
                          "n_control", "t", "dof", "p_value"))
        out = tested if out is None else out.unionByName(tested)
    return out


# ------------------------------------------------------------------ registry scoreboard

def _registry_period(spark: SparkSession, data_dir: str, log: DataFrame) -> DataFrame:
    """The rows of ``log`` from the first to the last day of any registered experiment."""
    period = read_experiments(spark, data_dir).agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    return log if period["lo"] is None else where_days(log, period["lo"], period["hi"])


def _registry_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes and views of every registered experiment's users, in one pass over the feed.

    Each registry row is expanded to one row per (arm, day) of its period; each user's daily
    counts join it on (exp_group, day), so overlapping experiments share the scan. A user
    seen in both arms has a row in each. Columns: exp_id, role, user_id, start_date, end_date,
    likes, views.
    """
    registry = read_experiments(spark, data_dir)
    arm_days = (registry
                .select("exp_id", "start_date", "end_date", F.explode(F.array(
                    F.struct(F.lit("control").alias("role"), F.col("control_group").alias("arm")),
                    F.struct(F.lit("treatment").alias("role"), F.col("treatment_group").alias("arm"))))
                        .alias("a"), F.explode(F.sequence("start_date", "end_date")).alias("day"))
                .select("exp_id", "start_date", "end_date", "a.role", F.col("a.arm").alias(ARM), "day"))
    # One row per experiment, arm and day: broadcast when the measured count is small,
    # else both sides are shuffled on (exp_group, day).
    n_arm_days = registry.agg(F.sum(F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0)) * 2)).first()[0] or 0
    arm_days = F.broadcast(arm_days) if n_arm_days <= MAX_BROADCAST_ARM_DAYS else arm_days.hint("shuffle_hash")
    daily = (_registry_period(spark, data_dir, read_feed(spark, data_dir))
             .groupBy("user_id", ARM, F.to_date("time").alias("day"))
             .agg(F.count_if(F.col("action") == "like").alias("likes"),
                  F.count_if(F.col("action") == "view").alias("views")))
    return (daily.join(arm_days, [ARM, "day"]).groupBy("exp_id", "role", "user_id", "start_date", "end_date")
            .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views")))


def experiment_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoreboard of every registered experiment, in one pass over the feed."""
    registry = read_experiments(spark, data_dir)
    units = _registry_units(spark, data_dir).withColumn(
        "ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))
    units = materialize(units)
    sizes = (units.groupBy("exp_id")
             .agg(F.count_if(F.col("role") == "control").alias("n_control"),
                  F.count_if(F.col("role") == "treatment").alias("n_treatment"),
                  F.try_divide(F.sum(F.when(F.col("role") == "control", F.col("likes"))).cast("double"),
                               F.sum(F.when(F.col("role") == "control", F.col("views"))).cast("double"))
                  .alias("ctr_control"),
                  F.try_divide(F.sum(F.when(F.col("role") == "treatment", F.col("likes"))).cast("double"),
                               F.sum(F.when(F.col("role") == "treatment", F.col("views"))).cast("double"))
                  .alias("ctr_treatment")))
    welch = significance.welch_ttest(units, "ctr", "role", "treatment", "control", by=["exp_id"]).select(
        "exp_id", F.col("t").alias("welch_t"), F.col("p_value").alias("welch_p"))
    mw = significance.mann_whitney(units, "ctr", "role", "treatment", "control", by=["exp_id"]).select(
        "exp_id", F.col("u").alias("mw_u"), F.col("p_value").alias("mw_p"))
    return (registry.select("exp_id", "name", "kind")
            .join(sizes, "exp_id", "left").join(welch, "exp_id", "left").join(mw, "exp_id", "left")
            .select("exp_id", "name", "kind",
                    F.coalesce("n_control", F.lit(0)).cast("long").alias("n_control"),
                    F.coalesce("n_treatment", F.lit(0)).cast("long").alias("n_treatment"),
                    "ctr_control", "ctr_treatment", "welch_t", "welch_p", "mw_u", "mw_p"))


def experiment_guardrail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guard metrics of every registered experiment: views and messages sent per user.

    A treatment that lifts CTR may still drive users away. Each arm's users are everyone with a
    feed row in it during the experiment; those who sent no message count as 0. One row per
    experiment and metric, with a Welch t-test of treatment minus control. Each log is read once.
    """
    units = _registry_units(spark, data_dir)
    sent = (_registry_period(spark, data_dir, read_messages(spark, data_dir))
            .groupBy("user_id", F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    # Both sides have a user's days at most, so no account is heavy here.
    during = (units["user_id"] == sent["user_id"]) & sent["day"].between(F.col("start_date"), F.col("end_date"))
    per_user = (units.join(sent, during, "left").groupBy("exp_id", "role", units["user_id"])
                .agg(F.first("views").alias("views"), F.coalesce(F.sum("n"), F.lit(0)).alias("messages_sent")))
    long = per_user.unpivot(["exp_id", "role"], GUARD_METRICS, "metric", "value")
    tested = significance.welch_ttest(long, "value", "role", "treatment", "control", by=["exp_id", "metric"])
    rows = read_experiments(spark, data_dir).select("exp_id", F.explode(F.array(*map(F.lit, GUARD_METRICS))).alias("metric"))
    return rows.join(tested, ["exp_id", "metric"], "left").select(
        "exp_id", "metric", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_control", "n_treatment")),
        "mean_control", "mean_treatment", (F.try_divide("mean_treatment", "mean_control") - 1).alias("diff"), "t", "p_value")


#: Means and t of every guard metric; the p-value is not stated in SQL.
EXPERIMENT_GUARDRAIL_SQL = """
WITH sides AS (
  SELECT exp_id, start_date, end_date, 'control' AS role, control_group AS arm FROM experiments
  UNION ALL SELECT exp_id, start_date, end_date, 'treatment', treatment_group FROM experiments
), viewed AS (
  SELECT exp_id, role, user_id, start_date, end_date, count_if(action = 'view') AS views
  FROM feed_actions f JOIN sides s ON f.exp_group = s.arm AND CAST(f.time AS DATE) BETWEEN start_date AND end_date
  GROUP BY ALL
), users AS (
  SELECT exp_id, role, v.user_id, views, count(m.user_id) AS messages_sent
  FROM viewed v LEFT JOIN message_actions m ON m.user_id = v.user_id AND CAST(m.time AS DATE) BETWEEN start_date AND end_date
  GROUP BY ALL
), long AS (
  SELECT exp_id, role, 'views' AS metric, views AS value FROM users
  UNION ALL SELECT exp_id, role, 'messages_sent', messages_sent FROM users
), stats AS (
  SELECT exp_id, metric, count(*) FILTER (role = 'control') AS nc, count(*) FILTER (role = 'treatment') AS nt,
         avg(value) FILTER (role = 'control') AS mc, avg(value) FILTER (role = 'treatment') AS mt,
         var_samp(value) FILTER (role = 'control') / count(*) FILTER (role = 'control')
         + var_samp(value) FILTER (role = 'treatment') / count(*) FILTER (role = 'treatment') AS spread
  FROM long GROUP BY ALL
)
SELECT e.exp_id, m.metric, coalesce(nc, 0) AS n_control, coalesce(nt, 0) AS n_treatment, mc AS mean_control,
       mt AS mean_treatment, mt / NULLIF(mc, 0) - 1 AS diff, (mt - mc) / sqrt(NULLIF(spread, 0)) AS t
FROM experiments e CROSS JOIN (VALUES ('views'), ('messages_sent')) m(metric)
LEFT JOIN stats s ON s.exp_id = e.exp_id AND s.metric = m.metric
"""
