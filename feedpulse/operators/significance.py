"""Two-sample tests between a treatment and a control arm, optionally per group.

All moments and rank counts are Spark aggregates; only the final tail
probability per test row goes through a pandas UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.distributions import normal_p_value, t_test_p_value
from feedpulse.operators.ranks import running_sums_below


def welch_ttest(df: DataFrame, value_col: str, arm_col: str, treatment, control,
                by: Sequence[str] = ()) -> DataFrame:
    """Unequal-variance t-test of treatment minus control over non-NULL values.

    Columns: by..., n_treatment, n_control, mean_treatment, mean_control,
    var_treatment, var_control, t, dof, p_value. t, dof and p_value are NULL
    when an arm has fewer than two values or both variances are 0.
    """
    v, arm = F.col(value_col), F.col(arm_col)
    vt = F.when(arm == F.lit(treatment), v)
    vc = F.when(arm == F.lit(control), v)
    moments = (df.where(v.isNotNull() & arm.isin(treatment, control))
               .groupBy(*by)
               .agg(F.count(vt).alias("n_treatment"), F.count(vc).alias("n_control"),
                    F.avg(vt).alias("mean_treatment"), F.avg(vc).alias("mean_control"),
                    F.var_samp(vt).alias("var_treatment"), F.var_samp(vc).alias("var_control")))
    a = F.col("var_treatment") / F.col("n_treatment")
    b = F.col("var_control") / F.col("n_control")
    defined = (F.col("n_treatment") >= 2) & (F.col("n_control") >= 2) & ((a + b) > 0)
    t = F.when(defined, (F.col("mean_treatment") - F.col("mean_control")) / F.sqrt(a + b))
    dof = F.when(defined, (a + b) * (a + b) / (a * a / (F.col("n_treatment") - 1)
                                               + b * b / (F.col("n_control") - 1)))
    return (moments.withColumn("t", t).withColumn("dof", dof)
            .withColumn("p_value", t_test_p_value(F.col("t"), F.col("dof"))))


def welch_from_sums(df: DataFrame) -> DataFrame:
    """Welch t, dof and p_value from per-arm counts, sums and sums of squares.

    ``df`` has n_t, s_t, q_t, n_c, s_c, q_c (count, sum, sum of squares of each
    arm); used where moments are accumulated by plain sums, as in resampling.
    """
    def var(n, s, q):
        return F.when(n >= 2, F.greatest((q - s * s / n) / (n - 1), F.lit(0.0)))

    n_t, n_c = F.col("n_t").cast("double"), F.col("n_c").cast("double")
    vt, vc = var(n_t, F.col("s_t"), F.col("q_t")), var(n_c, F.col("s_c"), F.col("q_c"))
    a, b = vt / n_t, vc / n_c
    defined = (n_t >= 2) & (n_c >= 2) & ((a + b) > 0)
    t = F.when(defined, (F.col("s_t") / n_t - F.col("s_c") / n_c) / F.sqrt(a + b))
    dof = F.when(defined, (a + b) * (a + b) / (a * a / (n_t - 1) + b * b / (n_c - 1)))
    return (df.withColumn("t", t).withColumn("dof", dof)
            .withColumn("p_value", t_test_p_value(F.col("t"), F.col("dof"))))


def rank_counts(df: DataFrame, value_col: str, arm_col: str, treatment, control,
                by: Sequence[str] = ()) -> DataFrame:
    """Per group: the pair counts behind rank tests, from counts per distinct value.

    Columns: by..., n_treatment, n_control, greater (pairs with treatment
    strictly above control), ties (pairs with equal values), tie_term
    (sum of k^3 - k over groups of equal values in both arms).
    """
    v, arm = F.col(value_col), F.col(arm_col)
    counts = (df.where(v.isNotNull() & arm.isin(treatment, control))
              .groupBy(*by, value_col)
              .agg(F.count_if(arm == F.lit(treatment)).alias("n_t"),
                   F.count_if(arm == F.lit(control)).alias("n_c")))
    counts = running_sums_below(counts, by, value_col, ["n_c"])
    k = (F.col("n_t") + F.col("n_c")).cast("double")
    return (counts.groupBy(*by)
            .agg(F.coalesce(F.sum("n_t").cast("long"), F.lit(0).cast("long")).alias("n_treatment"),
                 F.coalesce(F.sum("n_c").cast("long"), F.lit(0).cast("long")).alias("n_control"),
                 F.sum(F.col("n_t").cast("double") * F.col("n_c_below")).alias("greater"),
                 F.sum(F.col("n_t").cast("double") * F.col("n_c")).alias("ties"),
                 F.sum(k * k * k - k).alias("tie_term")))


def mann_whitney(df: DataFrame, value_col: str, arm_col: str, treatment, control,
                 by: Sequence[str] = ()) -> DataFrame:
    """Two-sided Mann-Whitney test with tie and continuity corrections.

    u = #(treatment > control) + #(ties) / 2 over all pairs, computed from
    counts per distinct value rather than by enumerating pairs.
    Columns: by..., n_treatment, n_control, u, z, p_value.
    """
    rc = rank_counts(df, value_col, arm_col, treatment, control, by)
    n1, n2 = F.col("n_treatment").cast("double"), F.col("n_control").cast("double")
    big_n = n1 + n2
    var = n1 * n2 / 12.0 * (big_n + 1 - F.col("tie_term") / (big_n * (big_n - 1)))
    sigma = F.when((n1 > 0) & (n2 > 0) & (var > 0), F.sqrt(var))
    u = F.col("greater") + F.col("ties") / 2.0
    z = (F.abs(F.col("u") - n1 * n2 / 2.0) - 0.5) / sigma
    return (rc.withColumn("u", u).withColumn("z", z)
            .withColumn("p_value", normal_p_value(F.col("z")))
            .select(*by, "n_treatment", "n_control", "u", "z", "p_value"))


def prob_superiority(df: DataFrame, value_col: str, arm_col: str, treatment, control,
                     by: Sequence[str] = ()) -> DataFrame:
    """Share of (treatment, control) pairs with treatment strictly greater, and with ties.

    Exact over all pairs, from counts per distinct value (no pair is built).
    """
    rc = rank_counts(df, value_col, arm_col, treatment, control, by)
    pairs = F.col("n_treatment").cast("double") * F.col("n_control").cast("double")
    return rc.select(*by, "n_treatment", "n_control",
                     F.when(pairs > 0, F.col("greater") / pairs).alias("p_greater"),
                     F.when(pairs > 0, F.col("ties") / pairs).alias("p_tie"))
