"""Experiment units and the CTR transforms used by the A/A and A/B analyses.

Units are one row per (user, arm): likes, views and ctr = likes / views (NULL
without views). Arm-level constants (pooled CTRs) are joined back on the arm
key; that side has one row per arm, so it is always small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.hashing import md5_bucket
from feedpulse.functions.labels import is_like, is_view, ratio
from feedpulse.sources.logs import where_days

ARM = "exp_group"


def experiment_rows(feed: DataFrame, start, end, arms: Sequence[int] | None = None) -> DataFrame:
    """Feed rows whose date of time lies in [start, end], optionally in the given arms."""
    rows = where_days(feed, start, end)
    if arms is not None:
        rows = rows.where(F.col(ARM).isin(list(arms)))
    return rows


def user_ctr(rows: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Per (user_id, exp_group[, attributes]): likes, views and ctr."""
    return (rows.groupBy("user_id", ARM, *attributes)
            .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
            .withColumn("ctr", ratio(F.col("likes"), F.col("views"))))


def active_users(rows: DataFrame) -> DataFrame:
    return rows.select("user_id").distinct()


def pooled_ctr(units: DataFrame, by: Sequence[str] = (ARM,)) -> DataFrame:
    """Per arm: distinct units, likes, views and the pooled ctr sum(likes) / sum(views)."""
    return (units.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.sum("likes").cast("long").alias("likes"),
                 F.sum("views").cast("long").alias("views"))
            .withColumn("global_ctr", ratio(F.col("likes"), F.col("views"))))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """Add ``smoothed_ctr = (likes + alpha * g) / (views + alpha)``, g the unit's own arm's pooled ctr."""
    g = pooled_ctr(units).select(ARM, F.col("global_ctr").alias("_g"))
    a = F.lit(float(alpha))
    return (units.join(F.broadcast(g), ARM)
            .withColumn("smoothed_ctr", (F.col("likes") + a * F.col("_g")) / (F.col("views") + a))
            .drop("_g"))


def linearized_likes(units: DataFrame, control: int) -> DataFrame:
    """Add ``linearized_likes = likes - g_c * views``, g_c the control arm's pooled ctr."""
    g = pooled_ctr(units).select(
        ARM, F.max(F.when(F.col(ARM) == F.lit(control), F.col("global_ctr")))
        .over(Window.partitionBy()).alias("_gc"))
    return (units.join(F.broadcast(g), ARM)
            .withColumn("linearized_likes", F.col("likes") - F.col("_gc") * F.col("views"))
            .drop("_gc"))


def hash_buckets(units: DataFrame, salt, n_buckets, id_col: str = "user_id") -> DataFrame:
    return units.withColumn("bucket", md5_bucket(F.col(id_col), salt, n_buckets))


def bucket_ctr(units: DataFrame, salt, n_buckets) -> DataFrame:
    """Per arm and non-empty hash bucket: units, likes, views and bucket_ctr."""
    return (hash_buckets(units, salt, n_buckets)
            .groupBy(ARM, "bucket")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.sum("likes").cast("long").alias("likes"),
                 F.sum("views").cast("long").alias("views"))
            .withColumn("bucket_ctr", ratio(F.col("likes"), F.col("views"))))


def boundary_counts(units: DataFrame) -> DataFrame:
    """Per arm: units, and units with ctr exactly 0, exactly 1, or NULL."""
    return units.groupBy(ARM).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("ctr") == 0.0).alias("n_zero"),
        F.count_if(F.col("ctr") == 1.0).alias("n_one"),
        F.count_if(F.col("ctr").isNull()).alias("n_null"))
