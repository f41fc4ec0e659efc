"""Ingestion of the raw logs: declared schemas, row validation and quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources import sinks, versions
from feedpulse.sources.logs import read_feed, read_messages

ACTIONS = ("view", "like")


def feed_rejection(df: DataFrame) -> Column:
    """Why a feed row is invalid, or NULL when it is valid."""
    return (F.when(F.col("user_id").isNull(), F.lit("user_id is null"))
            .when(F.col("post_id").isNull(), F.lit("post_id is null"))
            .when(F.col("time").isNull(), F.lit("time is null"))
            .when(F.col("action").isNull() | ~F.col("action").isin(*ACTIONS),
                  F.lit("action is not 'view' or 'like'")))


def message_rejection(df: DataFrame) -> Column:
    """Why a message row is invalid, or NULL when it is valid (a NULL receiver is valid)."""
    return (F.when(F.col("user_id").isNull(), F.lit("user_id is null"))
            .when(F.col("time").isNull(), F.lit("time is null")))


def validate(df: DataFrame, rejection: Column) -> DataFrame:
    """Add status ('valid'/'rejected'), reason and day (date of time, NULL without time)."""
    return (df.withColumn("reason", rejection)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid"))
                        .otherwise(F.lit("rejected")))
            .withColumn("day", F.to_date("time")))


def ingest_events_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate both logs and write them, one pass each, partitioned by (status, day).

    The files must match the declared schemas (a mismatch fails the job rather
    than coercing). In the current version of ``<out>/ingest/<table>.parquet``,
    ``status=valid/`` is the clean day-partitioned table (rows unchanged) and
    ``status=rejected/`` the quarantine, with a ``reason`` column. A rerun replaces both
    tables whole, once both are written: if it fails, readers keep the old ones.
    Each scan task writes its own rows straight to their partitions (no shuffle,
    so a day holding a large share of the log is written by many tasks).
    ``<out>/ingest`` then serves as a data folder for every query: the readers
    take the clean rows and prune the ``day`` partitions.
    Returns the rows written per (table_name, day, status), read back from the
    written tables.
    """
    root = sinks.output_dir(spark, out_dir)
    copies = {}
    for name, df, rule in (("feed_actions", read_feed(spark, data_dir, strict=True), feed_rejection),
                           ("message_actions", read_messages(spark, data_dir, strict=True),
                            message_rejection)):
        copies[name] = versions.write_copy(validate(df, rule(df)), f"{root}/ingest/{name}.parquet", ["status", "day"])
    for copy in copies.values():
        versions.publish(spark, copy)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(copy).groupBy("day", "status").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "day", "status", "n_rows") for name, copy in copies.items()])


INGEST_EVENTS_JOB_SQL = """
SELECT 'feed_actions' AS table_name, CAST(time AS DATE) AS day,
       CASE WHEN user_id IS NULL OR post_id IS NULL OR time IS NULL OR action IS NULL
                 OR action NOT IN ('view', 'like') THEN 'rejected' ELSE 'valid' END AS status,
       count(*)::BIGINT AS n_rows
FROM feed_actions GROUP BY ALL
UNION ALL
SELECT 'message_actions', CAST(time AS DATE),
       CASE WHEN user_id IS NULL OR time IS NULL THEN 'rejected' ELSE 'valid' END, count(*)::BIGINT
FROM message_actions GROUP BY ALL
"""
