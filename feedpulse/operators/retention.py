"""Cohorts of users by their first active day, and how many come back later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.labels import ratio
from feedpulse.functions.timecols import day_of


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per user and active day; ``first_feed`` is the day's earliest feed time and its source.

    Any feed row and any sent message counts as activity. Of sources that share a time, the
    first in code point order counts.
    """
    seen = F.struct(F.col("time").alias("time"), F.col("source").alias("source"))
    active = feed.select("user_id", day_of("time").alias("day"), seen.alias("first_feed")).unionByName(
        messages.select("user_id", day_of("time").alias("day")), allowMissingColumns=True)
    return active.groupBy("user_id", "day").agg(F.min("first_feed").alias("first_feed"))


def retention_cohorts(days: DataFrame) -> DataFrame:
    """Per cohort (first active day and source) and day since then: its size and its active users.

    Every cohort has a row for each day up to the last active day in ``days``, also for days
    on which nobody came back. Users are reduced to counts per cohort and day first; those
    counts, one per cohort and day, are then laid out on the full grid without a join.
    """
    user = Window.partitionBy("user_id")
    returns = (days.select("day", F.min("day").over(user).alias("cohort_day"),
                           F.min("first_feed").over(user)["source"].alias("source"))
               .groupBy("cohort_day", "source", F.datediff("day", "cohort_day").alias("day_offset"))
               .agg(F.count(F.lit(1)).alias("n")))
    cohorts = returns.groupBy("cohort_day", "source").agg(
        F.map_from_entries(F.collect_list(F.struct("day_offset", "n"))).alias("_active"),
        F.max(F.date_add("cohort_day", F.col("day_offset"))).alias("_last"))
    last = F.max("_last").over(Window.partitionBy())
    return (cohorts.withColumn("_last", last)
            .withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.datediff("_last", "cohort_day"))))
            .select("cohort_day", "source", "day_offset", F.element_at("_active", F.lit(0)).alias("cohort_size"),
                    F.coalesce(F.try_element_at("_active", F.col("day_offset")), F.lit(0).cast("long")).alias("n_active"))
            .withColumn("retention", ratio(F.col("n_active"), F.col("cohort_size"))))
