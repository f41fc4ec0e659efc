"""What a daily run saw of a day, beside what is known of it now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.labels import is_like, is_view
from feedpulse.functions.timecols import day_of


def arrived_late(run_time: dt.time) -> Column:
    """Whether a row arrived only when the run for its day, on the next day at ``run_time``, had started."""
    start = dt.timedelta(days=1, hours=run_time.hour, minutes=run_time.minute, seconds=run_time.second,
                         microseconds=run_time.microsecond)
    return F.coalesce(F.col("arrived_at") >= day_of("time").cast("timestamp_ntz") + F.lit(start), F.lit(False))


def _changes(log: DataFrame, run_time: dt.time, users: str, counts: dict[str, Column]) -> DataFrame:
    """``(day, metric, late_rows, reported, final)`` of the days with late rows.

    ``users`` names the metric of distinct users, ``counts`` the row counts by their condition.
    Rows are reduced per day and user first, so distinct users are plain counts afterwards.
    """
    marked = log.withColumns({"day": day_of("time"), "_late": arrived_late(run_time)})
    per_user = marked.groupBy("day", "user_id").agg(
        F.count_if("_late").alias("_late_rows"), F.count_if(~F.col("_late")).alias("_seen_rows"),
        *(F.count_if(rows & ~F.col("_late")).alias(f"{m}_reported") for m, rows in counts.items()),
        *(F.count_if(rows).alias(f"{m}_final") for m, rows in counts.items()))
    per_day = per_user.groupBy("day").agg(
        F.sum("_late_rows").alias("late_rows"),
        F.count_if(F.col("_seen_rows") > 0).alias(f"{users}_reported"), F.count(F.lit(1)).alias(f"{users}_final"),
        *(F.sum(f"{m}_{value}").alias(f"{m}_{value}") for m in counts for value in ("reported", "final")))
    metrics = F.inline(F.array(*(
        F.struct(F.lit(m).alias("metric"), F.col("late_rows"), F.col(f"{m}_reported").alias("reported"),
                 F.col(f"{m}_final").alias("final")) for m in (users, *counts))))
    return per_day.where("late_rows > 0").select("day", metrics)


def feed_changes(feed: DataFrame, run_time: dt.time) -> DataFrame:
    """Changes of n_users, n_views and n_likes."""
    return _changes(feed, run_time, "n_users", {"n_views": is_view(), "n_likes": is_like()})


def message_changes(messages: DataFrame, run_time: dt.time) -> DataFrame:
    """Changes of n_senders and n_messages."""
    return _changes(messages, run_time, "n_senders", {"n_messages": F.lit(True)})
