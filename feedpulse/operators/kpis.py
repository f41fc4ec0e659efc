"""Daily KPI measures for the feed and the messenger.

``daily_measures`` computes every per-day report measure in one pass over both
logs: rows are first reduced to one row per (day, user) - a map-side combined
aggregate keyed by user, so hot accounts collapse before the shuffle - and the
second aggregate per day is tiny. Distinct users are then plain counts of those
per-user rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.labels import is_like, is_view, ratio
from feedpulse.functions.timecols import day_of

FEED_KPIS = ["n_users", "n_views", "n_likes", "ctr"]


def daily_feed_kpis(feed: DataFrame) -> DataFrame:
    """Per day with feed rows: distinct users, views, likes and CTR (NULL without views)."""
    return (feed
            .groupBy(day_of("time").alias("day"))
            .agg(F.count_distinct("user_id").alias("n_users"),
                 F.count_if(is_view()).alias("n_views"),
                 F.count_if(is_like()).alias("n_likes"))
            .withColumn("ctr", ratio(F.col("n_likes"), F.col("n_views"))))


def daily_messenger_kpis(messages: DataFrame) -> DataFrame:
    """Per day with messages: message rows and distinct senders."""
    return (messages
            .groupBy(day_of("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count_distinct("user_id").alias("n_users")))


def _user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    f = feed.select(day_of("time").alias("day"), "user_id",
                    F.lit(1).alias("feed_rows"),
                    F.when(is_view(), 1).otherwise(0).alias("views"),
                    F.when(is_like(), 1).otherwise(0).alias("likes"),
                    F.lit(0).alias("sent"))
    m = messages.select(day_of("time").alias("day"), "user_id",
                        F.lit(0).alias("feed_rows"), F.lit(0).alias("views"),
                        F.lit(0).alias("likes"), F.lit(1).alias("sent"))
    return (f.unionByName(m)
            .groupBy("day", "user_id")
            .agg(F.sum("feed_rows").alias("feed_rows"), F.sum("views").alias("views"),
                 F.sum("likes").alias("likes"), F.sum("sent").alias("sent")))


def daily_measures(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every daily report measure, one row per day with any feed or message row.

    Columns: day, n_users, n_views, n_likes, ctr, feed_only, messenger_only,
    both, total_dau, n_messages, n_senders, has_feed. Only senders count as
    messenger users. Counts are 0 where a log has no rows; ctr is NULL then.
    """
    in_feed = F.col("feed_rows") > 0
    in_mess = F.col("sent") > 0
    return (_user_days(feed, messages)
            .groupBy("day")
            .agg(F.count_if(in_feed).alias("n_users"),
                 F.sum("views").cast("long").alias("n_views"),
                 F.sum("likes").cast("long").alias("n_likes"),
                 F.count_if(in_feed & ~in_mess).alias("feed_only"),
                 F.count_if(~in_feed & in_mess).alias("messenger_only"),
                 F.count_if(in_feed & in_mess).alias("both"),
                 F.sum("sent").cast("long").alias("n_messages"),
                 F.count_if(in_mess).alias("n_senders"))
            .withColumn("ctr", ratio(F.col("n_likes"), F.col("n_views")))
            .withColumn("total_dau", F.col("feed_only") + F.col("messenger_only") + F.col("both"))
            .withColumn("has_feed", F.col("n_users") > 0))


def usage_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day with an active user: feed_only, messenger_only, both and total_dau."""
    return daily_measures(feed, messages).select(
        "day", "feed_only", "messenger_only", "both", "total_dau")


def with_previous_week(daily: DataFrame, cols=FEED_KPIS, lag_days: int = 7,
                       present: str | None = None) -> DataFrame:
    """Add ``<col>_prev_week`` holding the value of calendar day ``day - lag_days``.

    The lookup is a window range over day numbers, so a missing day yields NULL and
    never shifts its neighbours, and the logs are read once. ``daily`` has one row per
    day, which one task orders easily. ``present`` names a boolean column that
    marks rows whose measures exist (rows where it is false look up as NULL).
    """
    week_ago = Window.orderBy(F.unix_date("day")).rangeBetween(-lag_days, -lag_days)
    exists = F.lit(True) if present is None else F.col(present)
    return daily.withColumns({f"{c}_prev_week": F.max(F.when(exists, F.col(c))).over(week_ago) for c in cols})
