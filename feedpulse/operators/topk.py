"""Most viewed posts, for one day or for every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.labels import is_like, is_view
from feedpulse.functions.timecols import day_of


def post_counts(feed: DataFrame, by_day: bool = False) -> DataFrame:
    """Views and likes per post (and per day with ``by_day``); partial aggregation
    collapses a hot post on the map side."""
    keys = ([day_of("time").alias("day")] if by_day else []) + [F.col("post_id")]
    return feed.groupBy(*keys).agg(F.count_if(is_view()).alias("n_views"),
                                   F.count_if(is_like()).alias("n_likes"))


def top_posts(feed: DataFrame, k: int) -> DataFrame:
    """The k most viewed posts of the given rows, ranked 1..k, ties by lower post_id.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only its k
    best posts, so no global sort of all posts happens.
    """
    best = post_counts(feed).orderBy(F.desc("n_views"), F.asc("post_id")).limit(k)
    order = Window.orderBy(F.desc("n_views"), F.asc("post_id"))
    return best.select(F.row_number().over(order).cast("int").alias("rank"),
                       "post_id", "n_views", "n_likes")


def top_posts_per_day(feed: DataFrame, k: int) -> DataFrame:
    """The k most viewed posts of every day.

    ``row_number() <= k`` lets Spark insert a partial per-day group limit before
    the exchange, so each task ships at most k rows per day.
    """
    order = Window.partitionBy("day").orderBy(F.desc("n_views"), F.asc("post_id"))
    return (post_counts(feed, by_day=True)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "post_id", "n_views", "n_likes"))


def posts_text(ranked: DataFrame) -> DataFrame:
    """One row per day: ``'<post_id> (<views> views)'`` items joined by ', ' in rank order.

    ``ranked`` holds at most k rows per day, so the ordered string join is bounded.
    """
    item = F.format_string("%d (%d views)", F.col("post_id"), F.col("n_views"))
    return (ranked.groupBy("day")
            .agg(F.count(F.lit(1)).cast("int").alias("n_posts"),
                 F.array_join(
                     F.transform(F.array_sort(F.collect_list(F.struct("rank", item.alias("s")))),
                                 lambda x: x["s"]), ", ").alias("posts")))
