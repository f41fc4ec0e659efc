"""Daily feed and messenger reports.

The report reads a trailing window of both logs (a pushed-down time range),
computes every daily measure in one two-level aggregation, and derives the
weekly table, the report texts and the top-posts file from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timecols import as_date
from feedpulse.operators import kpis, topk
from feedpulse.plans import defaults as D
from feedpulse.sources import sinks
from feedpulse.sources.logs import read_feed, read_messages, where_days
from feedpulse.sources.stage import materialize

WEEK_COLUMNS = ["day", "n_users", "n_views", "n_likes", "ctr", "n_users_prev_week",
                "n_views_prev_week", "n_likes_prev_week", "ctr_prev_week"]
USAGE_COLUMNS = ["feed_only", "messenger_only", "both", "total_dau"]
HISTORY_COLUMNS = WEEK_COLUMNS + USAGE_COLUMNS + ["n_messages", "n_senders"]


def _window(as_of, days: int) -> tuple[dt.date, dt.date]:
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def ctr_percent(ctr: F.Column) -> F.Column:
    """CTR as a percentage with one decimal, rounded half to even: '15.9%'."""
    return F.when(ctr.isNotNull(), F.format_string("%.1f%%", F.bround(ctr * 100.0, 1)))


# ------------------------------------------------------------------ KPIs

def daily_feed_kpis(spark: SparkSession, data_dir: str, as_of=D.AS_OF,
                    days: int = D.REPORT_DAYS) -> DataFrame:
    """Active users, views, likes and CTR per day, for the ``days`` days before ``as_of``."""
    first, last = _window(as_of, days)
    feed = where_days(read_feed(spark, data_dir), first, last)
    return kpis.daily_feed_kpis(feed).select("day", "n_users", "n_views", "n_likes", "ctr")


DAILY_FEED_KPIS_SQL = """
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id)::BIGINT AS n_users,
       count_if(action = 'view')::BIGINT AS n_views, count_if(action = 'like')::BIGINT AS n_likes,
       count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2024-05-06' - 14 AND DATE '2024-05-06' - 1
GROUP BY 1
"""


def daily_messenger_kpis(spark: SparkSession, data_dir: str, as_of=D.AS_OF,
                         days: int = D.REPORT_DAYS) -> DataFrame:
    """Messages sent and distinct senders per day, for the ``days`` days before ``as_of``."""
    first, last = _window(as_of, days)
    messages = where_days(read_messages(spark, data_dir), first, last)
    return kpis.daily_messenger_kpis(messages)


DAILY_MESSENGER_KPIS_SQL = """
SELECT CAST(time AS DATE) AS day, count(*)::BIGINT AS n_messages, count(DISTINCT user_id)::BIGINT AS n_users
FROM message_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2024-05-06' - 14 AND DATE '2024-05-06' - 1
GROUP BY 1
"""


def _measures(spark: SparkSession, data_dir: str, first, last) -> DataFrame:
    feed = where_days(read_feed(spark, data_dir), first, last)
    messages = where_days(read_messages(spark, data_dir), first, last)
    return kpis.daily_measures(feed, messages)


def usage_overlap(spark: SparkSession, data_dir: str, as_of=D.AS_OF,
                  days: int = D.REPORT_DAYS) -> DataFrame:
    """Per day: users of only the feed, only the messenger (as senders), or both."""
    first, last = _window(as_of, days)
    return _measures(spark, data_dir, first, last).select("day", *USAGE_COLUMNS)


USAGE_OVERLAP_SQL = """
WITH u AS (
  SELECT CAST(time AS DATE) AS day, user_id, 1 AS f, 0 AS m FROM feed_actions
  UNION ALL
  SELECT CAST(time AS DATE) AS day, user_id, 0 AS f, 1 AS m FROM message_actions
), p AS (
  SELECT day, user_id, max(f) AS f, max(m) AS m FROM u
  WHERE day BETWEEN DATE '2024-05-06' - 14 AND DATE '2024-05-06' - 1 GROUP BY 1, 2
)
SELECT day, count_if(f = 1 AND m = 0)::BIGINT AS feed_only, count_if(f = 0 AND m = 1)::BIGINT AS messenger_only,
       count_if(f = 1 AND m = 1)::BIGINT AS both, count(*)::BIGINT AS total_dau
FROM p GROUP BY 1
"""


def feed_week_over_week(spark: SparkSession, data_dir: str, as_of=D.AS_OF) -> DataFrame:
    """The last seven days of feed KPIs beside the KPIs of seven calendar days earlier."""
    first, last = _window(as_of, 2 * D.SHOWN_DAYS)
    feed = where_days(read_feed(spark, data_dir), first, last)
    daily = kpis.daily_feed_kpis(feed)
    shown_from = as_date(as_of) - dt.timedelta(days=D.SHOWN_DAYS)
    return (kpis.with_previous_week(daily)
            .where(F.col("day") >= F.lit(shown_from))
            .select(*WEEK_COLUMNS))


FEED_WEEK_OVER_WEEK_SQL = """
WITH k AS (
  SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id)::BIGINT AS n_users,
         count_if(action = 'view')::BIGINT AS n_views, count_if(action = 'like')::BIGINT AS n_likes,
         count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) AS ctr
  FROM feed_actions GROUP BY 1
)
SELECT c.day, c.n_users, c.n_views, c.n_likes, c.ctr,
       p.n_users AS n_users_prev_week, p.n_views AS n_views_prev_week,
       p.n_likes AS n_likes_prev_week, p.ctr AS ctr_prev_week
FROM k c LEFT JOIN k p ON p.day = c.day - 7
WHERE c.day BETWEEN DATE '2024-05-06' - 7 AND DATE '2024-05-06' - 1
"""


# ------------------------------------------------------------------ top posts

def top_posts(spark: SparkSession, data_dir: str, day=D.DAY, k: int = D.TOP_FILE_K,
              out_dir: str | None = None, write_file: bool = True) -> DataFrame:
    """The ``k`` most viewed posts of ``day``, ranked; also written as ``top20posts_<day>.csv``."""
    day = as_date(day)
    feed = where_days(read_feed(spark, data_dir), day, day)
    ranked = topk.top_posts(feed, k)
    if write_file:
        ranked = materialize(ranked)
        root = sinks.output_dir(spark, out_dir)
        sinks.write_csv(ranked, f"{root}/reports/top20posts_{day.isoformat()}.csv")
    return ranked


TOP_POSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_views DESC, post_id) AS INTEGER) AS rank, post_id, n_views, n_likes
FROM (SELECT post_id, count_if(action = 'view')::BIGINT AS n_views, count_if(action = 'like')::BIGINT AS n_likes
      FROM feed_actions WHERE CAST(time AS DATE) = DATE '2024-05-05' GROUP BY 1)
QUALIFY rank <= 20
"""


def top_posts_text(spark: SparkSession, data_dir: str, day=D.DAY, k: int = D.TOP_TEXT_K) -> DataFrame:
    """One line naming the day's ``k`` most viewed posts with their views, in rank order."""
    day = as_date(day)
    feed = where_days(read_feed(spark, data_dir), day, day)
    return _posts_line(topk.top_posts(feed, k), day)


def _posts_line(ranked: DataFrame, day: dt.date) -> DataFrame:
    """The day's ranked posts as one row of text, also for a day without feed rows."""
    listed = topk.posts_text(ranked.withColumn("day", F.lit(day)))
    return listed.groupBy().agg(
        F.lit(day).alias("day"),
        F.coalesce(F.max("n_posts"), F.lit(0)).cast("int").alias("n_posts"),
        F.coalesce(F.max("posts"), F.lit("")).alias("posts"))


TOP_POSTS_TEXT_SQL = """
WITH r AS (
  SELECT post_id, count_if(action = 'view') AS v FROM feed_actions
  WHERE CAST(time AS DATE) = DATE '2024-05-05' GROUP BY 1 ORDER BY v DESC, post_id LIMIT 3
)
SELECT DATE '2024-05-05' AS day, CAST(count(*) AS INTEGER) AS n_posts,
       coalesce(string_agg(post_id::VARCHAR || ' (' || v::VARCHAR || ' views)', ', ' ORDER BY v DESC, post_id), '') AS posts
FROM r
"""


def daily_top_posts_history(spark: SparkSession, data_dir: str, k: int = D.TOP_FILE_K,
                            out_dir: str | None = None, write_files: bool = True) -> DataFrame:
    """The ``k`` most viewed posts of every day; one CSV file per day.

    The file of a day that has no rows any more keeps its header only.
    """
    ranked = topk.top_posts_per_day(read_feed(spark, data_dir), k)
    if write_files:
        ranked = materialize(ranked)
        root = sinks.output_dir(spark, out_dir)
        files = ranked.withColumn("file", F.concat(F.lit("top20posts_"),
                                                   F.date_format("day", "yyyy-MM-dd"), F.lit(".csv")))
        folder = f"{root}/reports/top_posts_history"
        sinks.write_csv_per_key(files, folder, "file", sinks.csv_files(spark, folder))
    return ranked


DAILY_TOP_POSTS_HISTORY_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, post_id, n_views, n_likes FROM (
  SELECT day, post_id, n_views, n_likes,
         row_number() OVER (PARTITION BY day ORDER BY n_views DESC, post_id) AS rank
  FROM (SELECT CAST(time AS DATE) AS day, post_id, count_if(action = 'view')::BIGINT AS n_views,
               count_if(action = 'like')::BIGINT AS n_likes FROM feed_actions GROUP BY 1, 2))
WHERE rank <= 20
"""


# ------------------------------------------------------------------ report rows and texts

def _yesterday_row(measures: DataFrame, y: dt.date) -> DataFrame:
    """Exactly one row for day ``y``, zero counts and NULL ctr where a log is silent."""
    counts = ["n_users", "n_views", "n_likes", "feed_only", "messenger_only", "both",
              "total_dau", "n_messages", "n_senders"]
    return (measures.where(F.col("day") == F.lit(y)).groupBy()
            .agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts],
                 F.max("ctr").alias("ctr"))
            .withColumn("day", F.lit(y)))


def _feed_text() -> F.Column:
    """The feed message of a row with the day's KPIs and ``ctr_pct``."""
    return F.format_string(
        "News feed, %s. DAU = %d. Posts were viewed %d times and liked %d times (CTR %s).",
        F.date_format("day", "yyyy-MM-dd"), F.col("n_users"), F.col("n_views"), F.col("n_likes"),
        F.coalesce(F.col("ctr_pct"), F.lit("not defined")))


def feed_report_text(spark: SparkSession, data_dir: str, as_of=D.AS_OF,
                     out_dir: str | None = None, post: bool = True) -> DataFrame:
    """Yesterday's feed KPIs with CTR as a percentage and the report text."""
    y = as_date(as_of) - dt.timedelta(days=1)
    feed = where_days(read_feed(spark, data_dir), y, y)
    row = kpis.daily_feed_kpis(feed).withColumn("ctr_pct", ctr_percent(F.col("ctr")))
    out = row.withColumn("text", _feed_text()).select(
        "day", "n_users", "n_views", "n_likes", "ctr", "ctr_pct", "text")
    if post:
        out = materialize(out)
        sinks.post_messages(out.select(F.lit("feed_report").alias("kind"),
                                       F.col("day").cast("string").alias("key"), "day", "text"),
                            sinks.output_dir(spark, out_dir), y.isoformat(), kinds=["feed_report"])
    return out


def _combined_text(include_feed: bool) -> F.Column:
    parts = [F.format_string(
        "App on %s: %d active users (messenger only: %d, feed only: %d, both services: %d).",
        F.date_format("day", "yyyy-MM-dd"), F.col("total_dau"), F.col("messenger_only"),
        F.col("feed_only"), F.col("both"))]
    if include_feed:
        parts.append(F.format_string("Feed: DAU = %d, views = %d, likes = %d, CTR = %s.",
                                     F.col("n_users"), F.col("n_views"), F.col("n_likes"),
                                     F.coalesce(ctr_percent(F.col("ctr")), F.lit("n/a"))))
    parts.append(F.format_string("Messenger: DAU = %d, messages sent = %d.",
                                 F.col("n_senders"), F.col("n_messages")))
    return F.concat_ws("\n", *parts)


COMBINED_COLUMNS = ["day", "feed_only", "messenger_only", "both", "total_dau", "n_messages",
                    "n_senders", "n_users", "n_views", "n_likes", "ctr"]


def combined_report_text(spark: SparkSession, data_dir: str, as_of=D.AS_OF,
                         include_feed: bool = True, out_dir: str | None = None,
                         post: bool = True) -> DataFrame:
    """Yesterday's usage overlap, messenger activity and feed KPIs in one row with its text."""
    y = as_date(as_of) - dt.timedelta(days=1)
    row = _yesterday_row(_measures(spark, data_dir, y, y), y)
    out = row.withColumn("text", _combined_text(include_feed)).select(*COMBINED_COLUMNS, "text")
    if post:
        out = materialize(out)
        sinks.post_messages(out.select(F.lit("combined_report").alias("kind"),
                                       F.col("day").cast("string").alias("key"), "day", "text"),
                            sinks.output_dir(spark, out_dir), y.isoformat())
    return out




# ------------------------------------------------------------------ history and jobs

def daily_kpis_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily report measure for every day with any feed or message row."""
    measures = kpis.daily_measures(read_feed(spark, data_dir), read_messages(spark, data_dir))
    with_prev = kpis.with_previous_week(measures, present="has_feed")
    return with_prev.select(*HISTORY_COLUMNS)


DAILY_KPIS_HISTORY_SQL = """
WITH f AS (
  SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id)::BIGINT AS n_users,
         count_if(action = 'view')::BIGINT AS n_views, count_if(action = 'like')::BIGINT AS n_likes,
         count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) AS ctr
  FROM feed_actions GROUP BY 1
), m AS (
  SELECT CAST(time AS DATE) AS day, count(*)::BIGINT AS n_messages, count(DISTINCT user_id)::BIGINT AS n_senders
  FROM message_actions GROUP BY 1
), u AS (
  SELECT day, user_id, max(f) AS f, max(m) AS m FROM (
    SELECT CAST(time AS DATE) AS day, user_id, 1 AS f, 0 AS m FROM feed_actions
    UNION ALL SELECT CAST(time AS DATE), user_id, 0, 1 FROM message_actions) GROUP BY 1, 2
), o AS (
  SELECT day, count_if(f = 1 AND m = 0)::BIGINT AS feed_only, count_if(f = 0 AND m = 1)::BIGINT AS messenger_only,
         count_if(f = 1 AND m = 1)::BIGINT AS both, count(*)::BIGINT AS total_dau FROM u GROUP BY 1
)
SELECT o.day, coalesce(f.n_users, 0) AS n_users, coalesce(f.n_views, 0) AS n_views,
       coalesce(f.n_likes, 0) AS n_likes, f.ctr,
       p.n_users AS n_users_prev_week, p.n_views AS n_views_prev_week, p.n_likes AS n_likes_prev_week,
       p.ctr AS ctr_prev_week, o.feed_only, o.messenger_only, o.both, o.total_dau,
       coalesce(m.n_messages, 0) AS n_messages, coalesce(m.n_senders, 0) AS n_senders
FROM o LEFT JOIN f ON f.day = o.day LEFT JOIN m ON m.day = o.day LEFT JOIN f p ON p.day = o.day - 7
"""


def _report_week(spark: SparkSession, data_dir: str, as_of) -> tuple[DataFrame, dt.date]:
    first, last = _window(as_of, 2 * D.SHOWN_DAYS)
    measures = _measures(spark, data_dir, first, last)
    week = kpis.with_previous_week(measures, present="has_feed")
    return week, last


def daily_report_job(spark: SparkSession, data_dir: str, as_of=D.AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """The daily feed and messenger report.

    Returns the last seven days of every report measure (feed KPIs beside the
    week before, usage overlap, messenger activity). Side outputs, all
    idempotent: the feed, top-posts and combined texts for yesterday in the
    outbox (keyed by kind and day) and yesterday's top-20 posts CSV.
    """
    week, y = _report_week(spark, data_dir, as_of)
    week = materialize(week)
    root = sinks.output_dir(spark, out_dir)
    top20 = materialize(topk.top_posts(where_days(read_feed(spark, data_dir), y, y), D.TOP_FILE_K))
    top3 = _posts_line(top20.where(F.col("rank") <= D.TOP_TEXT_K), y)
    sinks.write_csv(top20, f"{root}/reports/top20posts_{y.isoformat()}.csv")
    yrow = _yesterday_row(week, y).withColumn("ctr_pct", ctr_percent(F.col("ctr")))
    feed_text = (yrow.where(F.col("n_users") > 0).select(
        F.lit("feed_report").alias("kind"), "day", _feed_text().alias("text")))
    posts_text = top3.select(
        F.lit("top_posts").alias("kind"), "day",
        F.concat(F.lit("Most viewed on "), F.date_format("day", "yyyy-MM-dd"), F.lit(": "),
                 F.when(F.col("n_posts") > 0, F.col("posts")).otherwise(F.lit("no posts"))).alias("text"))
    combined = yrow.select(F.lit("combined_report").alias("kind"), "day",
                           _combined_text(True).alias("text"))
    messages = feed_text.unionByName(posts_text).unionByName(combined)
    sinks.post_messages(messages.withColumn("key", F.col("day").cast("string")), root, y.isoformat(),
                        kinds=["feed_report", "top_posts", "combined_report"])
    shown_from = as_date(as_of) - dt.timedelta(days=D.SHOWN_DAYS)
    return week.where(F.col("day") >= F.lit(shown_from)).select(*HISTORY_COLUMNS)


DAILY_REPORT_JOB_SQL = (DAILY_KPIS_HISTORY_SQL
                        + "WHERE o.day BETWEEN DATE '2024-05-06' - 7 AND DATE '2024-05-06' - 1\n")


def report_outbox(spark: SparkSession, data_dir: str, as_of=D.AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Run the daily report's posting step and return yesterday's outbox rows (kind, day, text)."""
    daily_report_job(spark, data_dir, as_of, out_dir)
    y = as_date(as_of) - dt.timedelta(days=1)
    box = sinks.read_outbox(spark, sinks.output_dir(spark, out_dir))
    return (box.where(F.col("kind").isin("feed_report", "top_posts", "combined_report")
                      & (F.col("group") == y.isoformat()))
            .select("kind", "day", "text"))


def messenger_report_job(spark: SparkSession, data_dir: str, as_of=D.AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """The standalone usage report: seven days of overlap and messenger volume, and
    yesterday's text (without the feed block) posted to the outbox."""
    first, last = _window(as_of, D.SHOWN_DAYS)
    measures = materialize(_measures(spark, data_dir, first, last))
    y = last
    text = _yesterday_row(measures, y).select(
        F.lit("messenger_report").alias("kind"), F.lit(y.isoformat()).alias("key"), "day",
        _combined_text(False).alias("text"))
    sinks.post_messages(text, sinks.output_dir(spark, out_dir), y.isoformat())
    return measures.select("day", *USAGE_COLUMNS, "n_messages", "n_senders")


MESSENGER_REPORT_JOB_SQL = """
WITH u AS (
  SELECT day, user_id, max(f) AS f, max(m) AS m FROM (
    SELECT CAST(time AS DATE) AS day, user_id, 1 AS f, 0 AS m FROM feed_actions
    UNION ALL SELECT CAST(time AS DATE), user_id, 0, 1 FROM message_actions)
  WHERE day BETWEEN DATE '2024-05-06' - 7 AND DATE '2024-05-06' - 1 GROUP BY 1, 2
), m AS (
  SELECT CAST(time AS DATE) AS day, count(*)::BIGINT AS n_messages, count(DISTINCT user_id)::BIGINT AS n_senders
  FROM message_actions GROUP BY 1
)
SELECT u.day, count_if(f = 1 AND m = 0)::BIGINT AS feed_only, count_if(f = 0 AND m = 1)::BIGINT AS messenger_only,
       count_if(f = 1 AND m = 1)::BIGINT AS both, count(*)::BIGINT AS total_dau,
       coalesce(any_value(m.n_messages), 0) AS n_messages, coalesce(any_value(m.n_senders), 0) AS n_senders
FROM u LEFT JOIN m ON m.day = u.day GROUP BY u.day
"""
