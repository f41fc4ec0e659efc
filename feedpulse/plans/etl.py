"""The daily dimensional ETL: per-user activity of one data day, summed by
gender, age band and os into a long-format slice table partitioned by date."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timecols import as_date, day_of
from feedpulse.operators import activity, lateness
from feedpulse.plans import defaults as D
from feedpulse.sources import sinks
from feedpulse.sources.logs import read_feed, read_messages, where_days, where_ranges
from feedpulse.sources.stage import materialize

log = logging.getLogger("feedpulse.etl")

SLICE_COLUMNS = ["date", "variable", "value", "views", "likes", "messages_sent", "messages_received"]


def _feed_day(spark, data_dir, day):
    return where_days(read_feed(spark, data_dir), day, day)


def _messages_day(spark, data_dir, day):
    return where_days(read_messages(spark, data_dir), day, day)


def user_feed_activity(spark: SparkSession, data_dir: str, day=D.DAY) -> DataFrame:
    """Views and likes per user and attribute set (gender label, age band, os) on ``day``."""
    return activity.user_feed_activity(_feed_day(spark, data_dir, as_date(day)))


USER_FEED_ACTIVITY_SQL = """
SELECT user_id, CASE WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender,
       CASE WHEN age < 25 THEN '25-' WHEN age < 35 THEN '25-35' ELSE '35+' END AS age, os,
       count_if(action = 'view')::BIGINT AS views, count_if(action = 'like')::BIGINT AS likes
FROM feed_actions WHERE CAST(time AS DATE) = DATE '2024-05-05'
GROUP BY 1, 2, 3, 4
"""


def user_message_activity(spark: SparkSession, data_dir: str, day=D.DAY) -> DataFrame:
    """Messages sent and received per user on ``day``, including users who only received."""
    return activity.user_message_activity(_messages_day(spark, data_dir, as_date(day)))


USER_MESSAGE_ACTIVITY_SQL = """
WITH m AS (SELECT * FROM message_actions WHERE CAST(time AS DATE) = DATE '2024-05-05'),
s AS (SELECT user_id, count(*) AS n FROM m GROUP BY 1),
r AS (SELECT receiver_id AS user_id, count(*) AS n FROM m WHERE receiver_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.user_id, r.user_id) AS user_id, coalesce(s.n, 0)::BIGINT AS messages_sent,
       coalesce(r.n, 0)::BIGINT AS messages_received
FROM s FULL JOIN r ON s.user_id = r.user_id
"""


def _activity(spark, data_dir, day, how):
    day = as_date(day)
    return activity.user_activity(
        activity.user_feed_activity(_feed_day(spark, data_dir, day)),
        activity.user_message_activity(_messages_day(spark, data_dir, day)), how)


def user_activity(spark: SparkSession, data_dir: str, day=D.DAY) -> DataFrame:
    """Feed groups joined with message counts, keeping users active in both services."""
    return _activity(spark, data_dir, day, "inner")


_ACTIVITY_CTES = """
WITH fa AS (
  SELECT user_id, CASE WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender,
         CASE WHEN age < 25 THEN '25-' WHEN age < 35 THEN '25-35' ELSE '35+' END AS age, os,
         count_if(action = 'view')::BIGINT AS views, count_if(action = 'like')::BIGINT AS likes
  FROM feed_actions WHERE CAST(time AS DATE) = {day} GROUP BY 1, 2, 3, 4
), m AS (SELECT * FROM message_actions WHERE CAST(time AS DATE) = {day}),
s AS (SELECT user_id, count(*) AS n FROM m GROUP BY 1),
r AS (SELECT receiver_id AS user_id, count(*) AS n FROM m WHERE receiver_id IS NOT NULL GROUP BY 1),
ma AS (
  SELECT coalesce(s.user_id, r.user_id) AS user_id, coalesce(s.n, 0)::BIGINT AS messages_sent,
         coalesce(r.n, 0)::BIGINT AS messages_received
  FROM s FULL JOIN r ON s.user_id = r.user_id
)
"""

USER_ACTIVITY_SQL = _ACTIVITY_CTES.format(day="DATE '2024-05-05'") + """
SELECT fa.user_id, gender, age, os, views, likes, messages_sent, messages_received
FROM fa JOIN ma ON fa.user_id = ma.user_id
"""


def user_activity_full(spark: SparkSession, data_dir: str, day=D.DAY) -> DataFrame:
    """Feed groups and message counts outer-joined; message-only users get 'unknown' attributes."""
    return _activity(spark, data_dir, day, "full")


USER_ACTIVITY_FULL_SQL = _ACTIVITY_CTES.format(day="DATE '2024-05-05'") + """
SELECT coalesce(fa.user_id, ma.user_id) AS user_id,
       CASE WHEN fa.user_id IS NULL THEN 'unknown' ELSE fa.gender END AS gender,
       CASE WHEN fa.user_id IS NULL THEN 'unknown' ELSE fa.age END AS age,
       CASE WHEN fa.user_id IS NULL THEN 'unknown' ELSE fa.os END AS os,
       coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(messages_received, 0) AS messages_received
FROM fa FULL JOIN ma ON fa.user_id = ma.user_id
"""


def slices_for_day(spark: SparkSession, data_dir: str, day, stamp) -> DataFrame:
    """Slice rows of data day ``day``, stamped with ``stamp``."""
    return activity.dimension_slices(_activity(spark, data_dir, day, "inner"), F.lit(as_date(stamp)))


def dimension_slices(spark: SparkSession, data_dir: str, day=D.DAY) -> DataFrame:
    """Activity of users active in both services on ``day``, summed per gender, age band and os,
    stamped with the data day."""
    return slices_for_day(spark, data_dir, day, day)


_SLICES_SELECT = """
, a AS (SELECT fa.*, messages_sent, messages_received FROM fa JOIN ma ON fa.user_id = ma.user_id)
SELECT {stamp} AS date, variable, value, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(messages_sent)::BIGINT AS messages_sent, sum(messages_received)::BIGINT AS messages_received
FROM (SELECT 'gender' AS variable, gender AS value, * EXCLUDE (gender) FROM a
      UNION ALL SELECT 'age', age, * EXCLUDE (age) FROM a
      UNION ALL SELECT 'os', os, * EXCLUDE (os) FROM a WHERE os IS NOT NULL)
GROUP BY variable, value
"""

DIMENSION_SLICES_SQL = (_ACTIVITY_CTES.format(day="DATE '2024-05-05'")
                        + _SLICES_SELECT.format(stamp="DATE '2024-05-05'"))


def user_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose feed rows carry more than one attribute set on the same day."""
    return activity.attribute_conflicts(read_feed(spark, data_dir))


USER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT day, user_id, count(*)::BIGINT AS n_sets, sum(n)::BIGINT AS n_rows FROM (
  SELECT CAST(time AS DATE) AS day, user_id, gender, age, os, country, source, count(*) AS n
  FROM feed_actions GROUP BY ALL)
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def daily_slice_etl_job(spark: SparkSession, data_dir: str, as_of=D.AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Load yesterday's slices into the date-partitioned slice table, stamped with the run date.

    Creates the table if missing and replaces the run date's partition, so
    retries and reruns leave no duplicates. Returns the partition as read back.
    """
    as_of = as_date(as_of)
    y = as_of - dt.timedelta(days=1)
    root = sinks.output_dir(spark, out_dir)
    table = sinks.load_slices(spark, slices_for_day(spark, data_dir, y, as_of), root, dates=[as_of])
    written = spark.table(table).where(F.col("date") == F.lit(as_of)).select(*SLICE_COLUMNS)
    log.info("slice table %s: %d rows for %s", table, written.count(), as_of)
    return written


DAILY_SLICE_ETL_JOB_SQL = (_ACTIVITY_CTES.format(day="DATE '2024-05-05'")
                           + _SLICES_SELECT.format(stamp="DATE '2024-05-06'"))


SLICE_ETL_BACKFILL_JOB_SQL = """
WITH fa AS (
  SELECT CAST(time AS DATE) AS day, user_id, CASE WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender,
         CASE WHEN age < 25 THEN '25-' WHEN age < 35 THEN '25-35' ELSE '35+' END AS age, os,
         count_if(action = 'view')::BIGINT AS views, count_if(action = 'like')::BIGINT AS likes
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-05-05'
  GROUP BY 1, 2, 3, 4, 5
), m AS (SELECT CAST(time AS DATE) AS day, * FROM message_actions
         WHERE CAST(time AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-05-05'),
ma AS (
  SELECT day, user_id, sum(s)::BIGINT AS messages_sent, sum(r)::BIGINT AS messages_received FROM (
    SELECT day, user_id, 1 AS s, 0 AS r FROM m
    UNION ALL SELECT day, receiver_id, 0, 1 FROM m WHERE receiver_id IS NOT NULL) GROUP BY 1, 2
), a AS (SELECT fa.*, messages_sent, messages_received FROM fa JOIN ma USING (day, user_id))
SELECT day + 1 AS date, variable, value, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(messages_sent)::BIGINT AS messages_sent, sum(messages_received)::BIGINT AS messages_received
FROM (SELECT day, 'gender' AS variable, gender AS value, views, likes, messages_sent, messages_received FROM a
      UNION ALL SELECT day, 'age', age, views, likes, messages_sent, messages_received FROM a
      UNION ALL SELECT day, 'os', os, views, likes, messages_sent, messages_received FROM a WHERE os IS NOT NULL)
GROUP BY 1, 2, 3
"""


def slices_by_run_date(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Slices of every data day in the logs, each stamped with the day after it, when its run is due.

    All days are computed in one plan: the day joins the grouping keys.
    """
    feed_activity = activity.user_feed_activity(feed.withColumn("day", day_of("time")), ["day"])
    message_activity = activity.user_message_activity(messages.withColumn("day", day_of("time")), ["day"])
    return activity.dimension_slices(feed_activity.join(message_activity, ["day", "user_id"]), F.date_add("day", 1))


def slice_etl_backfill_job(spark: SparkSession, data_dir: str, first=D.BACKFILL[0],
                           last=D.BACKFILL[1], out_dir: str | None = None) -> DataFrame:
    """Rebuild the slice table for every data day in [first, last], one partition per run date.

    The partitions are written with dynamic overwrite, so a rerun or a resume replaces
    them and never duplicates rows.
    """
    first, last = as_date(first), as_date(last)
    slices = slices_by_run_date(where_days(read_feed(spark, data_dir), first, last),
                                where_days(read_messages(spark, data_dir), first, last))
    root = sinks.output_dir(spark, out_dir)
    lo, hi = first + dt.timedelta(days=1), last + dt.timedelta(days=1)
    table = sinks.load_slices(spark, slices, root, dates=[lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1)])
    return (spark.table(table).where(F.col("date").between(F.lit(lo), F.lit(hi)))
            .select(*SLICE_COLUMNS))


def late_data_repair_job(spark: SparkSession, data_dir: str, run_time: dt.time = D.RUN_TIME,
                         out_dir: str | None = None) -> DataFrame:
    """How late rows change each day's figures, and a reload of the slice table for those days.

    A day's run sees what has arrived by ``run_time`` on the next day. Each log is compared
    with what its runs saw in one pass: per day and metric, the late rows, the reported value
    and the final one, for days on which the log has late rows. The slice partitions of those
    days are then rebuilt from all their rows; other partitions are not touched.
    """
    changes = materialize(lateness.feed_changes(read_feed(spark, data_dir), run_time).unionByName(
        lateness.message_changes(read_messages(spark, data_dir), run_time)))
    # One row per day in the logs at most.
    days = sorted(row["day"] for row in changes.select("day").distinct().collect())
    if days:
        ranges = [(day, day + dt.timedelta(days=1)) for day in days]
        slices = slices_by_run_date(where_ranges(read_feed(spark, data_dir), ranges),
                                    where_ranges(read_messages(spark, data_dir), ranges))
        sinks.load_slices(spark, slices, sinks.output_dir(spark, out_dir), dates=[end for _, end in ranges])
    return changes


LATE_DATA_REPAIR_SQL = """
WITH f AS (SELECT *, CAST(time AS DATE) AS day, arrived_at >= CAST(time AS DATE) + INTERVAL 47 HOURS AS late FROM feed_actions),
m AS (SELECT *, CAST(time AS DATE) AS day, arrived_at >= CAST(time AS DATE) + INTERVAL 47 HOURS AS late FROM message_actions)
SELECT day, 'n_users' AS metric, count_if(late)::BIGINT AS late_rows,
       count(DISTINCT user_id) FILTER (NOT late) AS reported, count(DISTINCT user_id) AS final
FROM f GROUP BY 1 HAVING count_if(late) > 0
UNION ALL SELECT day, 'n_views', count_if(late)::BIGINT, count_if(action = 'view' AND NOT late)::BIGINT,
                 count_if(action = 'view')::BIGINT FROM f GROUP BY 1 HAVING count_if(late) > 0
UNION ALL SELECT day, 'n_likes', count_if(late)::BIGINT, count_if(action = 'like' AND NOT late)::BIGINT,
                 count_if(action = 'like')::BIGINT FROM f GROUP BY 1 HAVING count_if(late) > 0
UNION ALL SELECT day, 'n_messages', count_if(late)::BIGINT, count_if(NOT late)::BIGINT, count(*)
          FROM m GROUP BY 1 HAVING count_if(late) > 0
UNION ALL SELECT day, 'n_senders', count_if(late)::BIGINT, count(DISTINCT user_id) FILTER (NOT late), count(DISTINCT user_id)
          FROM m GROUP BY 1 HAVING count_if(late) > 0
"""
