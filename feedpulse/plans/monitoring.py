"""The 15-minute anomaly monitor, in batch.

The scheduled check reads only the same clock slot on each of the last
``n_days`` dates (an OR of small time ranges pushed into the scan), scores
the six slot metrics of the last completed slot against them and posts the
alarms. The history backfill scores every slot with a window over
(metric, clock time).
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timecols import as_datetime, clock_label, last_completed_slot
from feedpulse.operators import breakdown, slots
from feedpulse.plans import defaults as D
from feedpulse.sources import sinks
from feedpulse.sources.stage import materialize
from feedpulse.sources.logs import read_feed, read_messages, where_ranges

HISTORY_COLUMNS = ["slot_start", "hm", "date", "days_ago", *slots.METRICS]
SCORE_COLUMNS = ["metric", "current", "n_days", "mean", "std", "diff", "severity"]


def slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six feed and messenger metrics for every 15-minute slot with any row."""
    return slots.slot_metrics(read_feed(spark, data_dir), read_messages(spark, data_dir))


SLOT_METRICS_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS slot_start, count(DISTINCT user_id)::BIGINT AS n_users,
         count_if(action = 'view')::BIGINT AS n_views, count_if(action = 'like')::BIGINT AS n_likes
  FROM feed_actions GROUP BY 1
), m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS slot_start, count(DISTINCT user_id)::BIGINT AS n_mess_users,
         count(DISTINCT receiver_id)::BIGINT AS n_mess_receivers, count(*)::BIGINT AS n_messages
  FROM message_actions GROUP BY 1
)
SELECT coalesce(f.slot_start, m.slot_start) AS slot_start, strftime(coalesce(f.slot_start, m.slot_start), '%H:%M') AS hm,
       CAST(coalesce(f.slot_start, m.slot_start) AS DATE) AS date,
       n_users, n_views, n_likes, n_mess_users, n_mess_receivers, n_messages
FROM f FULL JOIN m ON f.slot_start = m.slot_start
"""


def _history(spark: SparkSession, data_dir: str, now, n_days: int) -> tuple[DataFrame, dt.datetime]:
    now = as_datetime(now)
    current = last_completed_slot(now)
    ranges = slots.same_slot_ranges(current, now, n_days)
    feed = where_ranges(read_feed(spark, data_dir), ranges)
    messages = where_ranges(read_messages(spark, data_dir), ranges)
    m = slots.slot_metrics(feed, messages)
    hist = m.withColumn("days_ago", F.datediff(F.lit(now.date()), F.col("date")).cast("int"))
    return hist.select(*HISTORY_COLUMNS), current


def same_slot_history(spark: SparkSession, data_dir: str, now=D.NOW,
                      n_days: int = D.MONITOR_DAYS) -> DataFrame:
    """The last completed slot and the same clock slot on the previous days: the alert chart data."""
    return _history(spark, data_dir, now, n_days)[0]


def _same_slot_sql(now: dt.datetime, n_days: int) -> str:
    cur = last_completed_slot(now)
    return f"""
WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS slot_start, count(DISTINCT user_id)::BIGINT AS n_users,
         count_if(action = 'view')::BIGINT AS n_views, count_if(action = 'like')::BIGINT AS n_likes
  FROM feed_actions GROUP BY 1
), m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS slot_start, count(DISTINCT user_id)::BIGINT AS n_mess_users,
         count(DISTINCT receiver_id)::BIGINT AS n_mess_receivers, count(*)::BIGINT AS n_messages
  FROM message_actions GROUP BY 1
), s AS (
  SELECT coalesce(f.slot_start, m.slot_start) AS slot_start, n_users, n_views, n_likes,
         n_mess_users, n_mess_receivers, n_messages
  FROM f FULL JOIN m ON f.slot_start = m.slot_start
)
SELECT slot_start, strftime(slot_start, '%H:%M') AS hm, CAST(slot_start AS DATE) AS date,
       CAST(DATE '{now.date()}' - CAST(slot_start AS DATE) AS INTEGER) AS days_ago,
       n_users, n_views, n_likes, n_mess_users, n_mess_receivers, n_messages
FROM s
WHERE strftime(slot_start, '%H:%M') = '{cur:%H:%M}'
  AND CAST(slot_start AS DATE) >= DATE '{now.date()}' - {n_days - 1}
  AND slot_start <= TIMESTAMP '{cur}'
"""


SAME_SLOT_HISTORY_SQL = _same_slot_sql(D.NOW, D.MONITOR_DAYS)


def _scores(spark, data_dir, now, minor, major, include_current):
    hist, current = _history(spark, data_dir, now, D.MONITOR_DAYS)
    return slots.score_current_slot(hist, current, minor, major, include_current), current


def slot_anomalies_prior_baseline(spark: SparkSession, data_dir: str, now=D.NOW,
                                  minor: float = D.MINOR, major: float = D.MAJOR) -> DataFrame:
    """Score the last completed slot against the same clock slot on earlier days only."""
    return _scores(spark, data_dir, now, minor, major, False)[0].select(*SCORE_COLUMNS)


def _severity_sql(minor: float = D.MINOR, major: float = D.MAJOR) -> str:
    """Severity from integers ``current``, ``n_days``, ``s1`` (sum) and ``s2`` (sum of squares).

    Comparing squares of integers judges values exactly on a boundary right, which a
    rounded standard deviation does not.
    """
    def outside(k: float) -> str:
        part = Fraction(float(k) ** 2).limit_denominator(10 ** 9)
        return (f"{part.denominator} * (n_days - 1) * (n_days * current - s1) * (n_days * current - s1) > "
                f"{part.numerator} * n_days * (n_days * s2 - s1 * s1)")
    return f"""CASE WHEN current IS NULL THEN 'no_data' WHEN n_days < 2 THEN 'ok'
            WHEN n_days * current > s1 AND {outside(major)} THEN 'surge'
            WHEN n_days * current < s1 AND {outside(major)} THEN 'drop'
            WHEN {outside(minor)} THEN 'minor' ELSE 'ok' END"""


def _score_sql(include_current: bool, now: dt.datetime = D.NOW, minor: float = D.MINOR,
               major: float = D.MAJOR) -> str:
    cur = last_completed_slot(now)
    base = "TRUE" if include_current else f"slot_start <> TIMESTAMP '{cur}'"
    unions = " UNION ALL ".join(
        f"SELECT slot_start, '{m}' AS metric, {m} AS v FROM h" for m in slots.METRICS)
    return f"""
WITH h AS ({_same_slot_sql(now, D.MONITOR_DAYS)}),
l AS ({unions}),
names AS (SELECT DISTINCT metric FROM l),
a AS (
  SELECT n.metric,
         max(CASE WHEN l.slot_start = TIMESTAMP '{cur}' THEN v END)::BIGINT AS current,
         count(CASE WHEN {base} THEN v END)::BIGINT AS n_days,
         avg(CASE WHEN {base} THEN v END) AS mean,
         stddev_samp(CASE WHEN {base} THEN v END) AS std,
         sum(CASE WHEN {base} THEN v END)::HUGEINT AS s1, sum(CASE WHEN {base} THEN v::HUGEINT * v END)::HUGEINT AS s2
  FROM names n LEFT JOIN l ON l.metric = n.metric GROUP BY n.metric
)
SELECT metric, current, n_days, mean, std, current / NULLIF(mean, 0) - 1 AS diff,
       {_severity_sql(minor, major)} AS severity
FROM a
"""


SLOT_ANOMALIES_PRIOR_BASELINE_SQL = _score_sql(False)


def _post_alerts(scores: DataFrame, slot: dt.datetime, link: str | None, root: str) -> None:
    """Replace the slot's alerts in the outbox by those of ``scores``, which may be none."""
    at = F.lit(slot).cast("timestamp_ntz")
    alerts = slots.alert_texts(scores, link).select(
        F.lit("slot_alert").alias("kind"),
        F.concat_ws("/", F.date_format(at, "yyyy-MM-dd'T'HH:mm"), "metric").alias("key"),
        at.alias("slot_start"), "metric", F.to_date(at).alias("day"), "text")
    sinks.post_messages(alerts, root, slot.strftime("%Y-%m-%dT%H:%M"), kinds=["slot_alert"])


def alert_messages(spark: SparkSession, data_dir: str, now=D.NOW, minor: float = D.MINOR,
                   major: float = D.MAJOR, link: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Alert texts for the alarmed metrics of the last completed slot (current value in the baseline).

    The texts are also posted to the outbox, once per slot and metric.
    """
    scores, current = _scores(spark, data_dir, now, minor, major, True)
    scores = materialize(scores)
    _post_alerts(scores, current, link, sinks.output_dir(spark, out_dir))
    return slots.alert_texts(scores, link).select("metric", "severity", "diff", "diff_pct", "text")


def _chart_rows(hist: DataFrame, scores: DataFrame, current: dt.datetime) -> DataFrame:
    # ``charted`` holds at most one row per metric (six), so broadcasting it is bounded.
    charted = scores.where(F.col("severity").isin("surge", "drop")).select("metric", "severity")
    return (hist.unpivot(["slot_start", "hm", "date", "days_ago"], slots.METRICS, "metric", "value")
            .join(F.broadcast(charted), "metric")
            .select(F.lit(current).cast("timestamp_ntz").alias("alert_slot"), "metric", "severity",
                    "slot_start", "hm", "date", "days_ago", F.col("value").cast("long").alias("value")))


def slot_alert_chart(spark: SparkSession, data_dir: str, now=D.NOW, minor: float = D.MINOR,
                     major: float = D.MAJOR) -> DataFrame:
    """The data behind each alert's chart: for every metric whose last completed slot is a
    surge or a drop, its value in that clock slot on each of the monitored days."""
    hist, current = _history(spark, data_dir, now, D.MONITOR_DAYS)
    hist = materialize(hist)
    scores = slots.score_current_slot(hist, current, minor, major, True)
    return _chart_rows(hist, scores, current)


def slot_alert_job(spark: SparkSession, data_dir: str, now=D.NOW, minor: float = D.MINOR,
                   major: float = D.MAJOR, link: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """The scheduled anomaly check.

    Returns one scored row per metric for the last completed slot. Side
    outputs: one alert text per alarmed metric in the outbox (keyed by slot and
    metric; a rerun replaces the slot's alerts), and the same-slot history of
    every charted metric (surge or drop) as chart data.
    """
    hist, current = _history(spark, data_dir, now, D.MONITOR_DAYS)
    hist = materialize(hist)
    scores = slots.score_current_slot(hist, current, minor, major, True)
    scores = materialize(scores.withColumn("slot_start", F.lit(current).cast("timestamp_ntz"))
                         .withColumn("is_alarm", F.col("severity").isin(*slots.SEVERITIES_ALARM))
                         .withColumn("is_chart", F.col("severity").isin("surge", "drop")))
    root = sinks.output_dir(spark, out_dir)
    _post_alerts(scores, current, link, root)
    sinks.replace_partitions(_chart_rows(hist, scores, current), f"{root}/alert_charts", ["alert_slot"])
    return scores.select("metric", "slot_start", "current", "n_days", "mean", "std", "diff",
                         "severity", "is_alarm", "is_chart")


SLOT_ALERT_JOB_SQL = f"""
WITH s AS ({_score_sql(True)})
SELECT metric, TIMESTAMP '{last_completed_slot(D.NOW)}' AS slot_start, current, n_days, mean, std, diff,
       severity, severity IN ('surge', 'drop', 'minor') AS is_alarm, severity IN ('surge', 'drop') AS is_chart
FROM s
"""


SLOT_ALERT_CHART_SQL = f"""
WITH h AS ({_same_slot_sql(D.NOW, D.MONITOR_DAYS)}),
s AS ({_score_sql(True)}),
l AS ({" UNION ALL ".join(f"SELECT slot_start, hm, date, days_ago, '{m}' AS metric, {m} AS value FROM h" for m in slots.METRICS)})
SELECT TIMESTAMP '{last_completed_slot(D.NOW)}' AS alert_slot, l.metric, s.severity, l.slot_start, l.hm,
       l.date, l.days_ago, l.value::BIGINT AS value
FROM l JOIN s ON s.metric = l.metric AND s.severity IN ('surge', 'drop')
"""


def slot_anomaly_history(spark: SparkSession, data_dir: str, lookback_days: int = D.LOOKBACK_DAYS,
                         minor: float = D.MINOR, major: float = D.MAJOR) -> DataFrame:
    """Every slot scored on all six metrics against the same clock slot on the previous 19 days."""
    m = slots.slot_metrics(read_feed(spark, data_dir), read_messages(spark, data_dir))
    return slots.score_every_slot(m, lookback_days, minor, major).select(
        "slot_start", "metric", "current", "n_days", "mean", "std", "diff", "severity")


SLOT_ANOMALY_HISTORY_SQL = f"""
WITH s AS ({SLOT_METRICS_SQL}),
l AS ({" UNION ALL ".join(f"SELECT slot_start, '{m}' AS metric, {m} AS v FROM s" for m in slots.METRICS)}),
w AS (
  SELECT a.slot_start, a.metric, a.v::BIGINT AS current, count(b.v)::BIGINT AS n_days,
         avg(b.v) AS mean, stddev_samp(b.v) AS std, sum(b.v)::HUGEINT AS s1, sum(b.v::HUGEINT * b.v)::HUGEINT AS s2
  FROM l a JOIN l b ON a.metric = b.metric
   AND strftime(a.slot_start, '%H:%M') = strftime(b.slot_start, '%H:%M')
   AND CAST(b.slot_start AS DATE) BETWEEN CAST(a.slot_start AS DATE) - 19 AND CAST(a.slot_start AS DATE)
  GROUP BY a.slot_start, a.metric, a.v
)
SELECT slot_start, metric, current, n_days, mean, std, current / NULLIF(mean, 0) - 1 AS diff,
       {_severity_sql()} AS severity
FROM w
"""


def empty_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarter-hour slot within the logs' days in which a log has no rows (outage finder)."""
    return slots.empty_slots(read_feed(spark, data_dir), read_messages(spark, data_dir))


EMPTY_SLOTS_SQL = """
WITH b AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT CAST(time AS DATE) AS d FROM feed_actions UNION ALL SELECT CAST(time AS DATE) FROM message_actions)
), g AS (
  SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi + 1 AS TIMESTAMP) - INTERVAL 15 MINUTE,
                                INTERVAL 15 MINUTE)) AS slot_start FROM b
), o AS (
  SELECT DISTINCT 'feed_actions' AS table_name, time_bucket(INTERVAL 15 MINUTE, time) AS slot_start FROM feed_actions
  UNION ALL
  SELECT DISTINCT 'message_actions', time_bucket(INTERVAL 15 MINUTE, time) FROM message_actions
)
SELECT g.slot_start, t.table_name, strftime(g.slot_start, '%H:%M') AS hm
FROM g CROSS JOIN (VALUES ('feed_actions'), ('message_actions')) t(table_name)
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.table_name = t.table_name AND o.slot_start = g.slot_start)
"""


BREAKDOWN_VARIABLES = ("country", "os", "source")


def alert_breakdown_job(spark: SparkSession, data_dir: str, now=D.NOW, n_days: int = D.MONITOR_DAYS) -> DataFrame:
    """Where a feed alert comes from: the last completed slot's change split by country, os and source.

    Each value's users, views and likes are compared with their mean over the same clock slot on
    the earlier days, and the difference is given as a share of the metric's whole change.
    """
    now = as_datetime(now)
    current = last_completed_slot(now)
    feed = where_ranges(read_feed(spark, data_dir), slots.same_slot_ranges(current, now, n_days))
    return breakdown.slot_change_shares(feed, current, BREAKDOWN_VARIABLES)


ALERT_BREAKDOWN_SQL = """
WITH f AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, time) AS slot FROM feed_actions
  WHERE CAST(time AS TIME) >= TIME '14:30' AND CAST(time AS TIME) < TIME '14:45'
    AND CAST(time AS DATE) BETWEEN DATE '2024-04-06' AND DATE '2024-04-25'
), long AS (
  SELECT slot, user_id, action, 'country' AS variable, country AS value FROM f
  UNION ALL SELECT slot, user_id, action, 'os', os FROM f
  UNION ALL SELECT slot, user_id, action, 'source', source FROM f
  UNION ALL SELECT slot, user_id, action, 'all', NULL FROM f
), per_slot AS (
  SELECT slot, variable, value, 'n_users' AS metric, count(DISTINCT user_id) AS n FROM long GROUP BY ALL
  UNION ALL SELECT slot, variable, value, 'n_views', count_if(action = 'view') FROM long GROUP BY ALL
  UNION ALL SELECT slot, variable, value, 'n_likes', count_if(action = 'like') FROM long GROUP BY ALL
), base AS (SELECT count(DISTINCT slot) AS slots FROM f WHERE slot < TIMESTAMP '2024-04-25 14:30:00'),
sums AS (
  SELECT metric, variable, value, coalesce(sum(n) FILTER (slot = TIMESTAMP '2024-04-25 14:30:00'), 0)::BIGINT AS current,
         coalesce(sum(n) FILTER (slot < TIMESTAMP '2024-04-25 14:30:00'), 0) AS before
  FROM per_slot GROUP BY ALL
), changes AS (SELECT *, before / NULLIF(slots, 0) AS mean, current - before / NULLIF(slots, 0) AS change FROM sums, base)
SELECT c.metric, c.variable, c.value, c.current, c.mean, c.change,
       CASE WHEN abs(a.change) > 1e-9 THEN c.change / a.change END AS share
FROM changes c JOIN changes a ON a.metric = c.metric AND a.variable = 'all' WHERE c.variable <> 'all'
"""
