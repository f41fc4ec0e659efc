"""What is known of each user over time: the profile history and the return of new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import periods, retention
from feedpulse.sources import sinks, versions
from feedpulse.sources.logs import read_feed, read_messages

PROFILE_ATTRIBUTES = ("gender", "age", "country", "os", "source", "exp_group")
PROFILE_HISTORY = "user_profile_history"


def user_profile_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The user dimension with history: each value of an attribute and the time it held.

    The feed log repeats a user's attributes on every row; the job turns them into one row
    per unbroken run of a value, so that any past event can be joined to the profile of its
    time. A run ends where another value starts; a value that comes back starts a new run.
    The table ``<out>/user_profile_history`` is replaced as a whole, and readers keep the old
    version until the new one is complete.
    """
    runs = periods.attribute_runs(read_feed(spark, data_dir), PROFILE_ATTRIBUTES)
    return versions.replace_table(runs, f"{sinks.output_dir(spark, out_dir)}/{PROFILE_HISTORY}")


USER_PROFILE_HISTORY_SQL = """
WITH long AS (
  UNPIVOT (SELECT user_id, time, gender::VARCHAR AS gender, age::VARCHAR AS age, country, os, source,
                  exp_group::VARCHAR AS exp_group FROM feed_actions)
  ON gender, age, country, os, source, exp_group INTO NAME attribute VALUE value
), moments AS (
  SELECT user_id, attribute, time, min(value) AS value FROM long WHERE value IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT * FROM moments
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY user_id, attribute ORDER BY time)
)
SELECT user_id, attribute, value, time AS valid_from,
       lead(time) OVER (PARTITION BY user_id, attribute ORDER BY time) AS valid_to
FROM starts
"""


def retention_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each cohort come back on every later day.

    A cohort is a first active day and the acquisition source of its users; users who were
    never seen in the feed have no source and form their own. Days on which nobody came back
    count as zeros.
    """
    return retention.retention_cohorts(retention.user_days(read_feed(spark, data_dir), read_messages(spark, data_dir)))


RETENTION_COHORT_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM feed_actions
  UNION SELECT DISTINCT user_id, CAST(time AS DATE) FROM message_actions
), sources AS (
  SELECT user_id, source FROM feed_actions
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source) = 1
), users AS (
  SELECT d.user_id, min(d.day) AS cohort_day, any_value(s.source) AS source
  FROM days d LEFT JOIN sources s ON s.user_id = d.user_id GROUP BY 1
), cohorts AS (SELECT cohort_day, source, count(*) AS cohort_size FROM users GROUP BY 1, 2),
grid AS (
  SELECT cohort_day, source, cohort_size, unnest(range(0, (SELECT max(day) FROM days) - cohort_day + 1)) AS day_offset
  FROM cohorts
), active AS (
  SELECT cohort_day, source, day - cohort_day AS day_offset, count(*) AS n_active
  FROM users JOIN days USING (user_id) GROUP BY 1, 2, 3
)
SELECT g.cohort_day, g.source, g.day_offset::INTEGER AS day_offset, g.cohort_size,
       coalesce(a.n_active, 0) AS n_active, coalesce(a.n_active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN active a ON a.cohort_day = g.cohort_day AND a.source IS NOT DISTINCT FROM g.source
 AND a.day_offset = g.day_offset
"""
