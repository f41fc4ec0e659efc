"""Profile history and retention: SQL, small known cases, and replacing a table under its readers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import users
from feedpulse.sources import versions
from tests.conftest import assert_same_rows, data_dir, duck
from tests.tables import feed_row, message_row, ts, write_tables

ORACLES = {
    "user_profile_history": (users.user_profile_history_job, users.USER_PROFILE_HISTORY_SQL),
    "retention_cohorts": (users.retention_cohort_job, users.RETENTION_COHORT_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, dataset, name):
    fn, sql = ORACLES[name]
    assert_same_rows(fn(spark, data_dir(dataset)), duck(dataset), sql)


def runs_of(df, attribute) -> list[tuple]:
    return sorted((r.user_id, r.value, r.valid_from, r.valid_to) for r in df.where(F.col("attribute") == attribute).collect())


def test_returning_values_start_new_runs_and_ties_take_the_first_value(spark, scratch, out_dir):
    # Made-up rows, not in order of time: Android, unknown, iOS, then Android again the next day.
    feed = [feed_row(1, 5, "view", "2024-05-02 08:00:00", os="Android"), feed_row(1, 5, "view", "2024-05-01 12:00:00", os="iOS"),
            feed_row(1, 5, "view", "2024-05-01 09:00:00", os="Android"), feed_row(1, 5, "view", "2024-05-01 10:00:00", os="Android"),
            feed_row(1, 5, "view", "2024-05-01 11:00:00", os=None), feed_row(2, 5, "view", "2024-05-01 09:00:00", age=9, os=None),
            feed_row(2, 5, "view", "2024-05-01 09:00:00", age=10, os=None)]
    history = users.user_profile_history_job(spark, write_tables(spark, scratch, feed + feed[:3]), out_dir)
    assert runs_of(history, "os") == [
        (1, "Android", ts("2024-05-01 09:00:00"), ts("2024-05-01 12:00:00")),
        (1, "Android", ts("2024-05-02 08:00:00"), None),
        (1, "iOS", ts("2024-05-01 12:00:00"), ts("2024-05-02 08:00:00"))]
    assert runs_of(history, "age") == [(1, "30", ts("2024-05-01 09:00:00"), None), (2, "10", ts("2024-05-01 09:00:00"), None)]


def test_a_rerun_replaces_the_history_and_a_failed_one_keeps_it(spark, scratch, out_dir):
    path = f"{out_dir}/{users.PROFILE_HISTORY}"
    feed = [feed_row(1, 5, "view", "2024-05-01 09:00:00", os=o) for o in ("Android", "iOS")]
    for row, os in zip(feed, ("Android", "iOS")):
        users.user_profile_history_job(spark, write_tables(spark, scratch, [row]), out_dir)
        assert [r.value for r in versions.read_current(spark, path).where("attribute = 'os'").collect()] == [os]
    before = versions.read_current(spark, path)
    with pytest.raises(Exception, match="made up to fail"):
        versions.replace_table(spark.range(3).select(F.raise_error(F.lit("made up to fail")).alias("x")), path)
    assert before.count() == versions.read_current(spark, path).count() == 6


def test_retention_counts_senders_and_days_without_return(spark, scratch):
    # Made-up users: 1 comes back after two days, 2 only sends, 3 only receives.
    feed = [feed_row(1, 5, "view", "2024-05-01 09:00:00", source="organic"), feed_row(1, 5, "view", "2024-05-01 09:00:00", source="ads"),
            feed_row(1, 5, "like", "2024-05-03 09:00:00", source="organic")]
    messages = [message_row(2, 3, "2024-05-02 09:00:00"), message_row(2, 3, "2024-05-02 10:00:00")]
    rows = users.retention_cohort_job(spark, write_tables(spark, scratch, feed, messages)).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        (dt.date(2024, 5, 1), "ads", 0, 1, 1, 1.0), (dt.date(2024, 5, 1), "ads", 1, 1, 0, 0.0), (dt.date(2024, 5, 1), "ads", 2, 1, 1, 1.0),
        (dt.date(2024, 5, 2), None, 0, 1, 1, 1.0), (dt.date(2024, 5, 2), None, 1, 1, 0, 0.0)], key=repr)
    assert users.retention_cohort_job(spark, write_tables(spark, scratch)).count() == 0
