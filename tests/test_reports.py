"""Daily reports: DuckDB oracles on the shared tables and hand-made edge cases."""

import datetime as dt
import os

import pytest

from feedpulse.plans import reports
from tests.conftest import assert_same_rows, data_dir, duck
from tests.tables import feed_row, message_row, write_tables

ORACLES = {
    "daily_feed_kpis": (reports.daily_feed_kpis, reports.DAILY_FEED_KPIS_SQL),
    "feed_week_over_week": (reports.feed_week_over_week, reports.FEED_WEEK_OVER_WEEK_SQL),
    "top_posts": (reports.top_posts, reports.TOP_POSTS_SQL),
    "top_posts_text": (reports.top_posts_text, reports.TOP_POSTS_TEXT_SQL),
    "usage_overlap": (reports.usage_overlap, reports.USAGE_OVERLAP_SQL),
    "daily_messenger_kpis": (reports.daily_messenger_kpis, reports.DAILY_MESSENGER_KPIS_SQL),
    "daily_kpis_history": (reports.daily_kpis_history, reports.DAILY_KPIS_HISTORY_SQL),
    "daily_top_posts_history": (reports.daily_top_posts_history, reports.DAILY_TOP_POSTS_HISTORY_SQL),
    "messenger_report_job": (reports.messenger_report_job, reports.MESSENGER_REPORT_JOB_SQL),
    "daily_report_job": (reports.daily_report_job, reports.DAILY_REPORT_JOB_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, dataset, name):
    fn, sql = ORACLES[name]
    assert_same_rows(fn(spark, data_dir(dataset)), duck(dataset), sql)


@pytest.fixture()
def window_tables(spark, scratch):
    # Made-up events around as_of = 2024-05-06: only 04-22 and 05-05 are in the 14-day window.
    feed = [feed_row(1, 10, "view", "2024-04-21 12:00:00"),
            feed_row(2, 10, "view", "2024-04-22 00:00:00"),
            feed_row(3, 11, "like", "2024-05-05 23:59:59"),
            feed_row(3, 11, "view", "2024-05-05 10:00:00"),
            feed_row(4, 12, "view", "2024-05-06 00:00:00")]
    messages = [message_row(5, 6, "2024-05-05 09:00:00"), message_row(7, None, "2024-05-05 09:30:00")]
    return write_tables(spark, scratch, feed, messages)


def test_report_window_bounds(spark, window_tables):
    rows = {r.day: r for r in reports.daily_feed_kpis(spark, window_tables).collect()}
    assert sorted(rows) == [dt.date(2024, 4, 22), dt.date(2024, 5, 5)]
    assert (rows[dt.date(2024, 5, 5)].n_views, rows[dt.date(2024, 5, 5)].n_likes) == (1, 1)


def test_week_over_week_missing_day_is_null(spark, scratch):
    # Made-up feed: 05-05 looks back to 04-28, which has rows; 05-04 looks back to 04-27,
    # which has none, so its previous-week values are NULL without shifting 05-05.
    feed = [feed_row(1, 1, "view", "2024-04-28 10:00:00"), feed_row(2, 1, "view", "2024-05-05 10:00:00"),
            feed_row(3, 1, "like", "2024-05-04 10:00:00")]
    d = write_tables(spark, scratch, feed)
    rows = {r.day: r for r in reports.feed_week_over_week(spark, d).collect()}
    assert rows[dt.date(2024, 5, 5)].n_users_prev_week == 1
    assert rows[dt.date(2024, 5, 4)].n_users_prev_week is None
    assert rows[dt.date(2024, 5, 4)].ctr is None and rows[dt.date(2024, 5, 4)].n_likes == 1


def test_top_posts_ties_and_text(spark, scratch, out_dir):
    # Made-up posts: 30 and 20 tie on views, so the lower id ranks first; 40 has only likes.
    feed = [feed_row(1, 30, "view", "2024-05-05 10:00:00"), feed_row(2, 20, "view", "2024-05-05 11:00:00"),
            feed_row(3, 40, "like", "2024-05-05 12:00:00"), feed_row(4, 50, "view", "2024-05-05 12:00:00"),
            feed_row(5, 50, "view", "2024-05-05 12:30:00")]
    d = write_tables(spark, scratch, feed)
    top = reports.top_posts(spark, d, out_dir=out_dir).collect()
    assert [(r["rank"], r.post_id) for r in top] == [(1, 50), (2, 20), (3, 30), (4, 40)]
    with open(f"{out_dir}/reports/top20posts_2024-05-05.csv") as file:
        assert [line.strip() for line in file][:2] == ["rank,post_id,n_views,n_likes", "1,50,2,0"]
    reports.daily_top_posts_history(spark, d, out_dir=out_dir)
    written = os.listdir(f"{out_dir}/reports/top_posts_history")
    assert [name for name in written if not name.startswith(".")] == ["top20posts_2024-05-05.csv"]
    text = reports.top_posts_text(spark, d).first()
    assert text.posts == "50 (2 views), 20 (1 views), 30 (1 views)" and text.n_posts == 3


def test_top_posts_text_on_a_silent_day(spark, scratch):
    d = write_tables(spark, scratch, [feed_row(1, 1, "view", "2024-05-01 10:00:00")])
    row = reports.top_posts_text(spark, d).first()
    assert (row.day, row.n_posts, row.posts) == (dt.date(2024, 5, 5), 0, "")


def test_combined_report_counts_zero_on_a_silent_day(spark, scratch, out_dir):
    d = write_tables(spark, scratch, [feed_row(1, 1, "view", "2024-05-01 10:00:00")],
                     [message_row(1, 2, "2024-05-01 10:00:00")])
    row = reports.combined_report_text(spark, d, out_dir=out_dir).first()
    assert (row.total_dau, row.n_messages, row.n_users, row.ctr) == (0, 0, 0, None)
    assert "2024-05-05" in row.text


def test_overlap_ignores_receivers(spark, window_tables):
    rows = {r.day: r for r in reports.usage_overlap(spark, window_tables).collect()}
    r = rows[dt.date(2024, 5, 5)]
    # User 6 only receives: not a messenger user.
    assert (r.feed_only, r.messenger_only, r.both, r.total_dau) == (1, 2, 0, 3)


def test_feed_report_text(spark, window_tables, out_dir):
    row = reports.feed_report_text(spark, window_tables, out_dir=out_dir).first()
    assert row.ctr_pct == "100.0%" and "2024-05-05" in row.text and "DAU = 1" in row.text


def test_outbox_rerun_keeps_one_message_per_kind(spark, window_tables, out_dir):
    first = reports.report_outbox(spark, window_tables, out_dir=out_dir).collect()
    again = reports.report_outbox(spark, window_tables, out_dir=out_dir).collect()
    assert sorted(r.kind for r in first) == ["combined_report", "feed_report", "top_posts"]
    assert sorted((r.kind, r.day, r.text) for r in again) == sorted((r.kind, r.day, r.text) for r in first)
    posts = next(r.text for r in again if r.kind == "top_posts")
    assert "11 (1 views)" in posts


def test_history_rows_equal_the_daily_report(spark):
    d = data_dir("sf0.001")
    hist = {r.day: r for r in reports.daily_kpis_history(spark, d).collect()}
    week = reports.daily_report_job(spark, d).collect()
    for r in week:
        assert r.asDict() == hist[r.day].asDict()
