"""15-minute monitor: oracles, severity rules, the midnight slot and empty slots."""

import datetime as dt
import re

import pytest

from feedpulse.operators import slots
from feedpulse.plans import monitoring
from tests.conftest import approx, assert_same_rows, data_dir, duck
from tests.tables import feed_row, message_row, write_tables

ORACLES = {
    "slot_metrics": (monitoring.slot_metrics, monitoring.SLOT_METRICS_SQL),
    "same_slot_history": (monitoring.same_slot_history, monitoring.SAME_SLOT_HISTORY_SQL),
    "slot_anomalies_prior_baseline": (monitoring.slot_anomalies_prior_baseline,
                                      monitoring.SLOT_ANOMALIES_PRIOR_BASELINE_SQL),
    "slot_anomaly_history": (monitoring.slot_anomaly_history, monitoring.SLOT_ANOMALY_HISTORY_SQL),
    "empty_slots": (monitoring.empty_slots, monitoring.EMPTY_SLOTS_SQL),
    "slot_alert_job": (monitoring.slot_alert_job, monitoring.SLOT_ALERT_JOB_SQL),
    "slot_alert_chart": (monitoring.slot_alert_chart, monitoring.SLOT_ALERT_CHART_SQL),
    "alert_breakdown_job": (monitoring.alert_breakdown_job, monitoring.ALERT_BREAKDOWN_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, dataset, name):
    fn, sql = ORACLES[name]
    assert_same_rows(fn(spark, data_dir(dataset)), duck(dataset), sql)


def _history(spark, values, current_value):
    """Slot history for one clock slot: earlier days' values, then the current slot."""
    base = dt.datetime(2024, 4, 25, 14, 30)
    rows = [(base - dt.timedelta(days=len(values) - i),) + (v,) * 6 for i, v in enumerate(values)]
    rows.append((base,) + (current_value,) * 6)
    cols = "slot_start timestamp_ntz, " + ", ".join(f"{m} long" for m in slots.METRICS)
    return spark.createDataFrame(rows, cols), base


@pytest.mark.parametrize("current,mean,std,diff,severity", [
    (130, 106, 15.165751, 0.226415, "surge"),
    (70, 94, 15.165751, -0.255319, "drop"),
    (102, 100.4, 7.127412, 0.015936, "minor"),
    (100, 100, 7.071068, 0.0, "ok"),
])
def test_severity_rules_with_current_in_baseline(spark, current, mean, std, diff, severity):
    hist, cur = _history(spark, [90, 100, 110, 100], current)
    row = slots.score_current_slot(hist, cur, 0.2, 1.0, True).where("metric = 'n_views'").first()
    assert approx(row.mean, mean) and approx(row.std, std) and approx(row.diff, diff)
    assert row.severity == severity and row.n_days == 5


def test_prior_baseline_excludes_current(spark):
    hist, cur = _history(spark, [90, 100, 110, 100], 130)
    row = slots.score_current_slot(hist, cur, 0.2, 1.0, False).where("metric = 'n_users'").first()
    assert row.n_days == 4 and approx(row.mean, 100.0) and row.severity == "surge"


def test_one_day_or_constant_series_is_ok(spark):
    hist, cur = _history(spark, [], 50)
    assert {r.severity for r in slots.score_current_slot(hist, cur, 0.2, 1.0, True).collect()} == {"ok"}
    hist, cur = _history(spark, [7, 7, 7], 7)
    assert {r.severity for r in slots.score_current_slot(hist, cur, 0.2, 1.0, True).collect()} == {"ok"}


def test_value_exactly_on_mean_minus_std_is_minor(spark):
    # 13 values with mean exactly 2 and sample variance exactly 1 (sum 26, sum of squares 64);
    # the current value 1 equals mean - std, which is not strictly below it.
    series = [1] * 5 + [2] + [3] * 6
    hist, cur = _history(spark, series, 1)
    row = slots.score_current_slot(hist, cur, 0.2, 1.0, True).where("metric = 'n_views'").first()
    assert row.n_days == 13 and row.mean == 2.0 and approx(row.std, 1.0, 1e-12)
    assert row.severity == "minor"


def test_empty_current_slot_is_no_data(spark):
    hist, cur = _history(spark, [5, 6, 7], None)
    rows = slots.score_current_slot(hist, cur, 0.2, 1.0, True).collect()
    assert {r.severity for r in rows} == {"no_data"} and len(rows) == 6


def test_midnight_uses_yesterdays_last_slot(spark, scratch):
    # Made-up rows at 23:45 on three days, one at 00:00 today which is after the slot.
    feed = [feed_row(1, 1, "view", f"2024-04-{d} 23:50:00") for d in (22, 23, 24)]
    feed.append(feed_row(1, 1, "view", "2024-04-25 00:01:00"))
    d = write_tables(spark, scratch, feed, [message_row(1, 2, "2024-04-24 23:46:00")])
    hist = monitoring.same_slot_history(spark, d, now="2024-04-25 00:05:00").collect()
    assert sorted((r.slot_start, r.days_ago) for r in hist) == [
        (dt.datetime(2024, 4, 22, 23, 45), 3), (dt.datetime(2024, 4, 23, 23, 45), 2),
        (dt.datetime(2024, 4, 24, 23, 45), 1)]
    latest = [r for r in hist if r.days_ago == 1][0]
    assert latest.n_messages == 1 and latest.n_mess_receivers == 1


def test_slot_metrics_nulls_and_law(spark):
    d = data_dir("sf0.001")
    m = monitoring.slot_metrics(spark, d)
    feed = spark.read.parquet(f"{d}/feed_actions.parquet")
    assert m.groupBy().sum("n_views").first()[0] == feed.where("action = 'view'").count()
    only_msgs = m.where("n_users IS NULL").first()
    assert only_msgs is None or only_msgs.n_messages is not None


def test_empty_slots_law(spark):
    d = data_dir("sf0.001")
    empty = monitoring.empty_slots(spark, d)
    m = monitoring.slot_metrics(spark, d)
    days = m.select("date").distinct()
    lo, hi = days.agg({"date": "min"}).first()[0], days.agg({"date": "max"}).first()[0]
    grid = ((hi - lo).days + 1) * 96
    feed_slots = m.where("n_users IS NOT NULL").count()
    assert empty.where("table_name = 'feed_actions'").count() + feed_slots == grid


def test_alert_job_posts_once_per_metric(spark, out_dir):
    d = data_dir("sf0.01")
    scores = monitoring.slot_alert_job(spark, d, out_dir=out_dir).collect()
    alarmed = {r.metric for r in scores if r.is_alarm}
    monitoring.slot_alert_job(spark, d, out_dir=out_dir)
    box = spark.read.parquet(f"{out_dir}/outbox").where("kind = 'slot_alert'").collect()
    assert sorted(r.metric for r in box) == sorted(alarmed)
    texts = monitoring.alert_messages(spark, d, link="https://dashboards.example/slot").collect()
    assert {r.metric for r in texts} == alarmed
    assert all(r.text.endswith("https://dashboards.example/slot") for r in texts)
    assert all(r.diff_pct.endswith("%") for r in texts)
    charts = spark.read.parquet(f"{out_dir}/alert_charts").select("metric").distinct().collect()
    assert {r.metric for r in charts} == {r.metric for r in scores if r.is_chart}


def test_alert_chart_holds_the_series_of_each_surging_metric(spark, scratch):
    # Made-up views: one a day in the 14:30 slot for five days, then ten users at once today.
    feed = [feed_row(1, 1, "view", f"2024-04-{d} 14:31:00") for d in (20, 21, 22, 23, 24)]
    feed += [feed_row(u, 1, "view", "2024-04-25 14:40:00") for u in range(10, 20)]
    feed.append(feed_row(1, 1, "view", "2024-04-25 14:20:00"))
    d = write_tables(spark, scratch, feed, [message_row(1, 2, "2024-04-25 14:31:00")])
    rows = monitoring.slot_alert_chart(spark, d, now="2024-04-25 14:50:00").collect()
    assert {(r.metric, r.severity) for r in rows} == {("n_users", "surge"), ("n_views", "surge")}
    views = sorted((r.days_ago, r.value) for r in rows if r.metric == "n_views")
    assert views == [(0, 10), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1)]
    assert {r.alert_slot for r in rows} == {dt.datetime(2024, 4, 25, 14, 30)}


def test_day_pruned_history_at_midnight_matches_the_unpartitioned_table(spark, scratch, out_dir):
    from feedpulse.plans import ingest
    from feedpulse.sources.logs import resolve_table, where_ranges
    # Made-up rows around midnight: the 23:45 slot on three days and rows just after midnight.
    feed = [feed_row(u, 1, "view", f"2024-04-{d} 23:5{u}:00") for d in (22, 23, 24) for u in (1, 2)]
    feed += [feed_row(3, 1, "like", "2024-04-25 00:01:00"), feed_row(3, 1, "view", "2024-04-24 00:10:00")]
    msgs = [message_row(1, 2, "2024-04-24 23:46:00"), message_row(2, None, "2024-04-25 00:02:00")]
    raw = write_tables(spark, scratch, feed, msgs)
    ingest.ingest_events_job(spark, raw, out_dir=out_dir)
    clean = f"{out_dir}/ingest"
    spark.read.parquet(f"{raw}/experiments.parquet").write.parquet(f"{clean}/experiments.parquet")
    for now in ("2024-04-25 00:05:00", "2024-04-25 00:20:00"):
        want = sorted(tuple(r) for r in monitoring.same_slot_history(spark, raw, now=now).collect())
        got = sorted(tuple(r) for r in monitoring.same_slot_history(spark, clean, now=now).collect())
        assert got == want and want
    # A range ending exactly at midnight touches one day; one crossing it touches two.
    part = spark.read.parquet(resolve_table(spark, clean, "feed_actions")[0])
    one = where_ranges(part, [(dt.datetime(2024, 4, 24, 23, 45), dt.datetime(2024, 4, 25))])
    two = where_ranges(part, [(dt.datetime(2024, 4, 24, 23, 50), dt.datetime(2024, 4, 25, 0, 5))])
    assert one.count() == 2 and two.count() == 3
    plan = one._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"day#\d+ = 2024-04-24", plan) and not re.search(r"day#\d+[^)]*2024-04-25", plan)


def test_breakdown_shares_a_change_among_values(spark, scratch):
    # Made-up slots at 14:30: two earlier days with rows, and a surge on iOS today. User 1 uses both systems.
    feed = [feed_row(1, 5, "view", "2024-04-23 14:30:00"), feed_row(2, 5, "view", "2024-04-24 14:44:59"),
            *[feed_row(u, 5, "view", "2024-04-25 14:31:00", os="iOS") for u in (1, 2, 3, 4)],
            feed_row(1, 5, "view", "2024-04-25 14:32:00"), feed_row(9, 5, "view", "2024-04-25 14:45:00", os="other")]
    now = dt.datetime(2024, 4, 25, 14, 50)
    rows = monitoring.alert_breakdown_job(spark, write_tables(spark, scratch, feed), now).collect()
    by = {(r.metric, r.variable, r.value): tuple(r)[3:] for r in rows}
    assert by["n_views", "os", "iOS"] == (4, 0.0, 4.0, 1.0) and by["n_views", "os", "Android"] == (1, 1.0, 0.0, 0.0)
    assert by["n_users", "os", "iOS"] == (4, 0.0, 4.0, 4 / 3) and by["n_likes", "os", "iOS"] == (0, 0.0, 0.0, None)
    assert len(by) == 3 * 4
    alone = monitoring.alert_breakdown_job(spark, write_tables(spark, scratch, feed[2:]), now, n_days=1).collect()
    assert {tuple(r)[4:] for r in alone} == {(None, None, None)}
    assert monitoring.alert_breakdown_job(spark, write_tables(spark, scratch), now).count() == 0
