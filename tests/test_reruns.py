"""Rerunning a job on corrected input replaces everything the first run wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators import slots
from feedpulse.plans import etl, ingest, monitoring, reports
from feedpulse.sources import sinks
from tests.tables import feed_row, message_row, write_tables

# Made-up log rows; the second version of each log corrects the first.
ACTIVE = [feed_row(1, 10, "view", "2024-05-05 10:00:00")]
SENT = [message_row(1, 2, "2024-05-05 11:00:00")]


def test_ingest_forgets_corrected_rows(spark, scratch, out_dir):
    bad = write_tables(spark, scratch, [*ACTIVE, feed_row(2, 10, "share", "2024-05-04 10:00:00")], SENT)
    ingest.ingest_events_job(spark, bad, out_dir).collect()
    good = write_tables(spark, scratch, [*ACTIVE, feed_row(2, 10, "view", "2024-05-05 10:00:00")], SENT)
    rows = ingest.ingest_events_job(spark, good, out_dir).where("table_name = 'feed_actions'").collect()
    assert [(r.status, r.n_rows) for r in rows] == [("valid", 2)]


def test_slice_table_forgets_empty_days_and_keeps_others(spark, scratch, out_dir):
    full = write_tables(spark, scratch, ACTIVE, SENT)
    empty = write_tables(spark, scratch, ACTIVE, [message_row(9, 8, "2024-05-01 11:00:00")])
    assert etl.daily_slice_etl_job(spark, full, out_dir=out_dir).count() > 0
    etl.daily_slice_etl_job(spark, full, out_dir=f"{out_dir}/other")
    table = sinks.ensure_slice_table(spark, out_dir)
    assert spark.table(table).where("date = DATE '2024-05-06'").count() > 0
    assert etl.daily_slice_etl_job(spark, empty, out_dir=out_dir).count() == 0
    assert etl.slice_etl_backfill_job(spark, full, out_dir=out_dir).count() > 0
    assert etl.slice_etl_backfill_job(spark, empty, out_dir=out_dir).count() == 0


def test_alerts_are_posted_and_withdrawn(spark, scratch, out_dir):
    now = dt.datetime(2024, 4, 25, 14, 50)
    usual = [feed_row(1, 10, "view", f"2024-04-{day} 14:31:00") for day in range(10, 26)]
    surge = write_tables(spark, scratch, usual + [feed_row(u, 10, "view", "2024-04-25 14:32:00") for u in range(2, 40)], SENT)
    texts = monitoring.alert_messages(spark, surge, now=now, out_dir=out_dir)
    posted = sinks.read_outbox(spark, out_dir)
    assert sorted(r.text for r in posted.collect()) == sorted(r.text for r in texts.collect()) != []
    monitoring.slot_alert_job(spark, write_tables(spark, scratch, usual, SENT), now=now, out_dir=out_dir)
    assert sinks.read_outbox(spark, out_dir).count() == 0


def test_silent_day_still_reports_posts_and_totals(spark, scratch, out_dir):
    silent = write_tables(spark, scratch, [feed_row(1, 10, "view", "2024-05-01 10:00:00")], SENT)
    reports.daily_report_job(spark, silent, out_dir=out_dir)
    assert {r.kind for r in sinks.read_outbox(spark, out_dir).collect()} == {"top_posts", "combined_report"}


def test_scores_hold_ten_billion_rows_a_slot(spark):
    days = [dt.datetime(2024, 4, 1 + k, 12) for k in range(20)]
    metrics = spark.createDataFrame([(d, *[10 ** 10 + k] * len(slots.METRICS)) for k, d in enumerate(days)],
                                    "slot_start timestamp_ntz, " + ", ".join(f"{m} long" for m in slots.METRICS))
    for scored in (slots.score_current_slot(metrics, days[-1]),
                   slots.score_every_slot(metrics).where(F.col("slot_start") == F.lit(days[-1]).cast("timestamp_ntz"))):
        assert {(r.n_days, r.severity) for r in scored.collect()} == {(20, "surge")}


def test_files_and_messages_of_silent_days_are_emptied(spark, scratch, out_dir):
    first = write_tables(spark, scratch, [*ACTIVE, feed_row(1, 10, "view", "2024-05-04 10:00:00")])
    second = write_tables(spark, scratch, [feed_row(1, 10, "view", "2024-05-04 10:00:00")])
    for data, texts, lines in ((first, 1, 2), (second, 0, 1)):
        reports.feed_report_text(spark, data, out_dir=out_dir)
        assert sinks.read_outbox(spark, out_dir).count() == texts
        reports.daily_top_posts_history(spark, data, out_dir=out_dir)
        with open(f"{out_dir}/reports/top_posts_history/top20posts_2024-05-05.csv") as f:
            assert len(f.readlines()) == lines
