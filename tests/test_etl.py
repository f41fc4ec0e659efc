"""Daily ETL: oracles, laws of the slice table, join modes and idempotent loads."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import etl, ingest
from feedpulse.sources import versions
from feedpulse.sources.logs import SchemaMismatch, read_feed
from tests.conftest import assert_same_rows, data_dir, duck, norm_rows
from tests.tables import feed_row, message_row, write_tables

ORACLES = {
    "user_feed_activity": (etl.user_feed_activity, etl.USER_FEED_ACTIVITY_SQL),
    "user_message_activity": (etl.user_message_activity, etl.USER_MESSAGE_ACTIVITY_SQL),
    "user_activity": (etl.user_activity, etl.USER_ACTIVITY_SQL),
    "user_activity_full": (etl.user_activity_full, etl.USER_ACTIVITY_FULL_SQL),
    "dimension_slices": (etl.dimension_slices, etl.DIMENSION_SLICES_SQL),
    "user_attribute_conflicts": (etl.user_attribute_conflicts, etl.USER_ATTRIBUTE_CONFLICTS_SQL),
    "daily_slice_etl_job": (etl.daily_slice_etl_job, etl.DAILY_SLICE_ETL_JOB_SQL),
    "slice_etl_backfill_job": (etl.slice_etl_backfill_job, etl.SLICE_ETL_BACKFILL_JOB_SQL),
    "late_data_repair_job": (etl.late_data_repair_job, etl.LATE_DATA_REPAIR_SQL),
    "ingest_events_job": (ingest.ingest_events_job, ingest.INGEST_EVENTS_JOB_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, dataset, name):
    fn, sql = ORACLES[name]
    assert_same_rows(fn(spark, data_dir(dataset)), duck(dataset), sql)


@pytest.fixture()
def day_tables(spark, scratch):
    # Made-up day: user 1 changes os mid-day, user 2 only receives, user 3 messages itself,
    # user 4 uses only the feed and one message has a deleted receiver.
    feed = [feed_row(1, 1, "view", "2024-05-05 08:00:00", age=24, os="Android"),
            feed_row(1, 1, "like", "2024-05-05 09:00:00", age=24, os="iOS"),
            feed_row(3, 2, "view", "2024-05-05 10:00:00", gender=1, age=None, os=None),
            feed_row(4, 2, "view", "2024-05-05 11:00:00", age=35)]
    messages = [message_row(1, 2, "2024-05-05 08:30:00"), message_row(3, 3, "2024-05-05 09:30:00"),
                message_row(1, None, "2024-05-05 12:00:00"), message_row(5, 1, "2024-05-04 12:00:00")]
    return write_tables(spark, scratch, feed, messages)


def test_message_activity_laws(spark, day_tables):
    rows = {r.user_id: (r.messages_sent, r.messages_received)
            for r in etl.user_message_activity(spark, day_tables).collect()}
    assert rows == {1: (2, 0), 2: (0, 1), 3: (1, 1)}


def test_inner_join_duplicates_message_counts_per_attribute_set(spark, day_tables):
    rows = sorted((r.user_id, r.os, r.messages_sent) for r in etl.user_activity(spark, day_tables).collect())
    assert rows == [(1, "Android", 2), (1, "iOS", 2), (3, None, 1)]


def test_full_join_keeps_single_service_users(spark, day_tables):
    rows = {(r.user_id, r.os): r for r in etl.user_activity_full(spark, day_tables).collect()}
    assert rows[(2, "unknown")].gender == "unknown" and rows[(2, "unknown")].views == 0
    assert rows[(4, "Android")].messages_sent == 0 and rows[(4, "Android")].age == "35+"


def test_slices_have_equal_totals_and_skip_null_os(spark, day_tables):
    rows = etl.dimension_slices(spark, day_tables).collect()
    totals = {}
    for r in rows:
        t = totals.setdefault(r.variable, [0, 0, 0, 0])
        for i, c in enumerate(("views", "likes", "messages_sent", "messages_received")):
            t[i] += r[c]
    assert totals["gender"] == totals["age"]
    assert {r.value for r in rows if r.variable == "os"} == {"Android", "iOS"}
    assert {r.date for r in rows} == {dt.date(2024, 5, 5)}


def test_daily_etl_rerun_leaves_no_duplicates(spark, day_tables, out_dir):
    first = sorted(tuple(r) for r in etl.daily_slice_etl_job(spark, day_tables, out_dir=out_dir).collect())
    again = sorted(tuple(r) for r in etl.daily_slice_etl_job(spark, day_tables, out_dir=out_dir).collect())
    assert first == again and len(first) > 0
    table = spark.read.parquet(f"{out_dir}/slices")
    assert table.count() == len(first)
    assert {r.date for r in table.collect()} == {dt.date(2024, 5, 6)}


def test_backfill_then_daily_run_share_the_table(spark, day_tables, out_dir):
    etl.slice_etl_backfill_job(spark, day_tables, "2024-05-04", "2024-05-05", out_dir=out_dir)
    etl.daily_slice_etl_job(spark, day_tables, out_dir=out_dir)
    dates = spark.read.parquet(f"{out_dir}/slices").groupBy("date").count().collect()
    # 05-04 has no user active in both services, so only run date 05-06 exists, with two
    # values each of gender, age band and os.
    assert [(r.date, r["count"]) for r in dates] == [(dt.date(2024, 5, 6), 6)]


def test_ingest_quarantines_bad_rows(spark, scratch, out_dir):
    # Made-up rows with a bad action (case matters), a missing post and a message without time.
    feed = [feed_row(1, 1, "view", "2024-05-05 08:00:00"), feed_row(1, 1, "View", "2024-05-05 08:00:00"),
            feed_row(2, None, "like", "2024-05-05 09:00:00")]
    messages = [message_row(1, None, "2024-05-05 08:30:00"), (2, 3, None, None)]
    d = write_tables(spark, scratch, feed, messages)
    summary = sorted((tuple(r) for r in ingest.ingest_events_job(spark, d, out_dir=out_dir).collect()), key=repr)
    assert summary == sorted([("feed_actions", dt.date(2024, 5, 5), "rejected", 2),
                              ("feed_actions", dt.date(2024, 5, 5), "valid", 1),
                              ("message_actions", None, "rejected", 1),
                              ("message_actions", dt.date(2024, 5, 5), "valid", 1)], key=repr)
    bad = versions.read_current(spark, f"{out_dir}/ingest/feed_actions.parquet").where("status = 'rejected'")
    assert sorted(r.reason for r in bad.collect()) == ["action is not 'view' or 'like'", "post_id is null"]
    again = sorted((tuple(r) for r in ingest.ingest_events_job(spark, d, out_dir=out_dir).collect()), key=repr)
    assert again == summary


def test_ingest_rejects_a_file_with_wrong_types(spark, scratch, out_dir):
    d = write_tables(spark, scratch)
    bad = f"{d}/bad"
    spark.range(3).select(F.col("id").cast("string").alias("user_id")).write.parquet(f"{bad}/feed_actions.parquet")
    spark.read.parquet(f"{d}/message_actions.parquet").write.parquet(f"{bad}/message_actions.parquet")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_events_job(spark, bad, out_dir=out_dir)


def test_ingested_folder_serves_every_reader_with_day_pruning(spark, out_dir):
    from feedpulse.plans import experiments, monitoring, reports
    from feedpulse.sources.logs import resolve_table
    raw = data_dir("sf0.001")
    ingest.ingest_events_job(spark, raw, out_dir=out_dir)
    clean = f"{out_dir}/ingest"
    spark.read.parquet(f"{raw}/experiments.parquet").write.parquet(f"{clean}/experiments.parquet")
    # Every row of these tables is valid, so the clean tables hold the same rows.
    for fn in (reports.daily_feed_kpis, reports.usage_overlap, reports.top_posts,
               monitoring.same_slot_history, monitoring.slot_anomalies_prior_baseline,
               etl.user_activity, etl.dimension_slices, experiments.ctr_summary_by_arm,
               experiments.welch_ttest):
        # Rounded like the SQL comparisons: float sums depend on the order files are read.
        assert norm_rows(fn(spark, clean).collect()) == norm_rows(fn(spark, raw).collect()), fn.__name__
    plan = reports.daily_feed_kpis(spark, clean)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    copy = versions.current_copy(spark, f"{clean}/feed_actions.parquet")
    assert resolve_table(spark, clean, "feed_actions") == (f"{copy}/status=valid", True)
    assert resolve_table(spark, raw, "feed_actions") == (f"{raw}/feed_actions.parquet", False)


def slice_files(root) -> dict[str, set]:
    """Files of each partition of the slice table."""
    return {folder.name: {f.name for f in folder.glob("*.parquet")} for folder in pathlib.Path(root, "slices").glob("date=*")}


def test_repair_reloads_only_days_with_late_rows(spark, scratch, out_dir):
    # Made-up logs: the run for 4 May, on 5 May at 23:00, misses user 3; 3 May is complete.
    feed = [feed_row(u, 1, "view", f"2024-05-0{d} 08:00:00") for d in (3, 4) for u in (1, 2)]
    messages = [message_row(u, 9, f"2024-05-0{d} 08:30:00") for d in (3, 4) for u in (1, 2, 3)]
    late = [feed_row(3, 1, "view", "2024-05-04 08:00:00", os="iOS", arrived_at="2024-05-05 23:00:00"),
            feed_row(1, 1, "like", "2024-05-04 09:00:00", arrived_at="2024-05-05 22:59:59")]
    first = write_tables(spark, scratch, feed, messages)
    etl.slice_etl_backfill_job(spark, first, "2024-05-03", "2024-05-04", out_dir=out_dir)
    before = slice_files(out_dir)
    repaired = write_tables(spark, scratch, feed + late, messages)
    day = dt.date(2024, 5, 4)
    for _ in range(2):
        changes = etl.late_data_repair_job(spark, repaired, out_dir=out_dir).collect()
        assert sorted(map(tuple, changes)) == [(day, "n_likes", 1, 1, 1), (day, "n_users", 1, 2, 3), (day, "n_views", 1, 2, 3)]
        after = slice_files(out_dir)
        assert after["date=2024-05-04"] == before["date=2024-05-04"] and after["date=2024-05-05"] != before["date=2024-05-05"]
        views = spark.read.parquet(f"{out_dir}/slices").where("date = DATE '2024-05-05' AND variable = 'os'").collect()
        assert {r.value: r.views for r in views} == {"Android": 2, "iOS": 1}
    assert etl.late_data_repair_job(spark, repaired, dt.time(23, 30), out_dir=out_dir).count() == 0


def test_a_failed_ingest_leaves_both_tables_readable(spark, scratch, out_dir, monkeypatch):
    feed, messages = [feed_row(1, 1, "view", "2024-05-05 08:00:00")], [message_row(1, 2, "2024-05-05 08:30:00")]
    ingest.ingest_events_job(spark, write_tables(spark, scratch, feed, messages), out_dir)
    before = read_feed(spark, f"{out_dir}/ingest")
    failing = lambda df: F.raise_error(F.lit("made up to fail"))
    monkeypatch.setattr(ingest, "message_rejection", failing)
    more = write_tables(spark, scratch, feed * 3, messages)
    with pytest.raises(Exception, match="made up to fail"):
        ingest.ingest_events_job(spark, more, out_dir)
    assert before.count() == read_feed(spark, f"{out_dir}/ingest").count() == 1
    monkeypatch.undo()
    ingest.ingest_events_job(spark, more, out_dir)
    assert read_feed(spark, f"{out_dir}/ingest").count() == 3 and before.count() == 1


def test_day_folders_are_written_without_sorting_a_task_s_rows(spark, scratch, monkeypatch):
    """Sorting holds a task's rows in memory; with enough open files, none is needed."""
    from pyspark.sql import DataFrameWriter
    key, during, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: during.append(int(spark.conf.get(key))) or write(self, *a, **b))
    before = spark.conf.get(key)
    rows = spark.range(60).selectExpr("id", "id % 30 AS day")
    stored = versions.replace_table(rows, f"{scratch}/by-day", ["day"])
    assert during and min(during) >= 30 and spark.conf.get(key) == before
    assert sorted(tuple(r) for r in stored.select("id", "day").collect()) == [(i, i % 30) for i in range(60)]
