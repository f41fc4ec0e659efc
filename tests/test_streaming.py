"""Streaming slot monitor: equals the batch rule, survives a restart, never
revises an emitted slot."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feedpulse.plans import monitoring
from feedpulse.sources.logs import read_feed, read_messages
from feedpulse.streaming import slots as S
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_the_batch_rule(spark, out_dir):
    d = data_dir("sf0.001")
    streamed = S.stream_slot_metrics(spark, d, out_dir=out_dir)
    batch = S.slot_metrics_of(read_feed(spark, d), read_messages(spark, d), 10).select(*S.METRIC_COLUMNS)
    assert _rows(streamed) == _rows(batch)
    # A rerun resumes from the checkpoint, finds nothing new and returns the same rows.
    assert _rows(S.stream_slot_metrics(spark, d, out_dir=out_dir)) == _rows(batch)


def test_long_delay_equals_batch_slot_metrics(spark, out_dir):
    d = data_dir("sf0.001")
    streamed = S.stream_slot_metrics(spark, d, delay_minutes=10 ** 6, out_dir=out_dir)
    batch = monitoring.slot_metrics(spark, d).drop("hm", "date")
    assert _rows(streamed) == _rows(batch)


def _write_chunks(spark, d, root, n_chunks):
    """Split both logs into arrival-ordered chunks, one Parquet file per chunk and log."""
    feed, msgs = read_feed(spark, d), read_messages(spark, d)
    bounds = feed.select("arrived_at").unionByName(msgs.select("arrived_at")).agg(
        F.min("arrived_at"), F.max("arrived_at")).first()
    lo, hi = bounds[0], bounds[1] + dt.timedelta(seconds=1)
    step = (hi - lo) / n_chunks
    chunks = []
    for i in range(n_chunks):
        a, b = lo + i * step, lo + (i + 1) * step
        chunks.append([(name, df.where((F.col("arrived_at") >= F.lit(a)) & (F.col("arrived_at") < F.lit(b))))
                       for name, df in (("feed", feed), ("messages", msgs))])
    paths = {"feed": f"{root}/feed", "messages": f"{root}/messages"}
    return chunks, paths


def _add_chunk(chunk, paths, i):
    for name, df in chunk:
        tmp = f"{paths[name]}_staging/{i:04d}"
        df.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.makedirs(paths[name], exist_ok=True)
        os.rename(f"{tmp}/{part}", f"{paths[name]}/chunk-{i:04d}.parquet")


def _result(spark, stream, d):
    return stream.closed_slots().unionByName(stream.open_slots(read_feed(spark, d), read_messages(spark, d)))


def test_restart_from_checkpoint_equals_an_uninterrupted_run(spark, scratch):
    d = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    chunks, paths = _write_chunks(spark, d, root, 6)
    for i, c in enumerate(chunks[:3]):
        _add_chunk(c, paths, i)
    stopped = S.SlotStream(spark, paths["feed"], paths["messages"], f"{root}/a", max_files_per_trigger=1)
    stopped.run()
    written_before = _rows(stopped.closed_slots())
    for i, c in enumerate(chunks[3:], start=3):
        _add_chunk(c, paths, i)
    resumed = S.SlotStream(spark, paths["feed"], paths["messages"], f"{root}/a", max_files_per_trigger=1)
    resumed.run()
    straight = S.SlotStream(spark, paths["feed"], paths["messages"], f"{root}/b", max_files_per_trigger=2)
    straight.run()
    # Slots written before the stop are neither lost nor repeated.
    after = _rows(resumed.closed_slots())
    assert set(written_before) <= set(after) and len(after) == len(set(after))
    assert after == _rows(straight.closed_slots())
    batch = S.slot_metrics_of(read_feed(spark, d), read_messages(spark, d), 10).select(*S.METRIC_COLUMNS)
    assert _rows(_result(spark, resumed, d)) == _rows(batch)


def test_late_row_does_not_change_an_emitted_slot(spark, scratch):
    from tests.tables import feed_row, message_row, write_tables
    # Made-up rows: slot 10:00 gets one view in time, then a row for it arrives a day later.
    # Both logs carry rows in each chunk, since a silent log holds every slot open.
    early = [feed_row(1, 1, "view", "2024-04-25 10:01:00", arrived_at="2024-04-25 10:02:00"),
             feed_row(2, 1, "view", "2024-04-25 12:00:00", arrived_at="2024-04-25 12:00:01")]
    late = [feed_row(3, 1, "view", "2024-04-25 10:05:00", arrived_at="2024-04-26 10:05:00"),
            feed_row(4, 1, "view", "2024-04-26 12:00:00")]
    d1 = write_tables(spark, scratch, early, [message_row(5, 6, "2024-04-25 12:00:00")])
    d2 = write_tables(spark, scratch, late, [message_row(5, 6, "2024-04-26 12:00:00")])
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    os.makedirs(f"{root}/feed")
    os.makedirs(f"{root}/messages")
    for i, d in enumerate((d1, d2)):
        for name, src in (("feed", "feed_actions"), ("messages", "message_actions")):
            part = [f for f in os.listdir(f"{d}/{src}.parquet") if f.endswith(".parquet")][0]
            os.rename(f"{d}/{src}.parquet/{part}", f"{root}/{name}/chunk-{i}.parquet")
        stream = S.SlotStream(spark, f"{root}/feed", f"{root}/messages", f"{root}/out", max_files_per_trigger=1)
        stream.run()
    rows = {r.slot_start: r for r in stream.closed_slots().collect()}
    assert rows[dt.datetime(2024, 4, 25, 10, 0)].n_views == 1
    assert rows[dt.datetime(2024, 4, 25, 10, 0)].n_messages is None


def _posted(spark, out_dir) -> list:
    box = spark.read.parquet(f"{out_dir}/outbox").where(F.col("kind").startswith("stream_alert"))
    return sorted((r.slot_start, r.metric) for r in box.collect())


def _alarmed(scores) -> list:
    rows = scores.where(F.col("severity").isin("surge", "drop", "minor")).collect()
    return sorted((r.slot_start, r.metric) for r in rows)


def test_stream_alerts_match_batch_scores_with_a_long_delay(spark, out_dir):
    d = data_dir("sf0.001")
    streamed = S.stream_slot_alert_job(spark, d, delay_minutes=10 ** 6, out_dir=out_dir)
    batch = monitoring.slot_anomaly_history(spark, d)
    assert _rows(streamed) == _rows(batch)
    # With this delay no slot closes, so every slot is scored from the open tail.
    assert _posted(spark, out_dir) == _alarmed(batch)


def test_stream_alerts_post_each_alarm_once(spark, out_dir):
    d = data_dir("sf0.001")
    scores = S.stream_slot_alert_job(spark, d, out_dir=out_dir)
    S.stream_slot_alert_job(spark, d, out_dir=out_dir)
    assert _posted(spark, out_dir) == _alarmed(scores) != []


def test_the_scores_of_a_batch_are_one_file(spark, scratch):
    root, d = tempfile.mkdtemp(prefix="stream-", dir=scratch), data_dir("sf0.001")
    stream = S.SlotStream(spark, f"{d}/feed_actions.parquet", f"{d}/message_actions.parquet", root, score=True)
    stream.run()
    assert len(spark.read.parquet(stream.scores_path).inputFiles()) == 1


def test_alerts_of_open_slots_are_not_posted_again_when_they_close(spark, scratch, out_dir):
    """The second run stops right after its stream, before it scores the slots that are open by then."""
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    chunks, paths = _write_chunks(spark, data_dir("sf0.001"), root, 2)
    stream = S.SlotStream(spark, paths["feed"], paths["messages"], out_dir, score=True)
    _add_chunk(chunks[0], paths, 0)
    stream.run()
    tail = stream.open_slots(chunks[0][0][1], chunks[0][1][1])
    stream.post_alerts(stream._score(tail, stream._history()))
    before = _posted(spark, out_dir)
    _add_chunk(chunks[1], paths, 1)
    stream.run()
    after = _posted(spark, out_dir)
    assert before and len(after) == len(set(after)) > len(before)
    assert after == _alarmed(stream.closed_scores())


def test_a_replayed_batch_changes_nothing(spark, scratch):
    """A batch that failed before its checkpoint was written runs again under the same number."""
    from tests.tables import feed_row, message_row, write_tables
    # Made-up rows: user 1 comes twice in the 10:00 slot, once in each batch.
    batches = [([feed_row(1, 1, "view", "2024-04-25 10:01:00")], [message_row(5, 6, "2024-04-25 10:02:00")]),
               ([feed_row(u, 1, "like", f"2024-04-25 {t}:00") for u, t in ((1, "10:03"), (2, "10:04"), (3, "11:00"))],
                [message_row(5, None, "2024-04-25 11:01:00")])]
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    stream = S.SlotStream(spark, "", "", root)
    for i, (feed, messages) in enumerate(batches):
        d = write_tables(spark, scratch, feed, messages)
        rows = S._role_rows(read_feed(spark, d), read_messages(spark, d), 10)
        for _ in range(2):
            stream._write_batch(rows, i)
    ten = dt.datetime(2024, 4, 25, 10, 0)
    assert _rows(stream.closed_slots()) == [(ten, 2, 1, 2, 1, 1, 1)]


def test_the_stream_keeps_no_entry_per_account_in_a_state_store(spark, scratch):
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    d = data_dir("sf0.001")
    stream = S.SlotStream(spark, f"{d}/feed_actions.parquet", f"{d}/message_actions.parquet", root)
    stream.run()
    assert stream.closed_slots().count() and not os.path.exists(f"{stream.checkpoint}/state")
    kept = spark.read.parquet(f"{stream.open_path}/0").agg(F.min("slot_start")).first()[0]
    assert kept > stream.closed_slots().agg(F.max("slot_start")).first()[0]
