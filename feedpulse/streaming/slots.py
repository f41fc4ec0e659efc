"""Streaming 15-minute slot metrics and alerts.

Semantics: both logs arrive in ``arrived_at`` order. A row counts for the
slot ``[s, s + 15 min)`` holding its ``time`` only if it arrived before
``s + 15 min + delay``; later rows are dropped. That rule is an explicit
per-row filter, so what is counted does not depend on how rows are cut into
micro-batches.

Emission: a slot is closed once both logs have shown a row of a slot starting at or
after ``s + 15 min + delay`` (rows never arrive before their own time, so by then every
counted row of ``s`` has arrived); a lagging log holds slots open. Rows of closed slots
are dropped.

The streaming query itself keeps no state. Each micro-batch is added up like a table,
by (slot, account) and then by slot, which gives exact distinct counts and spills to disk
where a state store would need one entry for every account of every slot. Only the
accounts of slots that are still open are stored, for the next batch. There are two such
tables, which batches write in turn: a batch replayed after a failure finds the one it
read before.

Closed slots go to a slot-history table through ``foreachBatch``; each batch
writes its own ``date=<day>/batch_id=<n>`` partitions with dynamic overwrite, so a
batch replayed after a failure replaces its output and the checkpoint makes a
restarted query continue where it stopped: every slot is written once. Scoring a
batch reads the days of its baseline, not the whole history. Alerts are kept by the
day of their slot, and scoring a slot again replaces its alerts: a slot that was
scored while still open is posted once, as it stands when it closes.
Slots still open when a bounded input is exhausted are computed from the
tail of the logs (a time-range read) and returned, but not written, so a
later resume still closes them exactly once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timecols import SLOT_MINUTES, slot_start
from feedpulse.operators import slots
from feedpulse.plans import defaults as D
from feedpulse.sources import schemas, sinks
from feedpulse.sources.stage import materialize
from feedpulse.sources.logs import read_feed, read_messages, resolve_table

log = logging.getLogger("feedpulse.streaming")

METRIC_COLUMNS = ["slot_start", *slots.METRICS]
SCORE_COLUMNS = ["slot_start", "metric", "current", "n_days", "mean", "std", "diff", "severity"]
OPEN_ACCOUNTS = "slot_start timestamp_ntz, account long, " + ", ".join(f"{c} long" for c in slots.ROLE_COUNTS)


def _interval(minutes: int) -> Column:
    return F.expr(f"INTERVAL {int(minutes)} MINUTES")


def counted(df: DataFrame, delay_minutes: int) -> DataFrame:
    """Stamp each row with its slot and keep the rows that arrived in time."""
    stamped = df.withColumn("slot_start", slot_start("time"))
    return stamped.where(F.col("arrived_at")
                         < F.col("slot_start") + _interval(SLOT_MINUTES + delay_minutes))


def _role_rows(feed: DataFrame, messages: DataFrame, delay_minutes: int) -> DataFrame:
    """The counted rows of both logs (works on batch and streaming frames)."""
    return slots.slot_role_rows(counted(feed, delay_minutes), counted(messages, delay_minutes), F.col("slot_start"))


def _clock(time: dt.datetime) -> Column:
    """``time`` as written, whatever the time zones of Python and the session are."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def _after(rows: DataFrame, until: dt.datetime | None) -> DataFrame:
    """The rows of slots after ``until``; all without one."""
    return rows if until is None else rows.where(F.col("slot_start") > _clock(until))


def slot_metrics_of(feed: DataFrame, messages: DataFrame, delay_minutes: int) -> DataFrame:
    """Per slot: the six metrics over counted rows."""
    return slots.metrics_from_accounts(slots.sum_by_account(_role_rows(feed, messages, delay_minutes)))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _read_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """A file stream over a table folder; a table stored as one file is streamed from its
    folder with a file-name filter, since stream sources list directories."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


class SlotStream:
    """Runs the streaming slot monitor over ``feed_path`` and ``messages_path``.

    ``root`` holds the alert outbox and, under ``slot_stream/<name>``, the slot history, the
    scores, the accounts of open slots and the checkpoint.
    """

    def __init__(self, spark: SparkSession, feed_path: str, messages_path: str, root: str,
                 delay_minutes: int = D.STREAM_DELAY_MINUTES, score: bool = False,
                 lookback_days: int = D.LOOKBACK_DAYS, minor: float = D.MINOR,
                 major: float = D.MAJOR, link: str | None = None,
                 max_files_per_trigger: int | None = None, name: str = "slot_monitor"):
        self.spark, self.root = spark, root
        self.feed_path, self.messages_path = feed_path, messages_path
        self.delay, self.score = delay_minutes, score
        self.lookback, self.minor, self.major, self.link = lookback_days, minor, major, link
        self.max_files = max_files_per_trigger
        self.name = name
        self.history_path = f"{root}/slot_stream/{name}/slot_history"
        self.scores_path = f"{root}/slot_stream/{name}/slot_scores"
        self.open_path = f"{root}/slot_stream/{name}/open_accounts"
        self.checkpoint = f"{root}/slot_stream/{name}/checkpoint"

    # ---------------------------------------------------------------- stream

    def _closed_until(self, rows: DataFrame, feed: str, sent: str) -> dt.datetime | None:
        """The start of the last slot that ``rows`` close, None if a log has none. ``feed`` and
        ``sent`` are positive in slots with rows of the feed and the message log."""
        last = rows.agg(*[F.max(F.when(F.col(c) > 0, F.col("slot_start"))) for c in (feed, sent)]).first()
        return None if None in last else min(last) - dt.timedelta(minutes=SLOT_MINUTES + self.delay)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id:
            earlier = batch.sparkSession.read.schema(OPEN_ACCOUNTS).parquet(f"{self.open_path}/{(batch_id - 1) % 2}")
            rows = earlier.unionByName(_after(batch, self._closed_until(earlier, "feed_rows", "sent")))
        metrics = slots.metrics_from_accounts(slots.sum_by_account(rows)).persist()
        until = self._closed_until(metrics, "n_users", "n_mess_users")
        slots.sum_by_account(_after(rows, until)).write.mode("overwrite").parquet(f"{self.open_path}/{batch_id % 2}")
        if until is not None:
            self._write_closed(metrics.where(F.col("slot_start") <= _clock(until)), batch_id)
        metrics.unpersist()

    def _write_closed(self, metrics: DataFrame, batch_id: int) -> None:
        closed = metrics.withColumn("batch_id", F.lit(batch_id)).persist()
        if closed.isEmpty():
            closed.unpersist()
            return
        # One file a day: a batch has at most 96 slots of each.
        days = closed.withColumn("date", F.to_date("slot_start")).repartition("date")
        sinks.replace_partitions(days, self.history_path, ["date", "batch_id"])
        if self.score:
            scores = self._score(closed.select(*METRIC_COLUMNS), self._history())
            scores = scores.withColumn("batch_id", F.lit(batch_id)).persist()
            sinks.replace_partitions(scores.repartition("batch_id"), self.scores_path, ["batch_id"])
            self.post_alerts(scores)
            scores.unpersist()
        closed.unpersist()

    def post_alerts(self, scores: DataFrame) -> None:
        """Post one text per alarmed metric of the scored slots, in place of these slots' earlier ones."""
        kind, day = f"stream_alert_{self.name}", F.to_date("slot_start")
        alerts = slots.alert_texts(scores, self.link).select(
            F.concat_ws("/", F.date_format("slot_start", "yyyy-MM-dd'T'HH:mm"), "metric").alias("key"),
            "slot_start", "metric", day.alias("day"), "text", F.lit(None).cast("timestamp").alias("posted_at"))
        days = [str(row[0]) for row in scores.select(day).distinct().collect()]
        earlier = sinks.posted_messages(self.spark, self.root, kind)
        if earlier is not None:
            others = earlier.where(F.col("group").isin(days)).join(scores.select("slot_start").distinct(), "slot_start", "left_anti")
            # Stored, since the partitions that it reads are written next.
            alerts = materialize(alerts.unionByName(others.select(alerts.columns)))
        sinks.post_messages(alerts.withColumn("kind", F.lit(kind)), self.root, F.col("day"), [kind], days)

    def run(self, trigger: str = "available_now", timeout_seconds: float | None = None) -> None:
        """Start the query; with ``available_now`` it processes everything present and stops."""
        feed = _read_stream(self.spark, self.feed_path, schemas.FEED_ACTIONS, self.max_files)
        messages = _read_stream(self.spark, self.messages_path, schemas.MESSAGE_ACTIONS,
                                self.max_files)
        writer = (_role_rows(feed, messages, self.delay).writeStream.outputMode("append")
                  .option("checkpointLocation", self.checkpoint)
                  .foreachBatch(self._write_batch))
        if trigger == "available_now":
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=trigger)
        query = writer.start()
        try:
            query.awaitTermination(timeout_seconds)
        finally:
            if query.isActive:
                query.stop()

    # ---------------------------------------------------------------- tables

    def _history(self) -> DataFrame:
        """Closed slots with their ``date``, by which a filter skips whole folders."""
        try:
            return self.spark.read.parquet(self.history_path).select(*METRIC_COLUMNS, "date")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schemas.SLOT_METRICS).withColumn("date", F.to_date("slot_start"))

    def _score(self, targets: DataFrame, history: DataFrame) -> DataFrame:
        """Score ``targets`` slots against ``history`` (which may include them)."""
        lo = targets.agg(F.min("slot_start")).first()[0]
        base = history
        if lo is not None:
            first = lo - dt.timedelta(days=self.lookback)
            base = history.where((F.col("slot_start") >= F.lit(first)) & (F.col("date") >= F.lit(first.date())))
        base = base.select(*METRIC_COLUMNS).unionByName(targets).dropDuplicates(["slot_start"])
        scored = slots.score_every_slot(base, self.lookback, self.minor, self.major)
        return scored.join(targets.select("slot_start"), "slot_start").select(*SCORE_COLUMNS)

    def closed_slots(self) -> DataFrame:
        return self._history().select(*METRIC_COLUMNS)

    def closed_scores(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.scores_path).select(*SCORE_COLUMNS)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._score(self.spark.createDataFrame([], schemas.SLOT_METRICS), self._history())

    def open_slots(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        """Slots not yet written, computed in batch from the tail of the logs."""
        hist = self._history()
        last = hist.agg(F.max("slot_start")).first()[0]
        if last is not None:
            start = last + dt.timedelta(minutes=SLOT_MINUTES)
            feed = feed.where(F.col("time") >= F.lit(start).cast("timestamp_ntz"))
            messages = messages.where(F.col("time") >= F.lit(start).cast("timestamp_ntz"))
        tail = slot_metrics_of(feed, messages, self.delay)
        if last is not None:
            tail = tail.where(F.col("slot_start") > F.lit(last).cast("timestamp_ntz"))
        return tail.select(*METRIC_COLUMNS)


def _paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return (resolve_table(spark, data_dir, "feed_actions")[0],
            resolve_table(spark, data_dir, "message_actions")[0])


def stream_name(kind: str, feed_path: str, messages_path: str, delay_minutes: int) -> str:
    """Checkpoint and table folder name: one per input pair and delay, so replays of
    different logs never share a checkpoint."""
    digest = hashlib.md5(f"{feed_path}|{messages_path}".encode()).hexdigest()[:12]
    return f"{kind}_delay{delay_minutes}_{digest}"


def stream_slot_metrics(spark: SparkSession, data_dir: str,
                        delay_minutes: int = D.STREAM_DELAY_MINUTES,
                        out_dir: str | None = None) -> DataFrame:
    """Replay both logs as streams; return every slot's metrics over rows that arrived in time.

    Closed slots come from the slot-history table the stream wrote; slots
    still open at the end of the input are computed from the logs' tail.
    """
    root = sinks.output_dir(spark, out_dir)
    feed_path, messages_path = _paths(spark, data_dir)
    stream = SlotStream(spark, feed_path, messages_path, root, delay_minutes,
                        name=stream_name("slot_metrics", feed_path, messages_path, delay_minutes))
    stream.run()
    tail = stream.open_slots(read_feed(spark, data_dir), read_messages(spark, data_dir))
    return stream.closed_slots().unionByName(tail).select(*METRIC_COLUMNS)


def stream_slot_alert_job(spark: SparkSession, data_dir: str,
                          delay_minutes: int = D.STREAM_DELAY_MINUTES,
                          lookback_days: int = D.LOOKBACK_DAYS, minor: float = D.MINOR,
                          major: float = D.MAJOR, link: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Streaming monitor: each closed slot's metrics scored against the same clock slot on
    the previous days, alarms posted to the outbox once. Returns every slot's scores
    (open tail slots scored in batch; their alerts are replaced when the slot closes)."""
    root = sinks.output_dir(spark, out_dir)
    feed_path, messages_path = _paths(spark, data_dir)
    stream = SlotStream(spark, feed_path, messages_path, root, delay_minutes, score=True,
                        lookback_days=lookback_days, minor=minor, major=major, link=link,
                        name=stream_name("slot_alerts", feed_path, messages_path, delay_minutes))
    stream.run()
    closed = stream.closed_scores()
    tail = stream.open_slots(read_feed(spark, data_dir), read_messages(spark, data_dir))
    tail_scores = materialize(stream._score(tail, stream._history()))
    stream.post_alerts(tail_scores)
    return closed.unionByName(tail_scores)
