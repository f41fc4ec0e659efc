"""15-minute slot metrics and their anomaly scoring.

Six metrics per slot: n_users (distinct feed users), n_views, n_likes,
n_mess_users (distinct senders), n_mess_receivers (distinct non-NULL
receivers) and n_messages. Both logs are unioned into one row per
(slot, account, role counts) and reduced by (slot, account) first, so every
distinct count is a plain count in a second, slot-sized aggregate and the
receiver skew is absorbed by map-side combining.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.labels import is_like, is_view
from feedpulse.functions.timecols import clock_label, slot_start
from feedpulse.operators.activity import message_accounts
from feedpulse.sources.stage import materialize

METRICS = ["n_users", "n_views", "n_likes", "n_mess_users", "n_mess_receivers", "n_messages"]
FEED_METRICS = METRICS[:3]
MESSAGE_METRICS = METRICS[3:]

SEVERITIES_ALARM = ("surge", "drop", "minor")
_DEC = "decimal(38,0)"


ROLE_COUNTS = ["feed_rows", "views", "likes", "sent", "received"]


def slot_role_rows(feed: DataFrame, messages: DataFrame, slot: Column | None = None) -> DataFrame:
    """Every log row as (slot, account, counts in each role); a message gives one for its sender
    and one for its receiver."""
    slot = slot if slot is not None else slot_start("time")
    f = feed.select(slot.alias("slot_start"), F.col("user_id").alias("account"),
                    F.lit(1).alias("feed_rows"),
                    F.when(is_view(), 1).otherwise(0).alias("views"),
                    F.when(is_like(), 1).otherwise(0).alias("likes"),
                    F.lit(0).alias("sent"), F.lit(0).alias("received"))
    m = message_accounts(messages.select(slot.alias("slot_start"), "user_id", "receiver_id"))
    m = m.select("slot_start", "account", F.lit(0).alias("feed_rows"), F.lit(0).alias("views"),
                 F.lit(0).alias("likes"), "sent", "received")
    return f.unionByName(m)


def sum_by_account(rows: DataFrame) -> DataFrame:
    """One row per (slot, account) with the account's counts in each role."""
    return rows.groupBy("slot_start", "account").agg(*[F.sum(c).alias(c) for c in ROLE_COUNTS])


def slot_account_rows(feed: DataFrame, messages: DataFrame, slot: Column | None = None) -> DataFrame:
    """Both logs' rows, summed by slot and account."""
    return sum_by_account(slot_role_rows(feed, messages, slot))


def metrics_from_accounts(accounts: DataFrame, keys: Sequence[str] = ("slot_start",)) -> DataFrame:
    """The six slot metrics from per-account rows; feed metrics NULL without feed rows,
    message metrics NULL without message rows."""
    agg = accounts.groupBy(*keys).agg(
        F.sum("feed_rows").alias("_feed_rows"), F.sum("sent").alias("_msg_rows"),
        F.count_if(F.col("feed_rows") > 0).alias("n_users"),
        F.sum("views").cast("long").alias("n_views"),
        F.sum("likes").cast("long").alias("n_likes"),
        F.count_if(F.col("sent") > 0).alias("n_mess_users"),
        F.count_if(F.col("received") > 0).alias("n_mess_receivers"),
        F.sum("sent").cast("long").alias("n_messages"))
    has_feed = F.col("_feed_rows") > 0
    has_msg = F.col("_msg_rows") > 0
    return agg.select(*keys,
                      *[F.when(has_feed, F.col(m)).alias(m) for m in FEED_METRICS],
                      *[F.when(has_msg, F.col(m)).alias(m) for m in MESSAGE_METRICS])


def slot_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per slot with any row: slot_start, hm, date and the six metrics."""
    m = metrics_from_accounts(slot_account_rows(feed, messages))
    return m.select("slot_start", clock_label(F.col("slot_start")).alias("hm"),
                    F.to_date("slot_start").alias("date"), *METRICS)


def same_slot_ranges(current: dt.datetime, now: dt.datetime, n_days: int) -> list[tuple]:
    """[start, end) of the slot with ``current``'s clock time on each of the
    ``n_days`` dates ending at date(now), keeping those that start no later than ``current``."""
    out = []
    for k in range(n_days):
        d = now.date() - dt.timedelta(days=k)
        start = dt.datetime.combine(d, current.time())
        if start <= current:
            out.append((start, start + dt.timedelta(minutes=15)))
    return out


def _long(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    return metrics.unpivot(list(keys), METRICS, "metric", "value")


def _wide(count: Column) -> Column:
    """A count as a decimal, whose squares and sums never overflow."""
    return count.cast("decimal(18,0)")


def _exceeds(dev: Column, n: Column, spread: Column, k: float) -> Column:
    """``dev / n > k * std`` decided exactly on integers.

    With n values, sum s1 and sum of squares s2, ``n^2 * var = n (n s2 - s1^2) / (n - 1)``, so
    ``dev > k n std`` (dev = n * current - s1 or its negation) holds exactly when
    ``dev > 0`` and ``q (n - 1) dev^2 > p n (n s2 - s1^2)``, with k^2 = p / q.
    """
    frac = Fraction(float(k) ** 2).limit_denominator(10 ** 9) if k else Fraction(0)
    p, q = F.lit(frac.numerator).cast(_DEC), F.lit(frac.denominator).cast(_DEC)
    return (dev > 0) & (q * (n - 1) * dev * dev > p * n * spread)


def severity_exact(current: Column, n: Column, s1: Column, s2: Column, minor: float,
                   major: float) -> Column:
    """First match: no_data, surge, drop, minor, ok.

    ``surge``: current > mean + major*std, ``drop``: current < mean - major*std,
    ``minor``: outside mean +- minor*std, ``ok`` otherwise and whenever std is
    undefined (fewer than two values). The metrics are counts, so the tests
    are done in exact integer arithmetic from n, sum and sum of squares; a
    value exactly on a boundary is never misjudged by rounding.
    """
    c, n_, a, b = (x.cast(_DEC) for x in (current, n, s1, s2))
    up = n_ * c - a
    spread = n_ * b - a * a
    defined = n.isNotNull() & (n >= 2)
    return (F.when(current.isNull(), F.lit("no_data"))
            .when(defined & _exceeds(up, n_, spread, major), F.lit("surge"))
            .when(defined & _exceeds(-up, n_, spread, major), F.lit("drop"))
            .when(defined & (_exceeds(up, n_, spread, minor) | _exceeds(-up, n_, spread, minor)),
                  F.lit("minor"))
            .otherwise(F.lit("ok")))


def score_current_slot(history: DataFrame, current_slot: dt.datetime, minor: float = 0.2,
                       major: float = 1.0, include_current: bool = True) -> DataFrame:
    """Score the slot at ``current_slot`` against the other rows of ``history``.

    ``history`` holds the slot metrics of the same clock slot on several days
    (a bounded table). One row per metric, even when the slot is empty:
    metric, current, n_days, mean, std, diff, severity.
    """
    is_current = F.col("slot_start") == F.lit(current_slot).cast("timestamp_ntz")
    aggs = []
    for m in METRICS:
        base = F.col(m) if include_current else F.when(~is_current, F.col(m))
        aggs += [F.max(F.when(is_current, F.col(m))).alias(f"{m}__current"),
                 F.count(base).alias(f"{m}__n_days"),
                 F.sum(_wide(base)).alias(f"{m}__s1"),
                 F.sum(_wide(base) * _wide(base)).alias(f"{m}__s2")]
    wide = history.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 F.col(f"{m}__current").cast("long").alias("current"),
                 F.col(f"{m}__n_days").alias("n_days"),
                 F.col(f"{m}__s1").alias("s1"),
                 F.col(f"{m}__s2").alias("s2")) for m in METRICS]))
    scored = wide.select(rows.alias("r")).select("r.*")
    return finish_scores(scored, minor, major)


def finish_scores(scored: DataFrame, minor: float, major: float) -> DataFrame:
    """From (current, n_days, s1, s2) add mean, std (sample), diff and severity."""
    cur, n, s1, s2 = F.col("current"), F.col("n_days"), F.col("s1"), F.col("s2")
    nd = n.cast("double")
    mean = F.when(n > 0, s1.cast("double") / nd)
    spread = (n.cast(_DEC) * s2.cast(_DEC) - s1.cast(_DEC) * s1.cast(_DEC)).cast("double")
    std = F.when(n >= 2, F.sqrt(F.greatest(spread, F.lit(0.0)) / (nd * (nd - 1))))
    return (scored
            .withColumn("mean", mean).withColumn("std", std)
            .withColumn("diff", F.try_divide(cur.cast("double"), F.col("mean")) - F.lit(1.0))
            .withColumn("severity", severity_exact(cur, n, s1, s2, minor, major))
            .drop("s1", "s2"))


def score_every_slot(metrics: DataFrame, lookback_days: int = 19, minor: float = 0.2,
                     major: float = 1.0) -> DataFrame:
    """Score every slot against the same clock slot on the previous ``lookback_days`` days.

    Baseline = present values at s and at s minus 1..lookback_days days (current included).
    A window partitioned by (metric, clock time) and ordered by day number; the
    slot table is 96 rows per day, so the partitions stay small.
    """
    long = _long(metrics.select("slot_start", *METRICS), ["slot_start"]).withColumn(
        "_day", F.unix_date(F.to_date("slot_start"))).withColumn(
        "_hm", clock_label(F.col("slot_start")))
    w = Window.partitionBy("metric", "_hm").orderBy("_day").rangeBetween(-lookback_days, 0)
    scored = long.select(
        "slot_start", "metric", F.col("value").cast("long").alias("current"),
        F.count("value").over(w).alias("n_days"),
        F.sum(_wide(F.col("value"))).over(w).alias("s1"),
        F.sum(_wide(F.col("value")) * _wide(F.col("value"))).over(w).alias("s2"))
    return finish_scores(scored, minor, major)


def alert_texts(scores: DataFrame, link: str | None = None) -> DataFrame:
    """Keep alarmed metrics (surge, drop, minor) and add diff_pct and a text."""
    pct = F.format_string("%.2f%%", F.col("diff") * 100.0)
    verb = (F.when(F.col("severity") == "surge", F.lit("surged by"))
            .when(F.col("severity") == "drop", F.lit("dropped by"))
            .otherwise(F.lit("minor deviation of")))
    text = F.concat_ws(" ", F.lit("Alert:"), F.col("metric"), verb,
                       F.coalesce(pct, F.lit("n/a")),
                       F.lit("against the same 15-minute slot on previous days."))
    if link:
        text = F.concat(text, F.lit(" Dashboard: "), F.lit(link))
    return (scores.where(F.col("severity").isin(*SEVERITIES_ALARM))
            .withColumn("diff_pct", pct).withColumn("text", text))


def empty_slots(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Quarter-hour slots, over the logs' whole days, in which a log has no row.

    The grid spans 00:00 of the earliest date to 24:00 of the latest date over
    both logs. Each log is read once, for its occupied slots; the grid's bounds
    come from them, and they are anti-joined from it.
    """
    logs = {"feed_actions": feed, "message_actions": messages}
    occupied = materialize(reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), slot_start("time").alias("slot_start")).distinct()
        for name, df in logs.items()]))
    bounds = occupied.agg(F.to_date(F.min("slot_start")).alias("lo"), F.to_date(F.max("slot_start")).alias("hi"))
    grid = (bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.col("lo").cast("timestamp_ntz"),
        F.date_add("hi", 1).cast("timestamp_ntz") - F.expr("INTERVAL 15 MINUTES"),
        F.expr("INTERVAL 15 MINUTES"))).alias("slot_start"))
        .select("slot_start", F.explode(F.array(*map(F.lit, logs))).alias("table_name")))
    return (grid.join(occupied, ["slot_start", "table_name"], "left_anti")
            .select("slot_start", "table_name", clock_label(F.col("slot_start")).alias("hm")))
