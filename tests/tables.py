"""Builders for small hand-made log tables written as Parquet folders."""

from __future__ import annotations

import datetime as dt
import tempfile

from feedpulse.sources import schemas


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def feed_row(user_id, post_id, action, time, gender=0, age=30, country="Country A", city="City A",
             os="Android", source="organic", exp_group=1, arrived_at=None):
    t = ts(time)
    return (user_id, post_id, action, t, gender, age, country, city, os, source, exp_group,
            ts(arrived_at) if arrived_at else t)


def message_row(user_id, receiver_id, time, arrived_at=None):
    t = ts(time)
    return (user_id, receiver_id, t, ts(arrived_at) if arrived_at else t)


def experiment_row(exp_id=9001, name="made_up", kind="ab", start="2024-04-22", end="2024-04-28",
                   control=1, treatment=2, salt="exp_mess_1", n_buckets=100, description=None):
    return (exp_id, name, kind, dt.date.fromisoformat(start), dt.date.fromisoformat(end), control,
            treatment, salt, n_buckets, description)


def write_tables(spark, root: str, feed=(), messages=(), experiments=()) -> str:
    """Write the three tables into a new folder under ``root`` and return it."""
    d = tempfile.mkdtemp(prefix="tables-", dir=root)
    for name, rows, schema in (("feed_actions", feed, schemas.FEED_ACTIONS),
                               ("message_actions", messages, schemas.MESSAGE_ACTIONS),
                               ("experiments", experiments, schemas.EXPERIMENTS)):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return d
