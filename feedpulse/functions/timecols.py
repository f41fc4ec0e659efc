"""Dates, day ranges and 15-minute slots over ``TIMESTAMP_NTZ`` wall-clock columns."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 15


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, so comparisons with the log columns push down."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def time_in_range(start, end, col: str = "time") -> Column:
    """``start <= col < end`` on timestamps; a plain range that reaches the Parquet scan."""
    return (F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end))


def days_between(first_day, last_day, col: str = "time") -> Column:
    """Rows whose date of ``col`` lies in ``[first_day, last_day]``, both included."""
    first, last = as_date(first_day), as_date(last_day)
    return time_in_range(first, last + dt.timedelta(days=1), col)


def any_time_range(ranges, col: str = "time") -> Column:
    """OR of half-open ranges; each pushes down as a pair of min/max filters."""
    return reduce(lambda a, b: a | b, [time_in_range(s, e, col) for s, e in ranges])


def day_of(col: str = "time") -> Column:
    return F.to_date(F.col(col))


def slot_start(col: str = "time") -> Column:
    """Start of the quarter-hour slot ``[s, s + 15 min)`` that holds ``col``."""
    return F.window(F.col(col), f"{SLOT_MINUTES} minutes").start


def clock_label(col: Column) -> Column:
    """Clock time of a timestamp as ``HH:mm``."""
    return F.date_format(col, "HH:mm")


def floor_to_slot(now) -> dt.datetime:
    """Start of the slot holding ``now``."""
    now = as_datetime(now)
    return now.replace(minute=now.minute - now.minute % SLOT_MINUTES, second=0, microsecond=0)


def last_completed_slot(now) -> dt.datetime:
    """The slot that ended most recently before ``now``: floor(now) - 15 minutes."""
    return floor_to_slot(now) - dt.timedelta(minutes=SLOT_MINUTES)
