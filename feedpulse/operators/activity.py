"""Per-user daily activity and the long-format slice table of the daily ETL.

Both per-user aggregates are reduced before they meet: feed groups per
(user, gender label, age band, os) and message counts per user, so the join
is between one-row-per-key tables and hot accounts never skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.labels import age_band, gender_label, is_like, is_view
from feedpulse.functions.timecols import day_of

MEASURES = ["views", "likes", "messages_sent", "messages_received"]
DIMENSIONS = ("gender", "age", "os")
UNKNOWN = "unknown"


def user_feed_activity(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Views and likes per (by..., user_id, gender label, age band, os)."""
    return (feed
            .groupBy(*by, "user_id", gender_label().alias("gender"), age_band().alias("age"), "os")
            .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")))


def message_accounts(messages: DataFrame) -> DataFrame:
    """Each message as its sender's row (sent = 1) and, with a receiver, the receiver's
    row (received = 1): one pass over the log. Other columns are kept."""
    roles = F.explode(F.array(
        F.struct(F.col("user_id").alias("account"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
        F.struct(F.col("receiver_id").alias("account"), F.lit(0).alias("sent"), F.lit(1).alias("received"))))
    keep = [c for c in messages.columns if c not in ("user_id", "receiver_id")]
    return (messages.select(*keep, roles.alias("_r"))
            .where((F.col("_r.sent") == 1) | F.col("_r.account").isNotNull())
            .select(*keep, "_r.account", "_r.sent", "_r.received"))


def user_message_activity(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """messages_sent and messages_received per (by..., user), including users who only received.

    One pass over the log (:func:`message_accounts`) and a single aggregate per
    user give both counts; no full outer join is needed.
    """
    return (message_accounts(messages.select(*by, "user_id", "receiver_id"))
            .groupBy(*by, F.col("account").alias("user_id"))
            .agg(F.sum("sent").cast("long").alias("messages_sent"),
                 F.sum("received").cast("long").alias("messages_received")))


def user_activity(feed_activity: DataFrame, message_activity: DataFrame,
                  how: str = "inner") -> DataFrame:
    """Feed groups joined with message counts on user_id.

    ``how='inner'`` keeps users active in both services; ``how='full'`` keeps
    everyone, with zero counts and 'unknown' attributes for message-only users.
    A user with several attribute sets keeps one row per set, each carrying the
    user's full message counts.
    """
    if how == "inner":
        out = feed_activity.join(message_activity, "user_id", "inner")
    elif how == "full":
        out = (feed_activity.join(message_activity, "user_id", "full")
               .select("user_id",
                       *[F.when(F.col("views").isNull(), F.lit(UNKNOWN)).otherwise(F.col(c)).alias(c)
                         for c in DIMENSIONS],
                       *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MEASURES]))
    else:
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    return out.select("user_id", *DIMENSIONS, *MEASURES)


def dimension_slices(activity: DataFrame, stamp: Column, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The four measures summed per date and value of each dimension, in long format.

    ``stamp`` is the date of a row's slices: a literal, or made from a column of ``activity``.

    One pass: every row is expanded into one (variable, value) row per
    dimension and summed per (variable, value); NULL values are left out.
    Columns: date, variable, value, views, likes, messages_sent, messages_received.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("variable"),
                                         F.col(d).cast("string").alias("value")) for d in dims]))
    return (activity.select(stamp.cast("date").alias("date"), pairs.alias("_p"), *MEASURES)
            .select("date", "_p.variable", "_p.value", *MEASURES)
            .where(F.col("value").isNotNull())
            .groupBy("date", "variable", "value")
            .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])
            .select("date", "variable", "value", *MEASURES))


def attribute_conflicts(feed: DataFrame,
                        attributes: Sequence[str] = ("gender", "age", "os", "country", "source")) -> DataFrame:
    """Per (day, user) with two or more distinct attribute sets: n_sets and n_rows.

    Reduced to distinct (day, user, attribute set) first, so a user with many
    rows costs one row per set in the second aggregate.
    """
    per_set = (feed.groupBy(day_of("time").alias("day"), "user_id", *attributes)
               .agg(F.count(F.lit(1)).alias("_rows")))
    return (per_set.groupBy("day", "user_id")
            .agg(F.count(F.lit(1)).alias("n_sets"), F.sum("_rows").cast("long").alias("n_rows"))
            .where(F.col("n_sets") >= 2))
