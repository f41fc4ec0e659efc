"""Which attribute values account for a metric's change between a slot and its baseline."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.labels import is_like, is_view
from feedpulse.functions.timecols import slot_start
from feedpulse.operators.slots import FEED_METRICS

ALL = "all"


def slot_change_shares(feed: DataFrame, current: dt.datetime, variables: Sequence[str]) -> DataFrame:
    """Per feed metric, variable and value: the change in slot ``current`` and its share of the whole.

    ``feed`` holds the slot's rows and those of its baseline slots. A baseline slot without any
    row does not count; in the others, values without rows count as 0, so that the mean of a
    rare value is not taken over its own days alone. Without baseline slots there is no change.
    Columns: metric, variable, value, current, mean, change, share.
    """
    users = (feed.groupBy(slot_start("time").alias("slot"), "user_id", *variables)
             .agg(F.count_if(is_view()).alias("n_views"), F.count_if(is_like()).alias("n_likes")))
    # Rows with the variable ``all`` carry the slot's own figures, which distinct users of values don't add up to.
    values = F.inline(F.array(*(F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in variables),
                              F.struct(F.lit(ALL).alias("variable"), F.lit(None).cast("string").alias("value"))))
    per_slot = (users.select("slot", "user_id", "n_views", "n_likes", values)
                .groupBy("slot", "variable", "value", "user_id").agg(F.sum("n_views").alias("n_views"), F.sum("n_likes").alias("n_likes"))
                .groupBy("slot", "variable", "value").agg(F.count(F.lit(1)).alias("n_users"), F.sum("n_views").alias("n_views"),
                                                          F.sum("n_likes").alias("n_likes")))
    now = F.col("slot") == F.lit(current).cast("timestamp_ntz")
    zero = F.lit(0).cast("long")
    sums = per_slot.groupBy("variable", "value").agg(
        F.count_if(~now).alias("_slots"),
        *(F.coalesce(F.sum(F.when(now, F.col(m))), zero).alias(f"{m}_now") for m in FEED_METRICS),
        *(F.coalesce(F.sum(F.when(~now, F.col(m))), zero).alias(f"{m}_before") for m in FEED_METRICS))
    metrics = F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(f"{m}_now").alias("current"),
                                          F.col(f"{m}_before").alias("_before")) for m in FEED_METRICS)))
    # One row per metric and value: every window below runs over a table of that size.
    everything = Window.partitionBy("metric")
    whole = F.col("variable") == ALL
    return (sums.select("variable", "value", "_slots", metrics)
            .withColumn("_slots", F.max(F.when(whole, F.col("_slots"))).over(everything))
            .withColumn("mean", F.try_divide(F.col("_before").cast("double"), F.col("_slots")))
            .withColumn("change", F.col("current") - F.col("mean"))
            # In whole numbers: current * slots - sum is 0 exactly when there is no change.
            .withColumn("_scaled", F.col("current") * F.col("_slots") - F.col("_before"))
            .withColumn("_total", F.max(F.when(whole, F.col("_scaled"))).over(everything))
            .withColumn("share", F.when(F.col("_slots") > 0, F.try_divide(F.col("_scaled").cast("double"), F.col("_total"))))
            .where(~whole)
            .select("metric", "variable", "value", "current", "mean", "change", "share"))
