"""When a value held: unbroken runs of each user attribute over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attribute_runs(log: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Per user and attribute, one row per unbroken run of the same value.

    Columns: user_id, attribute, value (as text), valid_from, valid_to (the next run's start,
    NULL for the last). NULLs say nothing; of values that share a time, the first in code
    point order counts.

    Only changes matter, so each user's hours are searched for them separately: an account
    with a large share of the log is spread over many tasks. What is left (each hour's first
    value and its changes) is small, and is put in order per user and attribute.
    """
    hour = ["user_id", "_day", "_hour"]
    rows = (log.select("user_id", "time", F.to_date("time").alias("_day"), F.hour("time").alias("_hour"),
                       *(F.col(a).cast("string").alias(a) for a in attributes))
            .repartition(*hour))
    moments = rows.groupBy(*hour, "time").agg(*(F.min(a).alias(a) for a in attributes))
    earlier = Window.partitionBy(*hour).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    changes = F.array(*(
        F.when(F.col(a).isNotNull() & ~F.col(a).eqNullSafe(F.last(a, ignorenulls=True).over(earlier)),
               F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))) for a in attributes))
    changed = (moments.select("user_id", "time", changes.alias("_changes"))
               .select("user_id", "time", F.inline(F.filter("_changes", F.isnotnull))))
    in_order = Window.partitionBy("user_id", "attribute").orderBy("time")
    return (changed.withColumn("_before", F.lag("value").over(in_order))
            .where(~F.col("value").eqNullSafe(F.col("_before")))
            .select("user_id", "attribute", "value", F.col("time").alias("valid_from"),
                    F.lead("time").over(in_order).alias("valid_to")))
