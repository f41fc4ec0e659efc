"""Distributed running sums, dense indices and exact quantiles.

A global ``Window.orderBy`` moves every row into one task. Instead, each group
is cut into ordered ranges at approximate quantiles (the cut points only affect
balance, never results), per-range totals give each range an offset (a table of
groups x ranges rows), and the running sum inside a range is a window
partitioned by (group, range). Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64
_GROUP = "_all"


def _group_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_GROUP, F.lit(0)), [_GROUP]


def running_sums_below(df: DataFrame, keys: Sequence[str], order_col: str,
                       sum_cols: Sequence[str], n_ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over rows of the same ``keys`` group
    that come before this row in ``order_col`` order.

    ``order_col`` must be unique within a group (for example one row per
    distinct value); then "before" means "strictly smaller".
    """
    df, keys = _group_keys(df, keys)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = df.groupBy(*keys).agg(F.percentile_approx(order_col, probs).alias("_bounds"))
    ranged = (df.join(bounds, keys)
              .withColumn("_range", F.size(F.filter(F.col("_bounds"),
                                                    lambda b: b < F.col(order_col))))
              .drop("_bounds"))
    totals = ranged.groupBy(*keys, "_range").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before_range = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", *[
        F.coalesce(F.sum(f"_t_{c}").over(before_range), F.lit(0)).alias(f"_o_{c}")
        for c in sum_cols])
    inside = Window.partitionBy(*keys, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    out = ranged.join(offsets, [*keys, "_range"]).select(
        "*", *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_below")
               for c in sum_cols])
    drop = ["_range", *[f"_o_{c}" for c in sum_cols]]
    if keys == [_GROUP]:
        drop.append(_GROUP)
    return out.drop(*drop)


def dense_index(df: DataFrame, keys: Sequence[str], order_col: str,
                n_ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``idx``: 0, 1, 2, ... within each ``keys`` group in ``order_col`` order
    (``order_col`` unique within a group)."""
    out = running_sums_below(df.withColumn("_one", F.lit(1)), keys, order_col, ["_one"], n_ranges)
    return out.withColumn("idx", F.col("_one_below").cast("long")).drop("_one", "_one_below")


def describe(df: DataFrame, value_col: str, by: Sequence[str],
             probs: Sequence[float] = (0.25, 0.5, 0.75),
             names: Sequence[str] = ("q25", "median", "q75")) -> DataFrame:
    """Per group: n, mean, std (sample), min, the quantiles and max of ``value_col``.

    NULL values are skipped; a group whose values are all NULL has n = 0 and
    NULL statistics. Quantiles interpolate linearly between order statistics at
    position (n - 1) p, found exactly from running counts of distinct values.
    """
    v = F.col(value_col)
    stats = df.groupBy(*by).agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                                F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                                F.max(v).alias("max"))
    targets = stats.select(*by, "n")
    for p, name in zip(probs, names):
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        i0 = F.floor(pos)
        targets = (targets.withColumn(f"_{name}_i0", i0)
                   .withColumn(f"_{name}_i1", F.least(i0 + 1, F.col("n") - 1))
                   .withColumn(f"_{name}_f", pos - i0))
    counts = (df.where(v.isNotNull()).groupBy(*by, value_col)
              .agg(F.count(F.lit(1)).alias("_n")))
    counts = running_sums_below(counts, by, value_col, ["_n"])
    lo, hi = F.col("_n_below"), F.col("_n_below") + F.col("_n")
    picks = []
    for name in names:
        for part in ("i0", "i1"):
            idx = F.col(f"_{name}_{part}")
            picks.append(F.max(F.when((lo <= idx) & (idx < hi), v)).alias(f"_{name}_{part}_v"))
    found = (counts.join(targets, list(by))
             .groupBy(*by, *[f"_{name}_f" for name in names]).agg(*picks))
    quant = found.select(*by, *[
        (F.col(f"_{name}_i0_v")
         + F.col(f"_{name}_f") * (F.col(f"_{name}_i1_v") - F.col(f"_{name}_i0_v"))).alias(name)
        for name in names])
    out = stats.join(quant, list(by), "left") if by else stats.join(quant, how="left")
    return out.select(*by, "n", "mean", "std", "min", *names, "max")
