"""Equal-width histograms with edges shared by all groups, zero bins included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators import ranks


def _binned(df: DataFrame, value_col: str, group_col: str, lo: F.Column, width: F.Column,
            bins: F.Column) -> F.Column:
    raw = F.floor((F.col(value_col) - lo) / width)
    return F.when(width > 0, F.least(F.greatest(raw, F.lit(0)), bins - 1)).otherwise(F.lit(0))


def auto_bin_count(df: DataFrame, value_col: str) -> DataFrame:
    """One row with ``_bins``: the automatic bin count over all non-NULL, non-NaN values.

    The larger of the Sturges count ``log2 n + 1`` and the Freedman-Diaconis count
    ``(max - min) n^(1/3) / (2 IQR)``, rounded up; Sturges alone when the IQR is 0, and a
    single bin when all values are equal. The quartiles are exact (linear interpolation),
    from :func:`feedpulse.operators.ranks.describe`.
    """
    v = F.col(value_col)
    pooled = df.where(v.isNotNull() & ~F.isnan(v)).select(F.lit(0).alias("_pool"), value_col)
    d = ranks.describe(pooled, value_col, ["_pool"])
    spread = F.col("max") - F.col("min")
    # The binary digits of n - 1 give log2 n rounded up without any rounding error.
    sturges = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1)) + 1).otherwise(1)
    iqr = F.col("q75") - F.col("q25")
    fd = F.when(iqr > 0, F.ceil(spread * F.cbrt(F.col("n").cast("double")) / (2.0 * iqr)))
    return d.select(F.when(spread > 0, F.greatest(sturges, fd)).otherwise(1).cast("int").alias("_bins"))


def equal_width_histogram(df: DataFrame, value_col: str, group_col: str,
                          bins: int | str) -> DataFrame:
    """Histogram of ``value_col`` per ``group_col`` on ``bins`` equal-width bins.

    The edges run from the minimum to the maximum non-NULL value over all
    groups; bins are half-open except the last, which also holds the maximum.
    When min equals max there is a single bin [min, max]. ``bins="auto"``
    picks the count from all groups' values with :func:`auto_bin_count`.
    One row per group and bin, zero counts included: group, bin, lo, hi, n.
    """
    v = F.col(value_col)
    valid = v.isNotNull() & ~F.isnan(v)
    vals = df.where(valid)
    per_group = df.groupBy(group_col).agg(F.min(F.when(valid, v)).alias("_gmin"),
                                          F.max(F.when(valid, v)).alias("_gmax"))
    everyone = Window.partitionBy()
    # ``per_group`` has one row per group, so the whole-table window is bounded.
    edges = (per_group
             .select(group_col,
                     F.min("_gmin").over(everyone).alias("_lo"),
                     F.max("_gmax").over(everyone).alias("_hi"))
             .where(F.col("_lo").isNotNull()))
    if bins == "auto":
        count = F.broadcast(auto_bin_count(df, value_col).withColumnRenamed("_bins", "_auto"))
        edges = edges.crossJoin(count)
    elif isinstance(bins, str):
        raise ValueError(f"bins must be a positive count or 'auto', not {bins!r}")
    else:
        edges = edges.withColumn("_auto", F.lit(int(bins)))
    edges = (edges
             .withColumn("_bins", F.when(F.col("_hi") > F.col("_lo"), F.col("_auto")).otherwise(F.lit(1)))
             .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))
             .drop("_auto"))
    return _histogram(vals, value_col, group_col, edges)


def fixed_histogram(df: DataFrame, value_col: str, group_col: str, lo: float, hi: float,
                    bins: int) -> DataFrame:
    """Histogram on fixed edges ``lo..hi`` split into ``bins`` equal bins, last bin closed.

    One pass over ``df``: counts per (group, bin) are folded into one map of at
    most ``bins`` entries per group, which is expanded into the zero-filled grid,
    so the input is evaluated once. Groups whose values are all NULL or NaN
    keep a row of zero bins.
    """
    v = F.col(value_col)
    width = (float(hi) - float(lo)) / bins
    valid = v.isNotNull() & ~F.isnan(v)
    raw = F.floor((v - F.lit(float(lo))) / F.lit(width))
    binned = F.when(valid, F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int"))
    counts = (df.groupBy(group_col, binned.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    per_group = counts.groupBy(group_col).agg(F.map_from_entries(F.collect_list(
        F.when(F.col("bin").isNotNull(), F.struct("bin", "n")))).alias("_counts"))
    last = F.col("bin") == bins - 1
    return (per_group
            .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
            .select(group_col, "bin",
                    (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("lo"),
                    F.when(last, F.lit(float(hi)))
                    .otherwise(F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
                    F.coalesce(F.try_element_at("_counts", F.col("bin")), F.lit(0))
                    .cast("long").alias("n")))


def _histogram(vals: DataFrame, value_col: str, group_col: str, edges: DataFrame) -> DataFrame:
    # ``edges`` has one row per group, so broadcasting it is bounded by the group count.
    edges = F.broadcast(edges)
    counts = (vals.join(edges, group_col)
              .withColumn("bin", _binned(vals, value_col, group_col, F.col("_lo"), F.col("_w"),
                                         F.col("_bins")).cast("int"))
              .groupBy(group_col, "bin").agg(F.count(F.lit(1)).alias("n")))
    last = F.col("bin") == F.col("_bins") - 1
    grid = (edges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)))
            .select(group_col, "bin",
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
                    F.when(last, F.col("_hi"))
                    .otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi")))
    return (grid.join(counts, [group_col, "bin"], "left")
            .select(group_col, "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
