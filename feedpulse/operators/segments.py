"""High/low CTR segments of experiment units: profile, cross-tabs and moves between two periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.labels import ctr_segment, is_like, is_view, ratio
from feedpulse.functions.timecols import ts_lit
from feedpulse.sources.stage import materialize

ALL = "All"


def with_segment(units: DataFrame, threshold: float = 0.2) -> DataFrame:
    return units.withColumn("segment", ctr_segment(F.col("ctr"), threshold))


def segment_profile(units: DataFrame, threshold: float = 0.2,
                    measures: Sequence[str] = ("likes", "views", "ctr", "age", "gender")) -> DataFrame:
    """Per segment: n_units and the mean of each measure, NULLs skipped."""
    return (with_segment(units, threshold).groupBy("segment")
            .agg(F.count(F.lit(1)).alias("n_units"),
                 *[F.avg(F.col(m).cast("double")).alias(m) for m in measures]))


def segment_crosstab(units: DataFrame, attributes: Sequence[str] = ("os", "source", "country"),
                     threshold: float = 0.2) -> DataFrame:
    """Unit counts by segment and attribute value, zero-filled, with 'All' margins.

    Units whose attribute is NULL are left out of that attribute's table. One
    row per (attribute, segment or All, value or All).
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes]))
    counts = materialize(with_segment(units, threshold).select("segment", pairs.alias("pair"))
                         .select("pair.attribute", "segment", "pair.value").where(F.col("value").isNotNull())
                         .groupBy("attribute", "segment", "value").agg(F.count(F.lit(1)).alias("n")))
    cells = (counts.cube("attribute", "segment", "value")
             .agg(F.sum("n").alias("n_units"), F.grouping_id().alias("_gid"))
             .where(F.col("attribute").isNotNull() & (F.col("_gid") < 4))
             .select("attribute",
                     F.coalesce("segment", F.lit(ALL)).alias("segment"),
                     F.coalesce("value", F.lit(ALL)).alias("value"), "n_units"))
    # Zero-fill: every present segment (plus All) against every present value (plus All).
    segs = (cells.where(F.col("value") == ALL).groupBy("attribute")
            .agg(F.collect_set("segment").alias("_segs")))
    values = cells.select("attribute", "value").distinct()
    grid = values.join(segs, "attribute").select(
        "attribute", F.explode("_segs").alias("segment"), "value")
    return (grid.join(cells, ["attribute", "segment", "value"], "left")
            .select("attribute", "segment", "value",
                    F.coalesce("n_units", F.lit(0)).cast("long").alias("n_units")))


def segment_moves(rows: DataFrame, start, attributes: Sequence[str] = ("os", "source", "country"),
                  threshold: float = 0.2) -> DataFrame:
    """How many users of each arm moved between CTR segments from before ``start`` to after it.

    ``rows`` are feed rows of both periods; those before ``start`` count whatever their arm.
    Segments are ``high_ctr``, ``low_ctr`` and ``no_views``. Users are counted as a whole
    (variable ``all``) and once under each value of an attribute that their rows since ``start``
    have. Columns: exp_group, variable, value, segment_before, segment, n_users, mean_views.
    """
    since = F.col("time") >= ts_lit(start)
    arm = F.when(since, F.col("exp_group")).alias("exp_group")
    counts = (rows.groupBy("user_id", arm, *(F.when(since, F.col(a)).alias(a) for a in attributes))
              .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")))
    # From here on a user's few rows stay together: both steps below use this one shuffle.
    periods = (counts.repartition("user_id").groupBy("user_id", "exp_group")
               .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"),
                    *(F.collect_set(a).alias(a) for a in attributes))
               .withColumn("segment", F.when(F.col("views") == 0, F.lit("no_views"))
                           .otherwise(ctr_segment(ratio(F.col("likes"), F.col("views")), threshold))))
    before = F.max(F.when(F.col("exp_group").isNull(), F.col("segment"))).over(Window.partitionBy("user_id"))
    units = periods.withColumn("segment_before", F.coalesce(before, F.lit("no_views"))).where("exp_group IS NOT NULL")

    def counted_under(variable: str, values: F.Column) -> F.Column:
        return F.transform(values, lambda value: F.struct(F.lit(variable).alias("variable"), value.alias("value")))

    groups = F.concat(counted_under("all", F.array(F.lit("all"))), *(counted_under(a, F.col(a)) for a in attributes))
    return (units.select("exp_group", "segment_before", "segment", "views", F.inline(groups))
            .groupBy("exp_group", "variable", "value", "segment_before", "segment")
            .agg(F.count(F.lit(1)).alias("n_users"), F.avg("views").alias("mean_views")))
