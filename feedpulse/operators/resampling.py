"""Resampling on Spark: Poisson bootstrap and A/A resampled t-tests.

Draws are hashes of their coordinates (seed, arm, user, replicate, ...), so
results do not depend on partitioning or on executor retries.

The bootstrap draws once per replicate for all units of an arm with equal likes
and views. Each task adds up its draws as arrays, so only (arm, replicate)
partial sums cross the network.

The A/A simulation indexes each arm's units densely (distributed, see
:func:`feedpulse.operators.ranks.dense_index`), generates (iteration, draw)
rows per arm, hashes each draw to a unit index and joins to fetch the value.
The join is an equi-join on one packed long key (pool code, idx). Spark's size estimate of the
generated draws is far too low (it would broadcast them), so the strategy is
chosen from a measured bound instead: the pools' row count is read from a
tiny aggregate, and the unit table is broadcast only when it has at most
``BROADCAST_MAX_UNITS`` rows; beyond that both sides are shuffled on the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.draws import index_below, poisson1_quantile, uniform
from feedpulse.functions.labels import ratio
from feedpulse.operators.ranks import dense_index
from feedpulse.operators.significance import welch_from_sums
from feedpulse.sources.stage import materialize

ARM = "exp_group"

# Largest unit pool broadcast to the draws: about 40 MB of (metric, arm, idx, value).
BROADCAST_MAX_UNITS = 1_000_000


def weighted_sums(units: DataFrame, replicates: int = 5000, seed: int = 42,
                  spread_partitions: int | None = None) -> DataFrame:
    """Per arm and replicate: sum(w * likes) and sum(w * views), w ~ Poisson(1) per unit.

    The weights of m units with equal likes and views only count as their sum, which is a
    Poisson(m) draw. So each distinct (likes, views) of an arm takes one draw per replicate,
    and the work grows with the distinct counts, not with the users.
    """
    groups = units.groupBy(ARM, "likes", "views").agg(F.count(F.lit(1)).alias("n"))
    if spread_partitions:
        groups = groups.repartition(spread_partitions, ARM, "likes", "views")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for arm, likes, views, n in zip(*(column.to_pylist() for column in batch.columns)):
                weights = np.random.default_rng([seed, arm, likes, views]).poisson(n, replicates)
                total = sums.setdefault(arm, np.zeros((2, replicates), np.int64))
                total += np.outer((likes, views), weights)
        for arm, (likes, views) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(replicates, arm, np.int32)), pa.array(np.arange(1, replicates + 1)),
                 pa.array(likes), pa.array(views)], [ARM, "replicate", "likes", "views"])

    return (groups.mapInArrow(draw, f"{ARM} int, replicate long, likes long, views long")
            .groupBy(ARM, "replicate").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views")))


def poisson_bootstrap(units: DataFrame, replicates: int = 5000, seed: int = 42,
                      spread_partitions: int | None = None) -> DataFrame:
    """Per arm and replicate: ctr = sum(w * likes) / sum(w * views), w ~ Poisson(1) per unit."""
    return weighted_sums(units, replicates, seed, spread_partitions).select(
        ARM, "replicate", ratio(F.col("likes"), F.col("views")).alias("ctr"))


def bootstrap_weight_totals(units: DataFrame, replicates: int = 5000, seed: int = 42,
                            spread_partitions: int | None = None) -> DataFrame:
    """Per unit: the sum of one Poisson(1) weight per replicate, added up inside its row."""
    if spread_partitions:
        units = units.repartition(spread_partitions, "user_id")
    draws = F.transform(F.sequence(F.lit(1), F.lit(replicates)),
                        lambda r: uniform(F.lit(seed), F.col(ARM), F.col("user_id"), r))
    return units.select("user_id", ARM, F.aggregate(
        draws, F.lit(0).cast("long"), lambda total, u: total + poisson1_quantile(u)).alias("total_weight"))


def replicate_differences(replicates: DataFrame, treatment: int, control: int) -> DataFrame:
    """``(replicate, diff)``: treatment minus control ctr; NULL where an arm has none."""
    return (replicates.groupBy("replicate")
            .agg((F.max(F.when(F.col(ARM) == treatment, F.col("ctr")))
                  - F.max(F.when(F.col(ARM) == control, F.col("ctr")))).alias("diff")))


def bootstrap_difference(replicates: DataFrame, treatment: int, control: int) -> DataFrame:
    """Summary of treatment-minus-control ctr per replicate: mean, 95% interval, share below 0.

    ``replicates`` has one row per arm and replicate, a bounded table.
    """
    d = replicate_differences(replicates, treatment, control).withColumnRenamed("diff", "d")
    return d.agg(F.count(F.lit(1)).alias("replicates"),
                 F.avg("d").alias("mean_diff"),
                 F.percentile("d", 0.025).alias("q025"),
                 F.percentile("d", 0.975).alias("q975"),
                 F.try_divide(F.count_if(F.col("d") < 0), F.count("d")).alias("share_below_zero"))


def aa_pvalues(samples: DataFrame, iterations: int = 100_000, sample_size: int = 500,
               seed: int = 42, treatment: int | None = None, control: int | None = None,
               spread_partitions: int | None = None) -> DataFrame:
    """Resampled Welch t-tests between two arms, per metric and iteration.

    ``samples`` holds (metric, exp_group, user_id, value) with non-NULL values
    only: the pools to draw from. Each iteration draws ``sample_size`` values
    with replacement from each arm, uniformly and independently.
    Returns (metric, iteration, p_value).

    Each (metric, arm) pool gets a small code ``_p`` and its units a dense
    index, packed into one long key ``_p * 2^32 + idx``, so the draw-to-value
    join is a hash join on a single long. Draws are spread by iteration, which
    also clusters both aggregations below (no further shuffle).
    """
    metric_codes = (samples.select("metric").distinct()
                    .withColumn("_m", F.dense_rank().over(Window.orderBy("metric"))))
    coded = materialize(samples.join(F.broadcast(metric_codes), "metric")
                        .select("_m", ARM, "user_id", "value"))
    # One row per (metric, arm): a table bounded by metrics x arms.
    sizes = (coded.groupBy("_m", ARM).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_p", F.dense_rank().over(Window.orderBy("_m", ARM)).cast("long")))
    shift = F.lit(1 << 32)
    draws = sizes.select("_p", "_m", ARM, "_n", F.explode(F.sequence(
        F.lit(1).cast("long"), F.lit(iterations).cast("long"))).alias("iteration"))
    if spread_partitions:
        draws = draws.repartition(spread_partitions, "iteration")
    draws = (draws
             .withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(sample_size - 1))))
             .select("_p", "iteration",
                     (F.col("_p") * shift
                      + index_below(F.col("_n"), F.lit(seed), F.col("_m"), F.col(ARM),
                                    F.col("iteration"), F.col("_j"))).alias("_k")))
    pool = (dense_index(coded, ["_m", ARM], "user_id")
            .join(F.broadcast(sizes.select("_m", ARM, "_p")), ["_m", ARM])
            .select((F.col("_p") * shift + F.col("idx")).alias("_k"), "value"))
    n_units = sizes.agg(F.sum("_n")).first()[0] or 0
    pool = F.broadcast(pool) if n_units <= BROADCAST_MAX_UNITS else pool.hint("shuffle_hash")
    v = F.col("value")
    per_arm = (draws.join(pool, "_k").groupBy("_p", "iteration")
               .agg(F.count(F.lit(1)).alias("_c"), F.sum(v).alias("_s"), F.sum(v * v).alias("_q"))
               .join(F.broadcast(sizes.select("_p", "_m", ARM)), "_p"))
    is_t, is_c = F.col(ARM) == F.lit(treatment), F.col(ARM) == F.lit(control)

    def pick(cond, col):
        return F.sum(F.when(cond, F.col(col)))

    sums = per_arm.groupBy("_m", "iteration").agg(
        F.coalesce(pick(is_t, "_c"), F.lit(0)).alias("n_t"), pick(is_t, "_s").alias("s_t"),
        pick(is_t, "_q").alias("q_t"),
        F.coalesce(pick(is_c, "_c"), F.lit(0)).alias("n_c"), pick(is_c, "_s").alias("s_c"),
        pick(is_c, "_q").alias("q_c"))
    tested = welch_from_sums(sums).join(F.broadcast(metric_codes), "_m")
    return tested.select("metric", "iteration", "p_value")
