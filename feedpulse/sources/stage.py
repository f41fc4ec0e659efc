"""Evaluating an intermediate table once when several branches of a plan read it.

Spark does not share a subplan between branches that prune it differently
(for example one branch needs likes and views, another only likes), so a
table read by many branches would be recomputed from the scan for each.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and return a table backed by the result.

    With a checkpoint folder on the session (``spark.checkpoint.dir``, shared
    storage on a cluster) this is a reliable checkpoint: the lineage is cut and
    a lost executor's blocks are re-read, not recomputed. Without one the
    result is cached in memory and on local disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
