"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import drop, written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the ends of ``links`` (columns ``a`` and ``b``, longs).

    A component is named by its smallest node. Every round points all neighbours of a
    node to the smallest of them, first the larger ones, then the smaller ones, until
    nothing moves; rounds grow with the logarithm of the number of nodes. Only minima are
    taken per node, so one with many neighbours needs no memory of them.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct())
    stored, before = edges, None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Every edge now points down; smaller neighbours and the node itself go to the smallest.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = (edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        edges = written(edges)
        drop(stored)
        stored = edges
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
