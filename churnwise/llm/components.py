"""Connected components of a graph that is held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize

#: Graphs of up to this many edges are kept in as many partitions as tasks run at once.
FEW_EDGES = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of
    ``edges`` (``a``, ``b``) that isn't the smallest of its component.

    Alternates two steps that hang neighbours under the smallest node they can
    see, until every edge leads to its component's smallest node.  Both steps are
    aggregations and joins, so a node with very many edges is no bottleneck.

    Every round shuffles several times, and each partition then writes files of its
    own.  A small graph dealt over many partitions would take its disk for these.
    """
    current, before = materialize(_downwards(edges)), None
    few = current.count() <= FEW_EDGES
    tasks = edges.sparkSession.sparkContext.defaultParallelism
    packed = lambda df: df.coalesce(tasks) if few else df
    current = packed(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        large = packed(_downwards(packed(large)))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = packed(large.join(least, "a"))
        current = materialize(packed(_downwards(small.select("a", F.col("least").alias("b")).union(small.select("b", "least")))))
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def _downwards(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
