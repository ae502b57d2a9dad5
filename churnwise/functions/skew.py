"""Joins of a large fact table to a keyed dimension when a few keys are hot.

Revenue and ticket logs are heavily skewed: one enterprise account can hold a
large share of all rows.  A shuffle join sends every row of a key to one task,
so a hot key becomes one straggler that may not fit in memory.

``keyed_join`` first counts rows per key (a column-pruned, map-side combined
aggregation), keeps the keys whose share of rows reaches ``hot_share`` (by
default what an average shuffle partition holds, so at most as many keys as
there are partitions), and splits the fact table in two:

* hot rows join a broadcast of the matching dimension rows (a copy of at most
  ``1 / hot_share`` rows), so they stay spread over their original partitions;
* all other rows take the ordinary shuffle or broadcast join Catalyst picks.

The union is the same multiset of rows the plain join returns.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_share(spark: SparkSession) -> float:
    """The share of all rows that an average shuffle partition holds, at most 1%."""
    return min(0.01, 1.0 / int(spark.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(fact: DataFrame, key: str, hot_share: float | None = None) -> list:
    """Keys holding at least ``hot_share`` of the rows with a non-NULL key.

    The key column is scanned once: the per-key counts are kept while the
    total and the hot keys are read from them.
    """
    hot_share = hot_share or partition_share(fact.sparkSession)
    counts = (
        fact.select(key).where(F.col(key).isNotNull()).groupBy(key).count().persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        total = counts.agg(F.sum("count")).collect()[0][0] or 0
        if total == 0:
            return []
        threshold = max(1, math.ceil(hot_share * total))
        limit = max(1, int(math.floor(1.0 / hot_share)))
        rows = (
            counts.where(F.col("count") >= threshold)
            .orderBy(F.desc("count"), key)
            .limit(limit)
            .collect()
        )
        return [r[key] for r in rows]
    finally:
        counts.unpersist()


def keyed_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` (unique in ``dim``), splitting hot keys.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` or ``left_anti``; the
    fact table is always the left side.
    """
    hot = hot_keys(fact, key, hot_share)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_dim = dim.where(is_hot)
    hot_part = fact.where(is_hot).join(F.broadcast(hot_dim), key, how)
    cold_part = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
