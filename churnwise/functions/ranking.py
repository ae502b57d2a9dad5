"""Exact ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize

# ``monotonically_increasing_id`` counts rows in the lower 33 bits of an id and
# partitions in those above.
_ROW_BITS = 33


def global_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with the position of each row, from 1, in the given total ``order``.

    Rows are dealt to tasks by ranges of the order and sorted there.  The sizes of
    the ranges, one number per partition, then tell where each begins.  Rows that
    are equal in all of ``order`` land in one task, so end it with a unique column.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    # Another run could cut the ranges elsewhere, so both uses below need the same one.
    placed = materialize(placed.withColumn("_range", F.shiftright("_place", _ROW_BITS)))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + within + 1).drop("_place", "_range", "_start")
