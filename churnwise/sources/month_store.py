"""Store the revenue event log partitioned by revenue month.

Readers that filter on a month then read only that month's folder (partition
pruning).  Rows whose month is NULL or malformed all go to one partition
whose month value is NULL, so a bad value never creates a stray folder and
the stored rows equal the input rows.  Re-running replaces the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.months import valid_month

PARTITION_COLUMN = "valid_month"


def write_month_store(revenue_events: DataFrame, path: str) -> None:
    """Write every row unchanged, partitioned by its valid month.

    Rows are range-partitioned by (month, event_id) before writing: each task
    covers a contiguous slice and writes one or two month folders, and a
    month larger than a task is split across several tasks instead of
    landing in one.
    """
    keyed = revenue_events.withColumn(PARTITION_COLUMN, valid_month("event_month"))
    (
        keyed.repartitionByRange(PARTITION_COLUMN, "event_id")
        .write.mode("overwrite")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_month_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with their original columns."""
    return spark.read.parquet(path).drop(PARTITION_COLUMN)


def partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Rows per stored partition; the NULL month holds invalid months."""
    return (
        spark.read.parquet(path)
        .groupBy(F.col(PARTITION_COLUMN).cast("string").alias("event_month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
