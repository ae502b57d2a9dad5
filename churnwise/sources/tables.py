"""Load the input tables from a folder of Parquet files.

Each table is one Parquet dataset named after it (``customers.parquet``,
``revenue_events.parquet``, ``support_tickets.parquet``, and for questions about
subscription periods and support targets ``subscriptions.parquet`` and
``sla_targets.parquet``).  Columns are cast
to the declared schema by name, so a file with extra columns or slightly
different physical types still reads as the declared table.  Filters and
projections applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.sources.csv_io import read_csv


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one declared table from ``data_dir``."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return conform(spark.read.parquet(path), schemas.TABLES[name])


def fingerprint(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Changes whenever a file of the table is added, removed or rewritten."""
    path = os.path.join(data_dir, f"{name}.parquet")
    spark.catalog.refreshByPath(path)
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    rows = spark.read.parquet(path).groupBy(file.alias("file")).count()
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("file", "count").cast("decimal(38,0)"))).first())


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers")


def revenue_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_events")


def support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "support_tickets")


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(spark.read.parquet(os.path.join(data_dir, "subscriptions.parquet")), schemas.SUBSCRIPTIONS)


def sla_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(spark.read.parquet(os.path.join(data_dir, "sla_targets.parquet")), schemas.SLA_TARGETS)


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table export: Parquet when the path ends in ``.parquet``,
    otherwise a CSV export read by header name with the declared schema."""
    if path.rstrip("/").endswith(".parquet"):
        return conform(spark.read.parquet(path), schemas.TABLES[name])
    return read_csv(spark, path, schemas.TABLES[name])
