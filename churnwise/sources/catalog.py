"""Load CSV exports into named catalog tables.

Each export is read by header name with its declared schema; rows with a
value that does not parse to its type are rejected and kept out of the
stored table.  Tables are replaced on every load, so loading twice gives the
same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.sources.csv_io import read_csv_checked

NAMESPACE = "saas_analytics"


def load_catalog(
    spark: SparkSession,
    exports: dict,
    namespace: str = NAMESPACE,
    rejects_dir: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Store each export ``{table_name: csv_path}`` as ``namespace.table_name``.

    Returns one row per table: ``table_name, row_count, rejected_count``.
    When ``rejects_dir`` is given, rejected rows are written there per table
    with the names of the columns that failed to parse.  With ``location``
    the tables are external tables stored under that folder; otherwise they
    are managed tables in the session's warehouse.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")

    def load(item):
        name, path = item
        # Parse the export once; the table, the rejects and both counts reuse it.
        checked = read_csv_checked(spark, path, schemas.TABLES[name]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = checked.where(F.size("_rejected") == 0).drop("_rejected")
            save_table(good, f"{namespace}.{name}", location and f"{location.rstrip('/')}/{name}")
            bad = checked.where(F.size("_rejected") > 0)
            if rejects_dir:
                bad.write.mode("overwrite").parquet(f"{rejects_dir.rstrip('/')}/{name}")
            return name, spark.table(f"{namespace}.{name}").count(), bad.count()
        finally:
            checked.unpersist()

    # Tables load independently, so their jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(exports))) as pool:
        results = list(pool.map(load, exports.items()))
    return spark.createDataFrame(results, "table_name string, row_count bigint, rejected_count bigint")


def save_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Create or replace ``table``; stored at ``path`` when given."""
    writer = df.write.mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def use_namespace(spark: SparkSession, namespace: str = NAMESPACE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.catalog.setCurrentDatabase(namespace)


def catalog_tables(spark: SparkSession, namespace: str = NAMESPACE) -> dict:
    """The three stored tables by name; an error names those that are missing."""
    missing = [f"{namespace}.{name}" for name in schemas.TABLES if not spark.catalog.tableExists(f"{namespace}.{name}")]
    if missing:
        raise ValueError(f"tables not found in the catalog: {', '.join(missing)}")
    return {name: spark.table(f"{namespace}.{name}") for name in schemas.TABLES}
