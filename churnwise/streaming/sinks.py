"""Versioned result tables written from ``foreachBatch``.

Version ``k`` of a result is written by micro-batch ``k`` to its own folder
(overwritten if the batch runs again), under the id of its query.  A query that
starts with a new checkpoint has a new id, so it never continues or shows what
an older one left.  Result tables here are small (one row per month or category).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _run(df: DataFrame) -> str:
    """The id of the running query, which its checkpoint keeps over restarts."""
    return df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "manual"


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/run={_run(df)}/version={int(batch_id)}")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table in ``path``; None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The highest version of the run that wrote last; None when there is none."""
    runs = read_if_written(spark, root)
    if runs is None:
        return None
    top = runs.groupBy("run").agg(F.max("_metadata.file_modification_time").alias("at"), F.max("version").alias("version"))
    top = top.orderBy(F.desc("at")).first()
    return None if top is None else spark.read.parquet(f"{root.rstrip('/')}/run={top['run']}/version={top['version']}")


def before(batch: DataFrame, root: str, batch_id: int) -> DataFrame | None:
    """What the micro-batch before ``batch`` wrote in the same run; None for the
    first.  Executed micro-batches have consecutive ids."""
    return read_if_written(batch.sparkSession, f"{root.rstrip('/')}/run={_run(batch)}/version={int(batch_id) - 1}") if batch_id else None


def run_to_end(query) -> None:
    """Wait for an available-now query to drain its source, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(writer, checkpoint_dir: str, trigger: dict | None = None):
    """Start a stream writer with its checkpoint.

    With no ``trigger`` the query processes what has arrived and stops
    (available-now) and this call waits for it; with e.g.
    ``{"processingTime": "1 minute"}`` it keeps running and the running query
    is returned for the caller to manage.
    """
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        run_to_end(query)
    return query
