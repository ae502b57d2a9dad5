"""Session helpers: where jobs put intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: under the shared checkpoint
    folder, or under the session's warehouse folder when none is set."""
    base = shared_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/churnwise/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a reused frame's lineage with a reliable checkpoint when the
    session has a checkpoint folder, else keep it cached (recomputable)."""
    if shared_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()
