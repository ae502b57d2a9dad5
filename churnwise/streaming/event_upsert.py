"""Merge arriving revenue events into the current-event table as a stream.

Each micro-batch is merged under its batch id, and a merge is idempotent per
id, so a batch replayed after a failure changes nothing and a restart resumes
from the checkpoint without loss or double application.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from churnwise import schemas
from churnwise.sources.event_store import CurrentEventTable
from churnwise.streaming.sinks import start


def run_event_upsert_stream(
    spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str, files_per_batch: int = 1,
    trigger: dict | None = None,
) -> CurrentEventTable:
    table = CurrentEventTable(spark, table_root)
    events = (
        spark.readStream.schema(schemas.REVENUE_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    start(
        events.writeStream.foreachBatch(lambda batch, batch_id: table.merge_batch(batch, batch_id)),
        checkpoint_dir,
        trigger,
    )
    return table
