"""Keep per-category support ticket counts current as tickets arrive.

A streaming aggregation keyed by the stored category (NULL its own group)
keeps one counter per category in the checkpointed state store; after each
micro-batch the complete (small) result is written as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise import schemas
from churnwise.streaming.sinks import latest, start, write_version


def run_ticket_count_stream(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    tickets = (
        spark.readStream.schema(schemas.SUPPORT_TICKETS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    counts = tickets.groupBy("category").agg(F.count(F.lit(1)).alias("ticket_count"))
    query = start(
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_version(df.repartition(1), result_dir, batch_id)),
        checkpoint_dir,
        trigger,
    )
    return query


def ticket_count_result(spark: SparkSession, result_dir: str) -> DataFrame:
    result = latest(spark, result_dir)
    if result is None:
        return spark.createDataFrame([], "category string, ticket_count bigint")
    return result.select("category", "ticket_count")
