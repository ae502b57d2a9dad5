"""Keep the monthly recurring revenue trend current as revenue events arrive.

Every event counts once, at its latest recording so far.  Each micro-batch is
reduced to one row per event and joined to what was stored for just these
events.  Recordings that are newer are stored in turn, and the monthly totals
change by the difference; re-deliveries and older recordings change nothing.
Late rows are never dropped, as any correction may arrive at any time.

The recordings are part of the checkpoint, in one folder per micro-batch.  A
batch reads only the folders of those before it and overwrites its own, so it
can run again after a failure without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise import schemas
from churnwise.operators.revenue import current_rows
from churnwise.streaming.sinks import before, latest, read_if_written, start, write_version

RECORDING = ["event_month", "mrr", "recorded_at"]


def _newer_recordings(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``arrived`` (one per event) that replace what is ``stored`` for
    their event, which ``was`` holds, or that are its first."""
    touched = arrived.select(F.col("event_id").alias("_touched"))
    known = current_rows(stored.join(touched, F.col("event_id").eqNullSafe(F.col("_touched")), "left_semi"))
    known = known.select(F.col("event_id").alias("_known"), F.struct(*RECORDING).alias("was"))
    was = F.col("was.recorded_at")
    newer = F.col("was").isNull() | (F.col("recorded_at") > was) | (was.isNull() & F.col("recorded_at").isNotNull())
    return arrived.join(known, F.col("event_id").eqNullSafe(F.col("_known")), "left").where(newer).drop("_known")


def _differences(changed: DataFrame) -> DataFrame:
    """By how much ``changed`` recordings move each month's totals."""
    came = changed.select("event_month", "mrr", F.lit(1).alias("sign"))
    went = changed.where(F.col("was").isNotNull()).select("was.event_month", "was.mrr", F.lit(-1).alias("sign"))
    return came.unionByName(went).select(
        "event_month",
        F.col("sign").cast("long").alias("rows"),
        F.when(F.col("mrr").isNull(), 0).otherwise(F.col("sign")).cast("long").alias("amount_rows"),
        F.coalesce(F.when(F.col("sign") > 0, F.col("mrr")).otherwise(-F.col("mrr")), F.lit(0)).cast("decimal(28,2)").alias("total"),
    )


def _merge_into(result_dir: str, recordings_dir: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = current_rows(batch).persist()
        stored = read_if_written(spark, recordings_dir) if batch_id else None
        if stored is None:
            stored = arrived.limit(0)
        else:
            stored = stored.where(F.col("version") < batch_id).select("event_id", *RECORDING)
        own = f"{recordings_dir}/version={int(batch_id)}"
        _newer_recordings(arrived, stored).sortWithinPartitions("event_id").write.mode("overwrite").parquet(own)
        arrived.unpersist()

        totals = _differences(spark.read.parquet(own))
        previous = before(batch, result_dir, batch_id)
        if previous is not None:
            totals = previous.unionByName(totals)
        sums = [F.sum(c).cast(kind).alias(c) for c, kind in (("rows", "long"), ("amount_rows", "long"), ("total", "decimal(28,2)"))]
        write_version(totals.groupBy("event_month").agg(*sums).repartition(1), result_dir, batch_id)

    return merge


def run_mrr_trend_stream(
    spark: SparkSession,
    source_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Process every file now in ``source_dir`` and stop (available-now), or keep
    running with a ``trigger``."""
    events = (
        spark.readStream.schema(schemas.REVENUE_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .select("event_id", *RECORDING)
    )
    merge = _merge_into(result_dir, f"{checkpoint_dir.rstrip('/')}/recordings")
    return start(events.writeStream.foreachBatch(merge), checkpoint_dir, trigger)


def mrr_trend_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current trend: exact MRR per stored month string, NULL when every
    current row of the month lacks an amount."""
    totals = latest(spark, result_dir)
    if totals is None:
        return spark.createDataFrame([], "event_month string, total_mrr decimal(28,2)")
    return (
        totals.where(F.col("rows") > 0)
        .select("event_month", F.when(F.col("amount_rows") > 0, F.col("total")).alias("total_mrr"))
        .orderBy(F.asc_nulls_first("event_month"))
    )
