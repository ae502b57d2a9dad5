"""Keep cohort retention counts current as revenue events arrive.

Each event is reduced to its (customer, revenue month) pair and streamed
through a de-duplication whose state holds every pair seen so far; only new
pairs are joined to the fixed customer table (so a hot account contributes
a few rows, not all its events) and counted per (cohort month, offset).
No watermark is set: late rows always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise import schemas
from churnwise.functions.months import date_month_index, month_index
from churnwise.streaming.sinks import latest, start, write_version


def run_cohort_stream(
    spark: SparkSession,
    source_dir: str,
    customers: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    pairs = (
        spark.readStream.schema(schemas.REVENUE_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .select("customer_id", month_index("event_month").alias("event_idx"))
        .dropDuplicates(["customer_id", "event_idx"])
    )
    cohorts = customers.select(
        "customer_id",
        F.date_format("signup_date", "yyyy-MM").alias("cohort_month"),
        date_month_index("signup_date").alias("signup_idx"),
    )
    counts = (
        pairs.join(cohorts, "customer_id", "inner")
        .select("cohort_month", (F.col("event_idx") - F.col("signup_idx")).cast("int").alias("month_number"))
        .groupBy("cohort_month", "month_number")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    query = start(
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_version(df.repartition(1), result_dir, batch_id)),
        checkpoint_dir,
        trigger,
    )
    return query


def cohort_stream_result(spark: SparkSession, result_dir: str) -> DataFrame:
    result = latest(spark, result_dir)
    if result is None:
        return spark.createDataFrame([], "cohort_month string, month_number int, active_users bigint")
    return result.select("cohort_month", "month_number", "active_users").orderBy(
        "cohort_month", F.asc_nulls_first("month_number")
    )
