"""Score customer records as they arrive with a saved logistic pipeline.

The pipeline (scaling and model, saved together by the logistic job) is
loaded once and applied to each micro-batch; it is never refitted.  Records
it cannot score go to a quarantine table with the names of the failing
columns.  Both outputs are written per batch id, so a replayed batch
replaces its own rows instead of adding duplicates.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise import schemas
from churnwise.operators import features, logistic, scoring
from churnwise.streaming.sinks import start


def run_scoring_stream(
    spark: SparkSession,
    source_dir: str,
    model_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    model = PipelineModel.load(model_dir)
    scored_dir = f"{output_dir.rstrip('/')}/scored"
    quarantine_dir = f"{output_dir.rstrip('/')}/quarantine"

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = features.with_features(batch)
        ok = features.logistic_eligible(enriched)
        probs = logistic.churn_probability(model, enriched.where(ok))
        scored = scoring.score_columns(probs).select(
            *scoring.PREDICTION_COLUMNS, "churn_probability_pct", "predicted_churn", "risk_band"
        )
        scored.write.mode("overwrite").parquet(f"{scored_dir}/batch_id={int(batch_id)}")
        enriched.where(~ok).select(
            "customer_id", features.missing_inputs(enriched).alias("failing_columns")
        ).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={int(batch_id)}")

    records = (
        spark.readStream.schema(schemas.CUSTOMERS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = start(
        records.writeStream.foreachBatch(score_batch),
        checkpoint_dir,
        trigger,
    )
    return query


def scored_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir.rstrip('/')}/scored").drop("batch_id")


def quarantine_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir.rstrip('/')}/quarantine").drop("batch_id")
