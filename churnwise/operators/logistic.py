"""Weighted, L2-penalised logistic regression on standardised inputs.

The model minimises ``C * sum(w * logloss) + 0.5 * sum(b_j^2)`` (intercept
unpenalised) over z-scored inputs, with balanced class weights.  In
``pyspark.ml`` terms that is ``regParam = 1 / (C * sum(w))``, no elastic net
and ``standardization=False`` because the inputs are already z-scored.

Standardisation uses the population standard deviation of the training rows
(a constant input scales by 1, to zeros).  It is held as a ``SQLTransformer``
stage, so the fitted scaling and the model save and load together as one
``PipelineModel`` and score new rows identically.

Only aggregates reach the driver: ten means and deviations, two class
counts and eleven coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.features import KEY, LABEL, LOGISTIC_FEATURES


@dataclass
class Scaler:
    features: list
    means: list
    stds: list

    @property
    def scales(self) -> list:
        return [s if s else 1.0 for s in self.stds]

    def statement(self) -> str:
        terms = ", ".join(
            f"(CAST({f} AS DOUBLE) - ({m!r})) / ({s!r}) AS z_{f}"
            for f, m, s in zip(self.features, self.means, self.scales)
        )
        return f"SELECT *, {terms} FROM __THIS__"

    def transformer(self) -> SQLTransformer:
        return SQLTransformer(statement=self.statement())


def fit_scaler(train: DataFrame, features=LOGISTIC_FEATURES) -> Scaler:
    """Mean and population deviation of each input over the training rows."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    row = train.agg(*aggs).collect()[0]
    return Scaler(
        list(features),
        [float(row[f"m_{f}"]) for f in features],
        [float(row[f"s_{f}"]) for f in features],
    )


def scaler_table(scaler: Scaler, spark) -> DataFrame:
    rows = [
        (f, i + 1, m, s, sc)
        for i, (f, m, s, sc) in enumerate(zip(scaler.features, scaler.means, scaler.stds, scaler.scales))
    ]
    return spark.createDataFrame(
        rows, "feature string, position int, mean double, std double, scale double"
    )


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights ``all rows / (2 * class rows)`` per class present."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    total = F.sum("train_rows").over(Window.partitionBy())  # two rows at most
    return counts.select(
        label, "train_rows", (total / (F.lit(2.0) * F.col("train_rows"))).alias("weight")
    )


@dataclass
class LogisticFit:
    scaler: Scaler
    model: PipelineModel
    weights: dict
    train_rows: int
    features: list

    @property
    def lr(self):
        return self.model.stages[-1]

    @property
    def coefficients(self) -> list:
        return [float(x) for x in self.lr.coefficients]

    @property
    def intercept(self) -> float:
        return float(self.lr.intercept)


def fit_logistic(
    train: DataFrame,
    features=LOGISTIC_FEATURES,
    label: str = LABEL,
    C: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> LogisticFit:
    """Fit scaler and model on the training rows."""
    scaler = fit_scaler(train, features)
    counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    weights = {c: n / (2.0 * k) for c, k in counts.items()}
    weight = F.lit(0.0)
    for c, w in weights.items():
        weight = F.when(F.col(label) == c, F.lit(w)).otherwise(weight)
    assembler = VectorAssembler(
        inputCols=[f"z_{f}" for f in features], outputCol="features", handleInvalid="error"
    )
    scaled = assembler.transform(scaler.transformer().transform(train)).select(
        "features", F.col(label).cast("double").alias("label"), weight.alias("weight")
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=1.0 / (C * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    lr_model = lr.fit(scaled)
    model = PipelineModel(stages=[scaler.transformer(), assembler, lr_model])
    return LogisticFit(scaler, model, weights, n, list(features))


def coefficient_table(fit: LogisticFit, spark) -> DataFrame:
    rows = [("intercept", 0, fit.intercept)] + [
        (f, i + 1, c) for i, (f, c) in enumerate(zip(fit.features, fit.coefficients))
    ]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def churn_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of churn, unrounded) using a fitted pipeline."""
    scored = model.transform(df)
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "prediction", *[c for c in scored.columns if c.startswith("z_")]
    )


def test_predictions(fit: LogisticFit, test: DataFrame) -> DataFrame:
    """Class (``p > 0.5``) and churn probability of each held-out row."""
    scored = churn_probability(fit.model, test)
    return scored.select(
        KEY,
        LABEL,
        F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"),
        "probability",
    )


def scaler_sql(train_sql: str) -> str:
    """Reference SQL (DuckDB dialect) of the scaler statistics over the
    training rows selected by ``train_sql``, used by the tests."""
    parts = [
        f"SELECT '{f}' AS feature, {i + 1} AS position, avg(CAST({f} AS DOUBLE)) AS mean, "
        f"stddev_pop(CAST({f} AS DOUBLE)) AS std FROM t"
        for i, f in enumerate(LOGISTIC_FEATURES)
    ]
    return f"""
WITH t AS ({train_sql})
SELECT feature, CAST(position AS INTEGER) AS position, mean, std,
       CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale
FROM ({' UNION ALL '.join(parts)})
"""


def class_weights_sql(train_sql: str) -> str:
    return f"""
WITH t AS ({train_sql})
SELECT is_churned, CAST(count(*) AS BIGINT) AS train_rows,
       sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM t GROUP BY is_churned
"""
