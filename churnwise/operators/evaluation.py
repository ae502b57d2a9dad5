"""Holdout evaluation of a binary churn classifier (churn is positive).

All metrics come from one aggregation over the prediction table; the exact
AUC is the Mann-Whitney statistic computed by Spark's distributed evaluator
with ``numBins=0`` (no down-sampling of the curve), which ranks tied scores
as one half.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.ranking import global_rank
from churnwise.operators.features import KEY, LABEL

CELLS = [(0, 0, "TN"), (0, 1, "FP"), (1, 0, "FN"), (1, 1, "TP")]


def confusion_matrix(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Four rows (TN, FP, FN, TP), each with its count and share of test rows
    (half-to-even to 1 place); empty cells report 0."""
    spark = pred.sparkSession
    grid = spark.createDataFrame(CELLS, "actual int, predicted int, cell string")
    counts = pred.groupBy(
        F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))
    # The total is summed over the four aggregated cells, never over rows.
    joined = grid.join(counts, ["actual", "predicted"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    total = F.sum(n).over(Window.partitionBy())
    return joined.select(
        "actual",
        "predicted",
        "cell",
        n.alias("n"),
        F.bround(F.try_divide(n.cast("double") * F.lit(100.0), total.cast("double")), 1).alias("pct"),
    ).orderBy("actual", "predicted")


def classification_metrics(
    pred: DataFrame, label: str = LABEL, prediction: str = "prediction"
) -> DataFrame:
    """Accuracy, precision, recall and F1 of the churn class; 0 on a zero
    denominator."""
    y, p = F.col(label), F.col(prediction)
    counts = pred.agg(
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return counts.select(
        ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def auc_value(pred: DataFrame, label: str = LABEL, score: str = "probability"):
    """Exact ROC AUC, or None when a class is absent."""
    classes = {r[0] for r in pred.select(label).distinct().collect()}
    if not {0, 1} <= classes:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    data = pred.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(evaluator.evaluate(data))


def roc_auc(pred: DataFrame, label: str = LABEL, score: str = "probability") -> DataFrame:
    spark = pred.sparkSession
    return spark.createDataFrame([(auc_value(pred, label, score),)], "auc double")


def model_performance(pred: DataFrame, label: str = LABEL) -> DataFrame:
    """Five report rows, each score rounded half to even to 4 places."""
    metrics = classification_metrics(pred, label)
    auc = auc_value(pred, label)
    return metrics.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.bround(F.col(c), 4).alias("value"))
                    for name, c in [
                        ("Accuracy", "accuracy"),
                        ("Precision", "precision"),
                        ("Recall", "recall"),
                        ("F1 Score", "f1"),
                    ]
                ],
                F.struct(
                    F.lit("AUC-ROC").alias("metric"),
                    F.bround(F.lit(auc).cast("double"), 4).alias("value"),
                ),
            )
        ).alias("m")
    ).select("m.metric", "m.value")


def feature_importance(coefficients: DataFrame) -> DataFrame:
    """Inputs ranked by |standardised coefficient|, with the direction of
    their effect on churn risk."""
    c = F.col("coefficient")
    return (
        coefficients.where(F.col("term") != "intercept")
        .select(
            F.col("term").alias("feature"),
            c.alias("coefficient"),
            F.abs(c).alias("abs_impact"),
            F.when(c > 0, "Increases churn risk").otherwise("Reduces churn risk").alias("direction"),
        )
        .orderBy(F.desc("abs_impact"))
    )


def gains_table(pred: DataFrame, groups: int = 10, label: str = LABEL, score: str = "probability") -> DataFrame:
    """What contacting the riskiest customers first would catch, per decile.

    Decile 1 holds the highest scores, ties in order of the key.  ``captured`` is
    the share of all churners in this or a riskier decile, NULL without churners.
    Only the ten rows of deciles are summed up in order.
    """
    ranked = global_rank(pred, F.desc(score), F.asc(KEY))
    total = ranked.agg(F.count("*")).scalar()
    deciles = ranked.groupBy(F.ceil(F.col("rank") * groups / total).cast("int").alias("decile")).agg(
        F.count("*").alias("customers"), F.count_if(F.col(label) == 1).alias("churners"), F.avg(score).alias("mean_probability")
    )
    so_far = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    captured = F.try_divide(F.sum("churners").over(so_far), F.sum("churners").over(Window.partitionBy()))
    return deciles.withColumn("captured", captured).orderBy("decile")


def holdout_accuracy(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """How many held-out customers are classified correctly; the share is NULL
    without any."""
    counts = pred.agg(F.count("*").alias("test_rows"), F.count_if(F.col(prediction) == F.col(label)).alias("correct_rows"))
    return counts.withColumn("accuracy", F.try_divide("correct_rows", "test_rows"))
