"""Churn-model analyses as ``query(spark, data_dir) -> DataFrame``.

All logistic queries share one split, one scaler and one fit, and all forest
queries one forest, per session and table folder: the first query that needs
a model fits it and later ones reuse it.  Each query still works on its own.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluation, features, forest, logistic, sampling, scoring
from churnwise.operators.features import KEY, LABEL, LOGISTIC_FEATURES
from churnwise.schemas import CUSTOMER_COLUMNS
from churnwise.session import materialize
from churnwise.sources import tables


class ChurnModels:
    """Lazily fitted logistic and forest churn models over one customer table."""

    def __init__(self, customers: DataFrame, test_fraction=0.2, seed: int = 42):
        self.customers = customers
        self.spark = customers.sparkSession
        self.test_fraction = test_fraction
        self.seed = seed

    def release(self) -> None:
        """Free the frames that this run keeps cached."""
        for kept in vars(self).values():
            if isinstance(kept, DataFrame):
                kept.unpersist()

    # Logistic regression.

    @cached_property
    def enriched(self) -> DataFrame:
        """Customer columns plus derived features (price kept as decimal)."""
        return features.with_features(self.customers)

    @cached_property
    def eligible(self) -> DataFrame:
        return self.enriched.where(features.logistic_eligible(self.enriched))

    @cached_property
    def quarantine(self) -> DataFrame:
        """Ineligible customers and the names of their failing columns."""
        e = self.enriched
        return e.where(~features.logistic_eligible(e)).select(
            KEY, features.missing_inputs(e).alias("failing_columns")
        )

    @cached_property
    def split(self) -> DataFrame:
        model_rows = self.eligible.select(
            KEY, LABEL, *[F.col(c).cast("double").alias(c) for c in LOGISTIC_FEATURES]
        )
        return materialize(
            sampling.stratified_split(model_rows, LABEL, KEY, self.test_fraction, self.seed)
        )

    @cached_property
    def logistic(self) -> logistic.LogisticFit:
        return logistic.fit_logistic(self.split.where(F.col("split") == "train"))

    @cached_property
    def test_predictions(self) -> DataFrame:
        return logistic.test_predictions(self.logistic, self.split.where(F.col("split") == "test"))

    @cached_property
    def coefficients(self) -> DataFrame:
        return logistic.coefficient_table(self.logistic, self.spark)

    @cached_property
    def scored(self) -> DataFrame:
        """Every eligible customer scored, training rows included."""
        probs = logistic.churn_probability(self.logistic.model, self.eligible)
        return scoring.score_columns(probs)

    @cached_property
    def predictions(self) -> DataFrame:
        return scoring.churn_predictions(self.scored)

    # Random forest.

    @cached_property
    def encoded(self) -> DataFrame:
        """All customer columns plus ``billing_cycle_encoded``."""
        return features.label_encode(self.customers).select(*CUSTOMER_COLUMNS, "billing_cycle_encoded")

    @cached_property
    def forest_rows(self) -> DataFrame:
        return self.encoded.where(features.forest_eligible(self.encoded))

    @cached_property
    def forest_split(self) -> DataFrame:
        rows = self.forest_rows.select(KEY, LABEL, *features.FOREST_FEATURES)
        return materialize(sampling.random_split(rows, KEY, self.test_fraction, self.seed))

    @cached_property
    def forest(self) -> forest.ForestFit:
        return forest.fit_forest(self.forest_split.where(F.col("split") == "train"), seed=self.seed)

    @cached_property
    def forest_test_predictions(self) -> DataFrame:
        test = self.forest_split.where(F.col("split") == "test")
        return forest.forest_probability(self.forest, test).select(KEY, LABEL, "prediction")

    @cached_property
    def forest_active(self) -> DataFrame:
        active = self.forest_rows.where(F.col(LABEL) == 0)
        return forest.forest_probability(self.forest, active).drop("prediction")

    def forest_top_risk(self, k: int = 50) -> DataFrame:
        return (
            self.forest_active.select(*CUSTOMER_COLUMNS, "billing_cycle_encoded", "churn_probability")
            .orderBy(F.desc("churn_probability"), KEY)
            .limit(k)
        )


# Reference SQL (DuckDB dialect) of the deterministic model inputs.
_LOGISTIC_ELIGIBLE_SQL = (
    "SELECT * FROM (" + features.CHURN_FEATURES_SQL + ") f WHERE is_churned IN (0, 1) AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in LOGISTIC_FEATURES)
)
_FOREST_ELIGIBLE_SQL = (
    "SELECT * FROM (" + features.CHURN_FEATURES_SQL + ") f WHERE is_churned IN (0, 1) AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in features.FOREST_FEATURES)
)
STRATIFIED_SPLIT_SQL = sampling.split_sql(_LOGISTIC_ELIGIBLE_SQL, stratified=True)
RANDOM_SPLIT_SQL = sampling.split_sql(_FOREST_ELIGIBLE_SQL, stratified=False)
_TRAIN_SQL = (
    "SELECT e.* FROM (" + _LOGISTIC_ELIGIBLE_SQL + ") e JOIN (" + STRATIFIED_SPLIT_SQL
    + ") s USING (customer_id) WHERE s.split = 'train'"
)
SCALER_STATS_SQL = logistic.scaler_sql(_TRAIN_SQL)
BALANCED_CLASS_WEIGHTS_SQL = logistic.class_weights_sql(_TRAIN_SQL)

_RUNS: dict = {}


def models_for(spark: SparkSession, data_dir: str) -> ChurnModels:
    """The shared model run of this session and table folder.  When the customer
    table's files have changed, a new run replaces the old one."""
    key = (spark.sparkContext.applicationId, id(spark), data_dir)
    files = tables.fingerprint(spark, data_dir, "customers")
    known = _RUNS.get(key)
    if known is None or known[0] != files:
        if known:
            known[1].release()
        _RUNS[key] = files, ChurnModels(tables.customers(spark, data_dir))
    return _RUNS[key][1]


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs, encoding and label of every customer."""
    return features.churn_features(tables.customers(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, repeatable 80/20 split of model-eligible customers by churn class."""
    return models_for(spark, data_dir).split.select(KEY, LABEL, "split")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, repeatable 80/20 split of forest-eligible customers."""
    return models_for(spark, data_dir).forest_split.select(KEY, LABEL, "split")


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of the ten inputs over training rows."""
    return logistic.scaler_table(models_for(spark, data_dir).logistic.scaler, spark)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight of each churn class."""
    m = models_for(spark, data_dir)
    return logistic.class_weights(m.split.where(F.col("split") == "train"))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and standardised coefficients of the logistic model."""
    return models_for(spark, data_dir).coefficients


def logistic_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and churn probability of each held-out customer."""
    return models_for(spark, data_dir).test_predictions


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN and TP counts on held-out customers with their shares."""
    return evaluation.confusion_matrix(models_for(spark, data_dir).test_predictions)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 on held-out customers."""
    return evaluation.classification_metrics(models_for(spark, data_dir).test_predictions)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the held-out churn probabilities."""
    return evaluation.roc_auc(models_for(spark, data_dir).test_predictions)


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five model scores rounded to four places."""
    return evaluation.model_performance(models_for(spark, data_dir).test_predictions)


def churn_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out churners caught by contacting the riskiest deciles."""
    return evaluation.gains_table(models_for(spark, data_dir).test_predictions)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs ranked by the size of their standardised coefficient."""
    return evaluation.feature_importance(models_for(spark, data_dir).coefficients)


def churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible customer scored, flagged and banded, riskiest first."""
    return models_for(spark, data_dir).predictions


def active_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per risk band with their shares."""
    return scoring.active_risk_distribution(models_for(spark, data_dir).predictions)


def predictive_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active predicted churners marked for renewal and low-usage outreach."""
    return scoring.predictive_outreach(models_for(spark, data_dir).predictions)


def churn_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each customer of the outreach list is at risk: every model input's part."""
    m = models_for(spark, data_dir)
    return scoring.risk_reasons(scoring.predictive_outreach(m.predictions), m.eligible, m.logistic)


def forest_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest classes of the held-out customers."""
    return models_for(spark, data_dir).forest_test_predictions


def forest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out customers that the forest classifies correctly."""
    return evaluation.holdout_accuracy(models_for(spark, data_dir).forest_test_predictions)


def forest_active_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest churn probability of every active eligible customer."""
    return models_for(spark, data_dir).forest_active.select(KEY, "billing_cycle_encoded", "churn_probability")


def forest_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 active customers the forest finds riskiest, with all fields."""
    return models_for(spark, data_dir).forest_top_risk()
