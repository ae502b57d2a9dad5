"""Churn models checked against independent computations.

The split is recomputed in plain Python, the scaler with NumPy, the logistic
coefficients with a Newton solver of the same penalised objective, and the
metrics and AUC by brute force over the held-out rows.
"""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import evaluation, features, forest, logistic, sampling, scoring
from churnwise.plans import models as plans
from tests.compare import assert_same_rows
from churnwise.operators.features import LOGISTIC_FEATURES
from churnwise.plans.models import ChurnModels
from churnwise.sources import tables


@pytest.fixture(scope="module")
def models(spark, mid_dir):
    return ChurnModels(tables.customers(spark, mid_dir))


def _reference_split(rows, test_fraction=0.2, seed=42, stratified=True):
    """Plain-Python split: quotas by largest remainder, MD5 order per class."""
    n = len(rows)
    test_n = math.ceil(test_fraction * n)
    by_class = {}
    for key, label in rows:
        by_class.setdefault(label if stratified else 0, []).append(key)
    quota = {c: test_n * len(v) // n for c, v in by_class.items()}
    rem = {c: (test_n * len(v)) % n for c, v in by_class.items()}
    for c in sorted(by_class, key=lambda c: (-rem[c], c))[: test_n - sum(quota.values())]:
        quota[c] += 1
    out = {}
    for c, keys in by_class.items():
        ordered = sorted(keys, key=lambda k: (hashlib.md5(f"{seed}:{k}".encode()).hexdigest(), k))
        for i, k in enumerate(ordered):
            out[k] = "test" if i < quota[c] else "train"
    return out


def test_class_quotas_small_case():
    # 7 active and 4 churned: 3 test rows, 2 active and 1 churned.
    assert sampling.class_quotas({0: 7, 1: 4}) == {0: 2, 1: 1}
    assert sampling.test_size(11) == 3


def test_stratified_split_matches_reference(models):
    got = {r["customer_id"]: (r["is_churned"], r["split"]) for r in models.split.collect()}
    ref = _reference_split([(k, v[0]) for k, v in got.items()])
    assert {k: v[1] for k, v in got.items()} == ref
    test = [v for v in got.values() if v[1] == "test"]
    assert len(test) == math.ceil(0.2 * len(got))


def test_split_ignores_partitioning(spark, models):
    rows = models.eligible.select("customer_id", "is_churned")
    a = sampling.stratified_split(rows.repartition(3), "is_churned", "customer_id").collect()
    b = sampling.stratified_split(rows.repartition(11), "is_churned", "customer_id").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_random_split_matches_reference(models):
    got = {r["customer_id"]: (r["is_churned"], r["split"]) for r in models.forest_split.collect()}
    ref = _reference_split([(k, v[0]) for k, v in got.items()], stratified=False)
    assert {k: v[1] for k, v in got.items()} == ref


def _train_matrix(models):
    train = models.split.where(F.col("split") == "train").toPandas()
    X = train[LOGISTIC_FEATURES].to_numpy(dtype=float)
    y = train["is_churned"].to_numpy(dtype=float)
    return X, y


def test_scaler_uses_population_deviation(models):
    X, _ = _train_matrix(models)
    sc = models.logistic.scaler
    np.testing.assert_allclose(sc.means, X.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(sc.stds, X.std(axis=0, ddof=0), rtol=1e-9)


def _newton(Z, y, w, C=1.0, iters=50):
    """Minimise C * sum(w * logloss) + 0.5 * |b[1:]|^2 by Newton's method."""
    A = np.hstack([np.ones((len(Z), 1)), Z])
    b = np.zeros(A.shape[1])
    reg = np.eye(A.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-A @ b))
        grad = C * A.T @ (w * (p - y)) + reg @ b
        hess = C * (A.T * (w * p * (1 - p))) @ A + reg
        b = b - np.linalg.solve(hess, grad)
    return b


def test_logistic_coefficients_match_newton(models):
    X, y = _train_matrix(models)
    sc = models.logistic.scaler
    Z = (X - np.array(sc.means)) / np.array(sc.scales)
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    b = _newton(Z, y, w)
    got = np.array([models.logistic.intercept] + models.logistic.coefficients)
    np.testing.assert_allclose(got, b, rtol=1e-4, atol=1e-6)


def test_metrics_and_auc_match_brute_force(models):
    pdf = models.test_predictions.toPandas()
    y, p, s = pdf["is_churned"].to_numpy(), pdf["prediction"].to_numpy(), pdf["probability"].to_numpy()
    assert ((s > 0.5).astype(int) == p).all()
    tp, tn = int(((y == 1) & (p == 1)).sum()), int(((y == 0) & (p == 0)).sum())
    fp, fn = int(((y == 0) & (p == 1)).sum()), int(((y == 1) & (p == 0)).sum())
    m = evaluation.classification_metrics(models.test_predictions).collect()[0]
    assert m["accuracy"] == pytest.approx((tp + tn) / len(y))
    assert m["precision"] == pytest.approx(tp / (tp + fp))
    assert m["recall"] == pytest.approx(tp / (tp + fn))
    assert m["f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn))
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    auc = evaluation.roc_auc(models.test_predictions).collect()[0]["auc"]
    assert auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    cells = evaluation.confusion_matrix(models.test_predictions).collect()
    assert [(c["cell"], c["n"]) for c in cells] == [("TN", tn), ("FP", fp), ("FN", fn), ("TP", tp)]


def test_metrics_small_case(spark):
    # Labels 0, 0, 1, 1 with scores 0.1, 0.6, 0.6, 0.9 (made up for the test).
    pred = spark.createDataFrame(
        [(1, 0, 0, 0.1), (2, 0, 1, 0.6), (3, 1, 1, 0.6), (4, 1, 1, 0.9)],
        "customer_id long, is_churned int, prediction int, probability double",
    )
    m = evaluation.classification_metrics(pred).collect()[0]
    assert (m["accuracy"], round(m["precision"], 4), m["recall"], m["f1"]) == (0.75, 0.6667, 1.0, 0.8)
    assert evaluation.roc_auc(pred).collect()[0]["auc"] == pytest.approx(0.875)
    perf = evaluation.model_performance(pred).collect()
    assert [r["metric"] for r in perf] == ["Accuracy", "Precision", "Recall", "F1 Score", "AUC-ROC"]
    assert perf[1]["value"] == 0.6667


def test_no_predicted_churners_gives_zero_precision_and_all_cells(spark):
    pred = spark.createDataFrame(
        [(1, 0, 0, 0.1), (2, 1, 0, 0.2)], "customer_id long, is_churned int, prediction int, probability double"
    )
    assert evaluation.classification_metrics(pred).collect()[0]["precision"] == 0.0
    assert [r["n"] for r in evaluation.confusion_matrix(pred).collect()] == [1, 0, 1, 0]


def test_auc_is_null_with_one_class(spark):
    pred = spark.createDataFrame([(1, 0, 0, 0.1)], "customer_id long, is_churned int, prediction int, probability double")
    assert evaluation.roc_auc(pred).collect()[0]["auc"] is None


def test_score_boundaries(spark):
    cases = [
        (0.0004, 0.0, 0, None),
        (0.0625, 6.2, 0, "Low (<25%)"),
        (0.25, 25.0, 0, "Low (<25%)"),
        (0.4996, 50.0, 1, "Medium (25-50%)"),
        (0.501, 50.1, 1, "High (50-75%)"),
        (0.75, 75.0, 1, "High (50-75%)"),
        (1.0, 100.0, 1, "Critical (>75%)"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "id int, probability double")
    got = scoring.score_columns(df).orderBy("id").collect()
    assert [(r["churn_probability_pct"], r["predicted_churn"], r["risk_band"]) for r in got] == [c[1:] for c in cases]


def test_active_distribution_counts_unbanded_rows(spark):
    df = spark.createDataFrame([(1, 0, 0.0), (2, 0, 0.10), (3, 1, 0.9)], "customer_id long, is_churned int, probability double")
    got = scoring.active_risk_distribution(scoring.score_columns(df)).collect()
    assert [(r["risk_band"], r["customers"], r["pct"]) for r in got] == [
        ("Low (<25%)", 1, 50.0),
        ("Medium (25-50%)", 0, 0.0),
        ("High (50-75%)", 0, 0.0),
        ("Critical (>75%)", 0, 0.0),
    ]


def test_features_on_a_hand_checked_fixture(spark):
    # Five made-up customers; customer 5 has an unknown plan and missing values.
    rows = [
        (1, "Starter", "Annual", "1-10", "Paid Ads", 10.0, 14, 4, 1),
        (2, "Professional", "Annual", "11-50", "Direct", 39.0, 10, 0, 0),
        (3, "Business", "Annual", "51-200", "Referral", 40.0, 9, 3, 0),
        (4, "Enterprise", "Monthly", "500+", "Social Media", 70.0, 15, 0, 1),
        (5, "Legacy", "Monthly", None, None, 29.0, None, 0, 0),
    ]
    df = spark.createDataFrame(
        rows,
        "customer_id long, plan_name string, billing_cycle string, company_size string, acquisition_channel string, "
        "usage_score double, tenure_months int, support_tickets int, is_churned int",
    ).withColumn("monthly_price", F.lit(10).cast("decimal(18,2)"))
    got = features.label_encode(features.with_features(df)).orderBy("customer_id").collect()
    assert [r["plan_tier"] for r in got] == [1, 2, 3, 4, None]
    assert [r["near_renewal"] for r in got] == [1, 1, 0, 0, 0]
    assert [r["high_support"] for r in got] == [1, 0, 0, 0, 0]
    assert [r["high_churn_channel"] for r in got] == [1, 0, 0, 1, 0]
    assert [r["billing_cycle_encoded"] for r in got] == [0, 0, 0, 1, 1]
    assert [r["company_size_n"] for r in got] == [5, 25, 100, 750, None]


def test_forest_laws(models):
    top = models.forest_top_risk().collect()
    assert 0 < len(top) <= 50
    probs = [r["churn_probability"] for r in top]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert probs == sorted(probs, reverse=True)
    assert all(r["is_churned"] == 0 for r in top)
    floor = probs[-1]
    chosen = {r["customer_id"] for r in top}
    others = models.forest_active.where(~F.col("customer_id").isin(list(chosen)))
    assert others.agg(F.max("churn_probability")).collect()[0][0] <= floor


def test_forest_beats_majority_and_repeats(spark, mid_dir, models):
    pred = models.forest_test_predictions.toPandas()
    majority = max(pred["is_churned"].mean(), 1 - pred["is_churned"].mean())
    accuracy = (pred["is_churned"] == pred["prediction"]).mean()
    assert accuracy > majority
    again = ChurnModels(tables.customers(spark, mid_dir)).forest_test_predictions.toPandas()
    merged = pred.merge(again, on="customer_id")
    assert (merged["prediction_x"] == merged["prediction_y"]).all()


def _sizes_of_fits(monkeypatch):
    sizes, fit = [], forest.RandomForestClassifier.fit

    def counted(self, rows):
        sizes.append(rows.count())
        return fit(self, rows)

    monkeypatch.setattr(forest.RandomForestClassifier, "fit", counted)
    return sizes


def test_large_forest_is_grown_on_counted_inputs(spark, monkeypatch):
    sizes = _sizes_of_fits(monkeypatch)
    rows = spark.range(20_000).select(
        F.col("id").alias("customer_id"), (F.col("id") % 50).cast("double").alias("usage_score"),
        ((F.col("id") % 50 < 20) != (F.col("id") % 7 == 0)).cast("int").alias("is_churned"),
    )
    fit = forest.fit_forest(rows, features=["usage_score"], trees=5, uncounted_rows=10_000)
    assert sizes == [100] * 5
    scored = forest.forest_probability(fit, rows)
    got = scored.groupBy("usage_score").agg(
        F.avg("is_churned").alias("share"), F.avg("churn_probability").alias("p"), F.max("prediction").alias("c"), F.count("*").alias("n")
    ).collect()
    assert len(got) == 50
    assert all(r["n"] == 400 and abs(r["share"] - r["p"]) < 0.06 and r["c"] == (r["usage_score"] < 20) for r in got)


def test_large_forest_bins_inputs_with_very_many_values(spark, monkeypatch):
    sizes = _sizes_of_fits(monkeypatch)
    rows = spark.range(20_000).select(
        F.col("id").alias("customer_id"), (F.col("id") / 200).alias("usage_score"), (F.col("id") >= 5_000).cast("int").alias("is_churned")
    )
    fit = forest.fit_forest(rows, features=["usage_score"], trees=3, max_bins=64, uncounted_rows=10_000)
    assert max(sizes) <= 128
    wrong = forest.forest_probability(fit, rows).where("prediction != is_churned").count()
    assert wrong <= 20_000 / 64


def test_bootstrap_draws_as_many_rows_as_there_are(spark):
    counted = spark.range(2_000).select("id", F.when(F.col("id") % 2 == 0, 1).otherwise(9).alias("count"))
    drawn = forest.bootstrap_counts(counted, ["id"], 50, 42)
    got = drawn.select("count", F.explode("drawn").alias("n")).groupBy("count").agg(F.avg("n"), F.var_pop("n")).collect()
    for count, mean, variance in got:
        assert mean == pytest.approx(count, rel=0.03) and variance == pytest.approx(count, rel=0.05)
    again = forest.bootstrap_counts(counted.repartition(7), ["id"], 50, 42)
    assert drawn.exceptAll(again).isEmpty()


@pytest.mark.parametrize(
    "name",
    ["churn_features", "stratified_split", "random_split", "scaler_stats", "balanced_class_weights"],
)
def test_model_inputs_match_reference_sql(spark, mid_dir, name):
    sql = {
        "churn_features": features.CHURN_FEATURES_SQL,
        "stratified_split": plans.STRATIFIED_SPLIT_SQL,
        "random_split": plans.RANDOM_SPLIT_SQL,
        "scaler_stats": plans.SCALER_STATS_SQL,
        "balanced_class_weights": plans.BALANCED_CLASS_WEIGHTS_SQL,
    }[name]
    assert_same_rows(getattr(plans, name)(spark, mid_dir), mid_dir, sql)


def test_feature_matrix_names_null_inputs(spark, mid_dir):
    enriched = features.with_features(tables.customers(spark, mid_dir))
    with pytest.raises(ValueError, match="usage_score"):
        features.feature_matrix(enriched)
    eligible = enriched.where(features.logistic_eligible(enriched))
    fm = features.feature_matrix(eligible)
    assert fm.columns == ["customer_id", "features", "label"]
    assert fm.count() == eligible.count()


def test_scaler_z_scores_and_constant_input(spark):
    # Made-up training rows: one varying input and one constant input.
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    scaler = logistic.fit_scaler(train, ["a", "b"])
    assert scaler.means == [2.0, 5.0] and scaler.stds == [1.0, 0.0] and scaler.scales == [1.0, 1.0]
    z = scaler.transformer().transform(train).select("z_a", "z_b").orderBy("z_a").collect()
    assert [tuple(r) for r in z] == [(-1.0, 0.0), (1.0, 0.0)]


def test_class_weights_balance_the_training_rows(models):
    rows = logistic.class_weights(models.split.where(F.col("split") == "train")).collect()
    total = sum(r["train_rows"] for r in rows)
    assert sum(r["weight"] * r["train_rows"] for r in rows) == pytest.approx(total)


def test_outreach_flags_treat_nulls_as_zero(spark):
    # Made-up scored rows: a NULL cycle, tenure and usage must give 0 flags.
    df = spark.createDataFrame(
        [(1, None, "Annual", None, 10, 0, 0.9), (2, "Starter", None, 12.0, None, 0, 0.8),
         (3, "Starter", "Annual", 29.9, 10, 0, 0.7)],
        "customer_id long, plan_name string, billing_cycle string, usage_score double, tenure_months int, "
        "is_churned int, probability double",
    )
    got = scoring.predictive_outreach(scoring.score_columns(df)).collect()
    assert [(r["customer_id"], r["renewal_window"], r["low_usage"]) for r in got] == [(1, 1, 0), (2, 0, 1), (3, 1, 1)]
