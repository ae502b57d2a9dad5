"""Turn churn probabilities into percentages, flags, risk bands and lists.

Two decision rules coexist on purpose: evaluation uses the model's own rule
(``p > 0.5``), while the exported list rounds to a one-place percentage
first and flags ``>= 50`` -- so ``p = 0.4996`` is flagged in the list.
Bands are closed on the right and exclude 0.  Scores rank customers but are
not calibrated probabilities: balanced class weights push them towards the
churn class, and training rows are scored too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.numeric import ratio_pct
from churnwise.operators.logistic import LogisticFit

# Risk bands as (label, lower bound exclusive, upper bound inclusive).
RISK_BANDS = [
    ("Low (<25%)", 0.0, 25.0),
    ("Medium (25-50%)", 25.0, 50.0),
    ("High (50-75%)", 50.0, 75.0),
    ("Critical (>75%)", 75.0, 100.0),
]

PREDICTION_COLUMNS = [
    "customer_id",
    "plan_name",
    "billing_cycle",
    "industry",
    "usage_score",
    "tenure_months",
    "monthly_price",
    "is_churned",
]


def risk_band(pct: F.Column, bands=RISK_BANDS) -> F.Column:
    out = None
    for name, lo, hi in bands:
        cond = (pct > lo) & (pct <= hi)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def score_columns(df: DataFrame, cutoff: float = 50.0) -> DataFrame:
    """Add ``churn_probability_pct`` (half-to-even, 1 place), ``predicted_churn``
    and ``risk_band`` from the unrounded ``probability``."""
    pct = F.bround(F.col("probability") * F.lit(100.0), 1)
    return (
        df.withColumn("churn_probability_pct", pct)
        .withColumn("predicted_churn", F.when(F.col("churn_probability_pct") >= cutoff, 1).otherwise(0))
        .withColumn("risk_band", risk_band(F.col("churn_probability_pct")))
    )


def churn_predictions(scored: DataFrame) -> DataFrame:
    """The exported prediction list, riskiest first (ties by customer_id)."""
    return scored.select(
        *PREDICTION_COLUMNS, "churn_probability_pct", "predicted_churn", "risk_band"
    ).orderBy(F.desc("churn_probability_pct"), "customer_id")


def active_risk_distribution(predictions: DataFrame) -> DataFrame:
    """Active customers per band, all four bands listed in band order; the
    share's denominator counts active rows without a band too."""
    spark = predictions.sparkSession
    bands = spark.createDataFrame(
        [(name, i) for i, (name, _, _) in enumerate(RISK_BANDS)], "risk_band string, band_order int"
    )
    counts = (
        predictions.where(F.col("is_churned") == 0)
        .groupBy("risk_band")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # A full join keeps the NULL-band count (no band row matches it) so that it
    # still counts in the denominator; the total sums at most five rows.
    joined = bands.join(counts, "risk_band", "full")
    n = F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    total = F.sum(n).over(Window.partitionBy())
    return (
        joined.select("risk_band", "band_order", n.alias("customers"), total.alias("total"))
        .where(F.col("band_order").isNotNull())
        .select("risk_band", "customers", ratio_pct(F.col("customers"), F.col("total")).alias("pct"), "band_order")
        .orderBy("band_order")
        .drop("band_order")
    )


def predictive_outreach(
    predictions: DataFrame, renewal_month: int = 10, max_usage: float = 30, cycle: str = "Annual"
) -> DataFrame:
    """Active customers flagged as churners, marked for the renewal-window and
    low-usage playbooks."""
    renewal = (F.col("billing_cycle") == cycle) & (F.col("tenure_months") == renewal_month)
    return (
        predictions.where((F.col("is_churned") == 0) & (F.col("predicted_churn") == 1))
        .select(
            "customer_id",
            "plan_name",
            "billing_cycle",
            "usage_score",
            "tenure_months",
            "churn_probability_pct",
            "risk_band",
            F.when(F.coalesce(renewal, F.lit(False)), 1).otherwise(0).alias("renewal_window"),
            F.when(F.coalesce(F.col("usage_score") < max_usage, F.lit(False)), 1).otherwise(0).alias("low_usage"),
        )
        .orderBy(F.desc("churn_probability_pct"), "customer_id")
    )


def risk_reasons(outreach: DataFrame, customers: DataFrame, fit: LogisticFit) -> DataFrame:
    """How much each model input raises (above 0) or lowers the churn risk of every
    customer of ``outreach``, against an average training customer.

    With the model's intercept, a customer's contributions add up to the log-odds
    of their churn probability.  ``reason_rank`` numbers them from the one that
    raises the risk most, ties in the order of the model's inputs.
    """
    scaler = fit.scaler
    inputs = zip(scaler.features, scaler.means, scaler.scales, fit.coefficients)
    reasons = [
        F.struct((-c * (F.col(f).cast("double") - m) / s).alias("lowers"), F.lit(i).alias("position"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for i, (f, m, s, c) in enumerate(inputs)
    ]
    flagged = customers.select("customer_id", F.array_sort(F.array(*reasons)).alias("reasons")).join(outreach.select("customer_id"), "customer_id", "left_semi")
    each = flagged.select("customer_id", F.posexplode("reasons").alias("at", "reason"))
    return each.select("customer_id", "reason.feature", "reason.value", (-F.col("reason.lowers")).alias("contribution"), (F.col("at") + 1).alias("reason_rank"))
