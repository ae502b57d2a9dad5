"""Model inputs derived from the customer table.

Lookups match stored text exactly (case and spaces count); an unknown value
gives NULL in a lookup and a NULL input gives 0 in a flag.  Every feature is
a native column expression, so the projection stays inside whole-stage
code generation.
"""

from __future__ import annotations

from itertools import chain

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Plan tiers, in price order.
PLAN_TIER = {"Starter": 1, "Professional": 2, "Business": 3, "Enterprise": 4}
# Company size bands and the head count each stands for.
COMPANY_SIZE_N = {"1-10": 5, "11-50": 25, "51-200": 100, "201-500": 350, "500+": 750}
# Acquisition channels whose customers churn most.
HIGH_CHURN_CHANNELS = ["Paid Ads", "Social Media"]
NEAR_RENEWAL = (10, 14)
HIGH_SUPPORT_ABOVE = 3

# The ten logistic inputs, in model order.
LOGISTIC_FEATURES = [
    "usage_score",
    "plan_tier",
    "is_annual",
    "company_size_n",
    "monthly_price",
    "tenure_months",
    "support_tickets",
    "near_renewal",
    "high_support",
    "high_churn_channel",
]
# The three unscaled forest inputs.
FOREST_FEATURES = ["usage_score", "support_tickets", "billing_cycle_encoded"]

LABEL = "is_churned"
KEY = "customer_id"


def _lookup(mapping: dict, c: str) -> F.Column:
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(table, F.col(c))


def _flag(cond: F.Column) -> F.Column:
    return F.when(cond, 1).otherwise(0)


def feature_columns(
    plan_tier: dict = PLAN_TIER,
    company_size_n: dict = COMPANY_SIZE_N,
    near_renewal: tuple = NEAR_RENEWAL,
    high_support_above: int = HIGH_SUPPORT_ABOVE,
    channels=HIGH_CHURN_CHANNELS,
    annual: str = "Annual",
) -> dict:
    """Name -> expression of each derived feature."""
    lo, hi = near_renewal
    return {
        "plan_tier": _lookup(plan_tier, "plan_name").cast("int"),
        "is_annual": _flag(F.col("billing_cycle") == annual),
        "company_size_n": _lookup(company_size_n, "company_size").cast("int"),
        "near_renewal": _flag(F.col("tenure_months").between(lo, hi)),
        "high_support": _flag(F.col("support_tickets") > high_support_above),
        "high_churn_channel": _flag(F.col("acquisition_channel").isin(channels)),
    }


def with_features(customers: DataFrame) -> DataFrame:
    """The customer table plus the six derived features."""
    return customers.withColumns(feature_columns())


def billing_cycle_codes(customers: DataFrame, col: str = "billing_cycle") -> DataFrame:
    """Code of each distinct non-NULL value of ``col``, from 0 in code-point
    order (so 'Annual' is 0 and 'Monthly' 1).  The ranking window sees only
    the distinct values of a category column."""
    values = customers.select(col).where(F.col(col).isNotNull()).distinct()
    return values.select(
        col, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int").alias(f"{col}_encoded")
    )


def label_encode(customers: DataFrame, col: str = "billing_cycle") -> DataFrame:
    """Add ``<col>_encoded``; NULL stays NULL.  The code table is tiny and the
    join is left to the planner, which broadcasts it by its measured size."""
    return customers.join(billing_cycle_codes(customers, col), col, "left")


def churn_features(customers: DataFrame) -> DataFrame:
    """One row per customer: the model inputs, the encoding and the label."""
    return label_encode(with_features(customers)).select(
        KEY,
        "usage_score",
        "plan_tier",
        "is_annual",
        "company_size_n",
        F.col("monthly_price").cast("double").alias("monthly_price"),
        "tenure_months",
        "support_tickets",
        "near_renewal",
        "high_support",
        "high_churn_channel",
        "billing_cycle_encoded",
        LABEL,
    )


def logistic_eligible(features: DataFrame) -> F.Column:
    """A row can be trained on and scored: no NULL input and a 0/1 label."""
    cond = F.col(LABEL).isin(0, 1)
    for c in LOGISTIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return F.coalesce(cond, F.lit(False))


def missing_inputs(features: DataFrame) -> F.Column:
    """Names of the logistic inputs (and label) that block scoring a row."""
    flagged = [F.when(F.col(c).isNull(), F.lit(c)) for c in LOGISTIC_FEATURES]
    flagged.append(F.when(~F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False)), F.lit(LABEL)))
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def forest_eligible(features: DataFrame) -> F.Column:
    cond = F.col(LABEL).isin(0, 1)
    for c in FOREST_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return F.coalesce(cond, F.lit(False))


# Reference SQL (DuckDB dialect) of the derived inputs, used by the tests.
CHURN_FEATURES_SQL = """
WITH codes AS (
  SELECT billing_cycle, CAST(dense_rank() OVER (ORDER BY billing_cycle COLLATE "binary") - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT billing_cycle FROM customers WHERE billing_cycle IS NOT NULL))
SELECT c.customer_id, c.usage_score,
  CAST(CASE c.plan_name WHEN 'Starter' THEN 1 WHEN 'Professional' THEN 2 WHEN 'Business' THEN 3
       WHEN 'Enterprise' THEN 4 END AS INTEGER) AS plan_tier,
  CAST(CASE WHEN c.billing_cycle = 'Annual' THEN 1 ELSE 0 END AS INTEGER) AS is_annual,
  CAST(CASE c.company_size WHEN '1-10' THEN 5 WHEN '11-50' THEN 25 WHEN '51-200' THEN 100
       WHEN '201-500' THEN 350 WHEN '500+' THEN 750 END AS INTEGER) AS company_size_n,
  CAST(c.monthly_price AS DOUBLE) AS monthly_price, c.tenure_months, c.support_tickets,
  CAST(CASE WHEN c.tenure_months BETWEEN 10 AND 14 THEN 1 ELSE 0 END AS INTEGER) AS near_renewal,
  CAST(CASE WHEN c.support_tickets > 3 THEN 1 ELSE 0 END AS INTEGER) AS high_support,
  CAST(CASE WHEN c.acquisition_channel IN ('Paid Ads', 'Social Media') THEN 1 ELSE 0 END AS INTEGER) AS high_churn_channel,
  k.code AS billing_cycle_encoded, c.is_churned
FROM customers c LEFT JOIN codes k ON c.billing_cycle = k.billing_cycle
"""


def feature_matrix(
    df: DataFrame, inputs=LOGISTIC_FEATURES, label: str = LABEL, key: str = KEY
) -> DataFrame:
    """``key, features, label``: the inputs in model order as one vector and
    the label as a double.  A NULL input is an error that names the columns
    holding NULLs, found by one aggregation before anything is assembled."""
    nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in inputs]).collect()[0]
    bad = [c for c in inputs if nulls[c]]
    if bad:
        raise ValueError(f"NULL model inputs in columns: {', '.join(bad)}")
    cast = df.select(key, *[F.col(c).cast("double").alias(c) for c in inputs], F.col(label).cast("double").alias("label"))
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="error").transform(cast)
    return assembled.select(key, "features", "label")
