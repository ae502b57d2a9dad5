"""Churn by segment: rates, status counts, cohorts of churners, outreach lists.

``is_churned`` is an integer flag (1 churned, 0 active).  Segment values are
grouped exactly as stored: case and spaces count and NULL is its own group,
because these reports are also how a team notices dirty categories.

Every aggregation here reduces the customer table to a handful of segment
rows with map-side partial aggregation; the few windowed shares are computed
on those aggregated rows, never on customer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.numeric import exact_percentage, ratio_pct
from churnwise.operators.features import feature_columns

# Reference SQL (DuckDB dialect) of the exact results, used by the tests.
# PCT(a, b) below is spelled out inline: half away from zero to 2 places.
CUSTOMER_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_customers FROM customers"


def _pct_sql(a: str, b: str) -> str:
    return (
        f"CAST(CAST(sign({a}) * ((20000 * abs(CAST({a} AS HUGEINT)) + {b}) // (2 * {b})) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"
    )


CHURN_RATE_BY_CYCLE_SQL = f"""
SELECT billing_cycle,
       CAST(count(*) AS BIGINT) AS total_customers,
       CAST(sum(is_churned) AS BIGINT) AS churned_count,
       {_pct_sql('sum(is_churned)', 'count(*)')} AS churn_rate_percentage
FROM customers GROUP BY billing_cycle
"""

CHURN_BY_CHANNEL_SQL = f"""
SELECT acquisition_channel,
       CAST(count(*) AS BIGINT) AS total_customers,
       CAST(sum(is_churned) AS BIGINT) AS churned_count,
       {_pct_sql('sum(is_churned)', 'count(*)')} AS churn_rate_percentage
FROM customers GROUP BY acquisition_channel
"""

CHURN_STATUS_COUNTS_SQL = """
SELECT is_churned, CAST(count(is_churned) AS BIGINT) AS customer_count
FROM customers GROUP BY is_churned
"""

BILLING_CHURN_BREAKDOWN_SQL = """
SELECT billing_cycle, is_churned, CAST(count(*) AS BIGINT) AS user_count
FROM customers GROUP BY billing_cycle, is_churned
"""

AT_RISK_CUSTOMERS_SQL = """
SELECT customer_id, plan_name, usage_score, billing_cycle
FROM customers
WHERE is_churned = 0 AND usage_score < 40 AND billing_cycle = 'Annual'
ORDER BY usage_score, customer_id
LIMIT 50
"""

CHURN_BY_TENURE_SQL = """
SELECT billing_cycle, tenure_months, CAST(count(*) AS BIGINT) AS churned_count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY billing_cycle) AS pct_of_churners
FROM customers WHERE is_churned = 1
GROUP BY billing_cycle, tenure_months
ORDER BY billing_cycle NULLS FIRST, tenure_months NULLS FIRST
"""

CHURN_REASON_SHARE_SQL = """
SELECT billing_cycle, churn_reason, CAST(count(*) AS BIGINT) AS churned_count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY billing_cycle) AS pct_of_churners
FROM customers WHERE is_churned = 1
GROUP BY billing_cycle, churn_reason
"""

RENEWAL_OUTREACH_SQL = """
SELECT * FROM customers
WHERE is_churned = 0 AND billing_cycle = 'Annual' AND tenure_months = 10
"""

LOW_USAGE_ALERTS_SQL = """
SELECT * FROM customers WHERE is_churned = 0 AND usage_score < 30
"""

ARR_RECOVERY_SQL = """
WITH a AS (
  SELECT count(*) AS annual_customers,
         count(*) FILTER (WHERE is_churned = 1) AS annual_churners,
         avg(CAST(monthly_price AS DOUBLE)) FILTER (WHERE is_churned = 1) AS avg_churner_price
  FROM customers WHERE billing_cycle = 'Annual')
SELECT CAST(annual_customers AS BIGINT) AS annual_customers,
       CAST(annual_churners AS BIGINT) AS annual_churners,
       least(CAST(annual_churners AS DOUBLE), annual_customers * 10 / 100.0) AS recovered_customers,
       avg_churner_price,
       least(CAST(annual_churners AS DOUBLE), annual_customers * 10 / 100.0) * 12 * avg_churner_price AS recovered_arr
FROM a
"""

CHURN_RATE_CUBE_SQL = f"""
SELECT plan_name, billing_cycle, acquisition_channel,
       CAST(grouping(plan_name, billing_cycle, acquisition_channel) AS INTEGER) AS grouping_level,
       CAST(count(*) AS BIGINT) AS total_customers,
       CAST(sum(is_churned) AS BIGINT) AS churned_count,
       {_pct_sql('sum(is_churned)', 'count(*)')} AS churn_rate_percentage
FROM customers
GROUP BY CUBE (plan_name, billing_cycle, acquisition_channel)
"""


def customer_count(customers: DataFrame) -> DataFrame:
    """One row: the number of customer rows, nothing filtered."""
    return customers.agg(F.count(F.lit(1)).alias("total_customers"))


def churn_rate(customers: DataFrame, by: str = "billing_cycle") -> DataFrame:
    """Customers, churners and churn percentage per value of ``by``.

    ``churned_count`` sums the non-NULL flags (NULL when a group has none);
    the percentage is exact and rounded half away from zero to 2 places.
    """
    return (
        customers.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("is_churned").cast("bigint").alias("churned_count"),
        )
        .withColumn(
            "churn_rate_percentage", exact_percentage("churned_count", "total_customers")
        )
    )


def churn_status_counts(customers: DataFrame) -> DataFrame:
    """Non-NULL flags per churn status; the NULL group therefore reports 0."""
    return customers.groupBy("is_churned").agg(
        F.count("is_churned").alias("customer_count")
    )


def billing_churn_breakdown(customers: DataFrame) -> DataFrame:
    """Customer rows per (billing_cycle, is_churned) as stored."""
    return customers.groupBy("billing_cycle", "is_churned").agg(
        F.count(F.lit(1)).alias("user_count")
    )


def active(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("is_churned") == 0)


def at_risk_customers(
    customers: DataFrame, max_usage: float = 40, cycle: str = "Annual", k: int = 50
) -> DataFrame:
    """Up to ``k`` active customers on ``cycle`` with usage strictly below
    ``max_usage``, least engaged first (ties by customer_id).

    The filter is pushed into the scan and the ordered limit runs as a
    per-partition top-k, so no full sort happens.
    """
    return (
        active(customers)
        .where((F.col("usage_score") < max_usage) & (F.col("billing_cycle") == cycle))
        .select("customer_id", "plan_name", "usage_score", "billing_cycle")
        .orderBy(F.asc_nulls_first("usage_score"), "customer_id")
        .limit(k)
    )


def _share_of_churners(customers: DataFrame, detail: str) -> DataFrame:
    counts = (
        customers.where(F.col("is_churned") == 1)
        .groupBy("billing_cycle", detail)
        .agg(F.count(F.lit(1)).alias("churned_count"))
    )
    # The window runs over the aggregated (cycle, detail) rows only.
    per_cycle = Window.partitionBy("billing_cycle")
    return counts.withColumn(
        "pct_of_churners", ratio_pct(F.col("churned_count"), F.sum("churned_count").over(per_cycle))
    )


def churn_by_tenure(customers: DataFrame) -> DataFrame:
    """Churner counts and shares per billing cycle and tenure month."""
    return _share_of_churners(customers, "tenure_months").orderBy(
        F.asc_nulls_first("billing_cycle"), F.asc_nulls_first("tenure_months")
    )


def churn_reason_share(customers: DataFrame) -> DataFrame:
    """Share of each stored churn reason among a billing cycle's churners."""
    return _share_of_churners(customers, "churn_reason")


def renewal_outreach(
    customers: DataFrame, month: int = 10, cycle: str = "Annual"
) -> DataFrame:
    """Active customers on ``cycle`` whose tenure equals the outreach month."""
    return active(customers).where(
        (F.col("billing_cycle") == cycle) & (F.col("tenure_months") == month)
    )


def low_usage_alerts(customers: DataFrame, max_usage: float = 30) -> DataFrame:
    """Every active customer with usage strictly below ``max_usage``."""
    return active(customers).where(F.col("usage_score") < max_usage)


def arr_recovery(customers: DataFrame, points: float = 10, cycle: str = "Annual") -> DataFrame:
    """Recurring revenue won back if ``cycle`` churn fell by ``points`` points.

    recovered_customers = min(churners, customers * points / 100), valued at
    12 months of the churners' mean monthly price.
    """
    churned = F.col("is_churned") == 1
    agg = customers.where(F.col("billing_cycle") == cycle).agg(
        F.count(F.lit(1)).alias("annual_customers"),
        F.coalesce(F.sum(F.when(churned, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("annual_churners"),
        F.avg(F.when(churned, F.col("monthly_price").cast("double"))).alias("avg_churner_price"),
    )
    recovered = F.least(
        F.col("annual_churners").cast("double"),
        F.col("annual_customers").cast("double") * F.lit(float(points)) / F.lit(100.0),
    )
    return agg.select(
        "annual_customers",
        "annual_churners",
        recovered.alias("recovered_customers"),
        "avg_churner_price",
        (recovered * F.lit(12.0) * F.col("avg_churner_price")).alias("recovered_arr"),
    )


def churn_rate_cube(
    customers: DataFrame,
    dims: tuple[str, ...] = ("plan_name", "billing_cycle", "acquisition_channel"),
) -> DataFrame:
    """Churn rate for every combination and subtotal of ``dims``.

    Customers are first reduced to one row per finest combination, and the
    cube (eight grouping sets for three columns) runs over those few rows.
    ``grouping_level`` has the bit of each rolled-up column set, with the
    first column the highest bit, so a subtotal is told apart from a real
    NULL value.
    """
    finest = customers.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_churned").alias("churned"),
    )
    return (
        finest.cube(*dims)
        .agg(
            F.grouping_id(*dims).cast("int").alias("grouping_level"),
            F.sum("n").cast("bigint").alias("total_customers"),
            F.sum("churned").cast("bigint").alias("churned_count"),
        )
        .withColumn(
            "churn_rate_percentage", exact_percentage("churned_count", "total_customers")
        )
    )


def usage_quantiles_by_status(customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate usage quartiles and 90th percentile per churn status.

    ``percentile_approx`` keeps a mergeable sketch per group, so the two or
    three huge status groups are summarised map-side; the rank error is at
    most ``1 / accuracy`` of the group size.
    """
    return (
        customers.where(F.col("usage_score").isNotNull())
        .groupBy("is_churned")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("usage_score", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"),
        )
        .select(
            "is_churned",
            "n",
            *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


CHURN_RATE_BY_COHORT_SQL = f"""
SELECT strftime(signup_date, '%Y-%m') AS cohort_month,
       CAST(count(*) AS BIGINT) AS total_customers,
       CAST(sum(is_churned) AS BIGINT) AS churned_count,
       {_pct_sql('sum(is_churned)', 'count(*)')} AS churn_rate_percentage
FROM customers GROUP BY 1 ORDER BY 1
"""


def churn_rate_by_cohort(customers: DataFrame) -> DataFrame:
    """Customers, churners and exact churn percentage per signup month."""
    with_cohort = customers.select(
        F.date_format("signup_date", "yyyy-MM").alias("cohort_month"), "is_churned"
    )
    return churn_rate(with_cohort, "cohort_month").orderBy("cohort_month")


# Stored reasons differ only in case and surrounding spaces ("Too expensive",
# "too expensive "), so the trend groups them by their trimmed lower case.
CHURN_REASON_TREND_SQL = """
SELECT strftime(signup_date + to_months(tenure_months), '%Y-%m') AS churn_month,
       lower(trim(churn_reason)) AS churn_reason,
       CAST(count(*) AS BIGINT) AS churned_count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY strftime(signup_date + to_months(tenure_months), '%Y-%m'))
         AS pct_of_month_churners
FROM customers WHERE is_churned = 1
GROUP BY 1, 2
ORDER BY churn_month NULLS FIRST, churned_count DESC, churn_reason NULLS FIRST
"""


def churn_month(signup_date="signup_date", tenure_months="tenure_months"):
    """Month a churner's subscription lapsed, as ``yyyy-MM``.

    The customer table stores no churn date; tenure counts the months a
    customer was subscribed, so the first month no longer covered is the
    signup month plus ``tenure_months`` (an active customer's tenure runs to
    the last month of the analysis).  NULL when the tenure is unknown.
    """
    start = F.trunc(F.col(signup_date), "month")
    return F.date_format(F.add_months(start, F.col(tenure_months)), "yyyy-MM")


def churn_reason_trend(customers: DataFrame) -> DataFrame:
    """Churners per month of churn and normalised reason, with each reason's
    share of that month's churners, to show whether a reason such as price
    grows in particular months (renewal dates, price changes)."""
    counts = (
        customers.where(F.col("is_churned") == 1)
        .select(
            churn_month().alias("churn_month"),
            F.lower(F.trim(F.col("churn_reason"))).alias("churn_reason"),
        )
        .groupBy("churn_month", "churn_reason")
        .agg(F.count(F.lit(1)).alias("churned_count"))
    )
    # The window runs over the aggregated (month, reason) rows only.
    per_month = Window.partitionBy("churn_month")
    return counts.withColumn(
        "pct_of_month_churners", ratio_pct(F.col("churned_count"), F.sum("churned_count").over(per_month))
    ).orderBy(F.asc_nulls_first("churn_month"), F.desc("churned_count"), F.asc_nulls_first("churn_reason"))


# The 0/1 inputs of the churn models, reported one by one.
MODEL_FLAGS = ["high_churn_channel", "high_support", "is_annual", "near_renewal"]

CHURN_RATE_BY_MODEL_FLAG_SQL = f"""
WITH f AS (
  SELECT CASE WHEN acquisition_channel IN ('Paid Ads', 'Social Media') THEN 1 ELSE 0 END AS high_churn_channel,
         CASE WHEN support_tickets > 3 THEN 1 ELSE 0 END AS high_support,
         CASE WHEN billing_cycle = 'Annual' THEN 1 ELSE 0 END AS is_annual,
         CASE WHEN tenure_months BETWEEN 10 AND 14 THEN 1 ELSE 0 END AS near_renewal,
         is_churned
  FROM customers),
u AS (
  SELECT 'high_churn_channel' AS flag, high_churn_channel AS flag_value, is_churned FROM f
  UNION ALL SELECT 'high_support', high_support, is_churned FROM f
  UNION ALL SELECT 'is_annual', is_annual, is_churned FROM f
  UNION ALL SELECT 'near_renewal', near_renewal, is_churned FROM f)
SELECT flag, flag_value,
       CAST(count(*) AS BIGINT) AS total_customers,
       CAST(sum(is_churned) AS BIGINT) AS churned_count,
       {_pct_sql('sum(is_churned)', 'count(*)')} AS churn_rate_percentage
FROM u GROUP BY 1, 2 ORDER BY 1, 2
"""


def churn_rate_by_model_flag(customers: DataFrame, flags=MODEL_FLAGS) -> DataFrame:
    """Customers, churners and exact churn percentage with and without each
    0/1 model input (high-churn channel, high support load, annual billing,
    renewal window), to check that every flag separates churners.

    Customers are first reduced to one row per combination of the flags (at
    most ``2 ** len(flags)`` rows, combined map-side); only those rows are
    unpivoted and summed per flag, so the table is scanned once.
    """
    derived = feature_columns()
    combos = (
        customers.select(*[derived[f].alias(f) for f in flags], "is_churned")
        .groupBy(*flags)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("is_churned").alias("churned"))
    )
    per_flag = combos.unpivot(["n", "churned"], flags, "flag", "flag_value")
    return (
        per_flag.groupBy("flag", "flag_value")
        .agg(
            F.sum("n").cast("bigint").alias("total_customers"),
            F.sum("churned").cast("bigint").alias("churned_count"),
        )
        .withColumn("churn_rate_percentage", exact_percentage("churned_count", "total_customers"))
        .orderBy("flag", "flag_value")
    )
