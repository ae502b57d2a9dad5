"""Kaplan-Meier retention curve by billing cycle.

Churned customers leave at their tenure month; active customers are censored
there (they leave the risk set without an event).  Customers are first
reduced to one row per (cycle, tenure), so every window below runs over a
few hundred aggregated rows however many customers there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TENURE_SURVIVAL_CURVE_SQL = """
WITH base AS (
  SELECT billing_cycle, tenure_months, is_churned FROM customers
  WHERE tenure_months IS NOT NULL AND tenure_months >= 1 AND is_churned IN (0, 1)),
counts AS (
  SELECT billing_cycle, tenure_months AS t, count(*) AS n, sum(is_churned) AS churned
  FROM base GROUP BY 1, 2),
spine AS (
  SELECT billing_cycle, unnest(range(1, max(tenure_months) + 1)) AS t FROM base GROUP BY 1),
j AS (
  SELECT s.billing_cycle, s.t, coalesce(c.n, 0) AS n, coalesce(c.churned, 0) AS churned
  FROM spine s LEFT JOIN counts c ON s.billing_cycle IS NOT DISTINCT FROM c.billing_cycle AND s.t = c.t),
r AS (
  SELECT billing_cycle, t,
         sum(n) OVER (PARTITION BY billing_cycle ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk,
         churned
  FROM j)
SELECT billing_cycle, CAST(t AS INTEGER) AS tenure_month, CAST(at_risk AS BIGINT) AS at_risk,
       CAST(churned AS BIGINT) AS churned,
       product(1.0 - churned / at_risk) OVER (PARTITION BY billing_cycle ORDER BY t
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM r WHERE at_risk > 0
"""


def tenure_survival_curve(customers: DataFrame) -> DataFrame:
    """Kaplan-Meier survival per billing cycle and tenure month 1..max."""
    base = customers.where(
        F.col("tenure_months").isNotNull()
        & (F.col("tenure_months") >= 1)
        & F.col("is_churned").isin(0, 1)
    )
    counts = base.groupBy("billing_cycle", F.col("tenure_months").alias("tenure_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_churned").alias("churned_n")
    )
    spine = counts.groupBy("billing_cycle").agg(F.max("tenure_month").alias("max_t")).select(
        F.col("billing_cycle").alias("cycle"),
        F.explode(F.sequence(F.lit(1), F.col("max_t"))).alias("t"),
    )
    joined = spine.join(
        counts,
        spine["cycle"].eqNullSafe(counts["billing_cycle"]) & (spine["t"] == counts["tenure_month"]),
        "left",
    ).select(
        F.col("cycle").alias("billing_cycle"),
        F.col("t").alias("tenure_month"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("churned_n", F.lit(0)).alias("churned"),
    )
    from_top = (
        Window.partitionBy("billing_cycle")
        .orderBy(F.desc("tenure_month"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    from_start = (
        Window.partitionBy("billing_cycle")
        .orderBy("tenure_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_risk = joined.withColumn("at_risk", F.sum("n").over(from_top))
    step = F.lit(1.0) - F.col("churned").cast("double") / F.col("at_risk").cast("double")
    return (
        with_risk.where(F.col("at_risk") > 0)
        .select(
            "billing_cycle",
            F.col("tenure_month").cast("int").alias("tenure_month"),
            F.col("at_risk").cast("bigint").alias("at_risk"),
            F.col("churned").cast("bigint").alias("churned"),
            F.product(step).over(from_start).alias("survival"),
        )
    )
