"""Revenue that today's customers will probably still pay in the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.survival import TENURE_SURVIVAL_CURVE_SQL, tenure_survival_curve

MONTHS_AHEAD = 12

RETAINED_REVENUE_FORECAST_SQL = f"""
WITH curve AS ({TENURE_SURVIVAL_CURVE_SQL}),
beyond AS (SELECT billing_cycle, sum(churned) / sum(at_risk) AS chance FROM curve GROUP BY 1),
active AS (
  SELECT billing_cycle, tenure_months AS t, count(*) AS n, coalesce(sum(monthly_price), 0) AS price
  FROM customers WHERE tenure_months >= 1 AND is_churned = 0 GROUP BY 1, 2),
steps AS (
  SELECT a.*, k, CASE WHEN k = 0 THEN 1 ELSE 1 - coalesce(c.churned / c.at_risk, b.chance) END AS stays
  FROM active a CROSS JOIN range({MONTHS_AHEAD + 1}) r(k)
  JOIN beyond b ON b.billing_cycle IS NOT DISTINCT FROM a.billing_cycle
  LEFT JOIN curve c ON c.billing_cycle IS NOT DISTINCT FROM a.billing_cycle AND c.tenure_month = a.t + k),
p AS (SELECT *, product(stays) OVER (PARTITION BY billing_cycle, t ORDER BY k) AS p FROM steps)
SELECT billing_cycle, CAST(k AS INTEGER) AS months_ahead, sum(n * p) AS expected_customers, CAST(sum(price * p) AS DOUBLE) AS expected_mrr
FROM p GROUP BY 1, 2
"""


def retained_revenue_forecast(customers: DataFrame, months: int = MONTHS_AHEAD) -> DataFrame:
    """Active customers and their monthly price expected to remain after 0 to
    ``months`` months, per billing cycle.

    Customers leave at the rate at which those of their cycle left at the same
    tenure so far, and beyond the longest known tenure at the cycle's overall rate.
    New customers are not foreseen.  Customers are reduced to one row per cycle and
    tenure first; all else runs on these.
    """
    curve = tenure_survival_curve(customers).select(F.col("billing_cycle").alias("cycle"), "tenure_month", "churned", "at_risk")
    beyond = curve.groupBy(F.col("cycle").alias("any_cycle")).agg((F.sum("churned") / F.sum("at_risk")).alias("usual"))
    active = customers.where("tenure_months >= 1 and is_churned = 0").groupBy("billing_cycle", "tenure_months").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("monthly_price"), F.lit(0)).cast("double").alias("price")
    )
    ahead = active.withColumn("months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months))))
    same_tenure = F.col("cycle").eqNullSafe(F.col("billing_cycle")) & (F.col("tenure_month") == F.col("tenure_months") + F.col("months_ahead"))
    steps = ahead.join(beyond, F.col("any_cycle").eqNullSafe(F.col("billing_cycle"))).join(curve, same_tenure, "left")
    stays = F.when(F.col("months_ahead") == 0, 1.0).otherwise(1 - F.coalesce(F.col("churned") / F.col("at_risk"), "usual"))
    so_far = Window.partitionBy("billing_cycle", "tenure_months").orderBy("months_ahead").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining = steps.withColumn("remains", F.product(stays).over(so_far))
    return remaining.groupBy("billing_cycle", "months_ahead").agg(
        F.sum(F.col("n") * F.col("remains")).alias("expected_customers"), F.sum(F.col("price") * F.col("remains")).alias("expected_mrr")
    )
