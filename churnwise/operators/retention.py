"""Revenue retention of signup cohorts, revenue per customer by plan and
first-year revenue by acquisition channel.

All start from current revenue rows (one per event, latest recording) with a
valid month, reduce them to one row per (customer, month) before joining the
customer table, and aggregate the joined rows per cohort or plan, so the
large account is one row per month by the time it meets a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.months import date_month_index, is_valid_month, month_index
from churnwise.functions.numeric import money_sum
from churnwise.functions.ranking import global_rank
from churnwise.operators.revenue import CURRENT_ROWS_SQL, VALID_MONTH_SQL, current_rows, zero_money

# The last signup day whose first twelve months lie in the analysis period.
SIGNED_UP_UNTIL = "2023-04-30"

NET_REVENUE_RETENTION_SQL = f"""
WITH {CURRENT_ROWS_SQL},
m AS (
  SELECT customer_id,
         CAST(substr(event_month, 1, 4) AS INT) * 12 + CAST(substr(event_month, 6, 2) AS INT) AS idx,
         sum(mrr) AS mrr
  FROM current
  WHERE regexp_full_match(coalesce(event_month, ''), '[0-9]{{4}}-(0[1-9]|1[0-2])') AND mrr IS NOT NULL
  GROUP BY 1, 2),
j AS (
  SELECT strftime(c.signup_date, '%Y-%m') AS cohort_month,
         CAST(m.idx - (year(c.signup_date) * 12 + month(c.signup_date)) AS INTEGER) AS month_number,
         m.mrr
  FROM m JOIN customers c USING (customer_id)),
g AS (
  SELECT cohort_month, month_number, CAST(sum(mrr) AS DECIMAL(28,2)) AS cohort_mrr
  FROM j WHERE month_number >= 0 GROUP BY 1, 2)
SELECT g.cohort_month, g.month_number, g.cohort_mrr, b.cohort_mrr AS starting_mrr,
       CASE WHEN b.cohort_mrr IS NULL OR b.cohort_mrr = 0 THEN NULL
            ELSE 100.0 * CAST(g.cohort_mrr AS DOUBLE) / CAST(b.cohort_mrr AS DOUBLE) END AS nrr_pct
FROM g LEFT JOIN g b ON b.cohort_month = g.cohort_month AND b.month_number = 0
ORDER BY 1, 2
"""

ARPU_BY_PLAN_SQL = f"""
WITH {CURRENT_ROWS_SQL},
m AS (
  SELECT customer_id, event_month, sum(mrr) AS mrr
  FROM current
  WHERE regexp_full_match(coalesce(event_month, ''), '[0-9]{{4}}-(0[1-9]|1[0-2])')
  GROUP BY 1, 2)
SELECT m.event_month, c.plan_name,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(coalesce(sum(m.mrr), 0) AS DECIMAL(28,2)) AS total_mrr,
       CAST(coalesce(sum(m.mrr), 0) AS DOUBLE) / count(*) AS arpu
FROM m JOIN customers c USING (customer_id)
GROUP BY 1, 2
"""

FIRST_YEAR_REVENUE_BY_CHANNEL_SQL = f"""
WITH {CURRENT_ROWS_SQL},
c AS (SELECT * FROM customers WHERE signup_date <= DATE '{SIGNED_UP_UNTIL}'),
r AS (
  SELECT c.customer_id, sum(r.mrr) AS mrr FROM c JOIN current r USING (customer_id)
  WHERE {VALID_MONTH_SQL.format(c='r.event_month')}
    AND CAST(substr(r.event_month, 1, 4) AS INT) * 12 + CAST(substr(r.event_month, 6, 2) AS INT)
        - (year(c.signup_date) * 12 + month(c.signup_date)) BETWEEN 0 AND 11
  GROUP BY 1)
SELECT acquisition_channel, count(*) AS customers, CAST(coalesce(sum(mrr), 0) AS DECIMAL(28,2)) AS first_year_mrr,
       CAST(first_year_mrr AS DOUBLE) / count(*) AS mean_mrr, median(CAST(coalesce(mrr, 0) AS DOUBLE)) AS median_mrr
FROM c LEFT JOIN r USING (customer_id) GROUP BY 1
"""


def _customer_months(revenue_events: DataFrame) -> DataFrame:
    """Exact current MRR per (customer, valid month)."""
    return (
        current_rows(revenue_events)
        .where(is_valid_month("event_month"))
        .groupBy("customer_id", "event_month")
        .agg(F.sum("mrr").alias("mrr"))
    )


def net_revenue_retention(customers: DataFrame, revenue_events: DataFrame) -> DataFrame:
    """Each cohort's current MRR at every month offset >= 0 as a share of its
    MRR in the signup month (expansion included, so it can exceed 100).

    Known customers only; amounts missing from an event are skipped; the
    share is NULL when the cohort had no (or zero) revenue in month 0.
    """
    months = _customer_months(revenue_events).where(F.col("mrr").isNotNull())
    cohorts = customers.select(
        "customer_id",
        F.date_format("signup_date", "yyyy-MM").alias("cohort_month"),
        date_month_index("signup_date").alias("signup_idx"),
    )
    per_cohort = (
        months.join(cohorts, "customer_id", "inner")
        .select(
            "cohort_month",
            (month_index("event_month") - F.col("signup_idx")).cast("int").alias("month_number"),
            "mrr",
        )
        .where(F.col("month_number") >= 0)
        .groupBy("cohort_month", "month_number")
        .agg(money_sum("mrr").alias("cohort_mrr"))
    )
    start = per_cohort.where(F.col("month_number") == 0).select(
        "cohort_month", F.col("cohort_mrr").alias("starting_mrr")
    )
    share = F.when(
        F.col("starting_mrr").isNull() | (F.col("starting_mrr") == 0), F.lit(None)
    ).otherwise(F.lit(100.0) * F.col("cohort_mrr").cast("double") / F.col("starting_mrr").cast("double"))
    return (
        per_cohort.join(start, "cohort_month", "left")
        .select("cohort_month", "month_number", "cohort_mrr", "starting_mrr", share.cast("double").alias("nrr_pct"))
        .orderBy("cohort_month", "month_number")
    )


def arpu_by_plan(customers: DataFrame, revenue_events: DataFrame) -> DataFrame:
    """Average current MRR per active customer, per valid month and stored
    plan name (known customers only)."""
    return (
        _customer_months(revenue_events)
        .join(customers.select("customer_id", "plan_name"), "customer_id", "inner")
        .groupBy("event_month", "plan_name")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.coalesce(money_sum("mrr"), F.lit(0).cast("decimal(28,2)")).alias("total_mrr"),
        )
        .withColumn("arpu", F.col("total_mrr").cast("double") / F.col("active_customers").cast("double"))
    )


def first_year_revenue_by_channel(
    customers: DataFrame, revenue_events: DataFrame, signed_up_until: str = SIGNED_UP_UNTIL, months: int = 12
) -> DataFrame:
    """Revenue of each stored acquisition channel's customers in their first
    ``months`` months, in total, per customer and as an exact median.

    Customers without revenue count with 0.  The median comes from the customers'
    positions in one order over all channels, so a channel that holds most
    customers is still sorted by many tasks.
    """
    signed_up = customers.where(F.col("signup_date") <= F.lit(signed_up_until).cast("date"))
    signed_up = signed_up.select("customer_id", "acquisition_channel", date_month_index("signup_date").alias("first_month"))
    revenue = _customer_months(revenue_events).select("customer_id", month_index("event_month").alias("month"), "mrr")
    number = F.col("month") - F.col("first_month")
    own = F.coalesce(money_sum(F.when(number.between(0, months - 1), F.col("mrr"))), zero_money())
    spent = signed_up.join(revenue, "customer_id", "left").groupBy("customer_id", "acquisition_channel").agg(own.alias("mrr"))
    ranked = global_rank(spent, F.asc_nulls_first("acquisition_channel"), F.asc("mrr"), F.asc("customer_id"))
    channels = ranked.groupBy("acquisition_channel").agg(
        F.count("*").alias("customers"), F.sum("mrr").cast("decimal(28,2)").alias("first_year_mrr"), F.min("rank").alias("first_rank")
    )
    places = channels.select(
        F.col("acquisition_channel").alias("channel"),
        (F.col("first_rank") + F.floor((F.col("customers") - 1) / 2)).alias("lower"),
        (F.col("first_rank") + F.floor(F.col("customers") / 2)).alias("upper"),
    )
    middle = places.select("channel", F.explode(F.array("lower", "upper")).alias("rank")).join(ranked.select("rank", "mrr"), "rank")
    medians = middle.groupBy("channel").agg(F.avg(F.col("mrr").cast("double")).alias("median_mrr"))
    return channels.join(medians, F.col("channel").eqNullSafe(F.col("acquisition_channel"))).select(
        "acquisition_channel", "customers", "first_year_mrr", (F.col("first_year_mrr").cast("double") / F.col("customers")).alias("mean_mrr"), "median_mrr"
    )
