"""Training rows as they could have been made at the time.

For each subscribed customer and month start, the panel holds what was known
that day and whether the customer was gone three months later.  A model trained
on it can be tested on later months, which a random split of today's customers
can't do: their tenure and ticket counts already tell who left.

Revenue is the hard part, as events are corrected later.  Instead of reading the
log once per month, each recording gets the range of months in which it was the
latest one known.  Every recording thus counts in at most three months, and
events, tickets and subscriptions meet in one aggregation by customer and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.months import date_month_index, index_of, month_index, month_string, utc_month_index
from churnwise.functions.numeric import money_sum
from churnwise.operators.features import KEY, feature_columns
from churnwise.operators.revenue import zero_money
from churnwise.operators.subscriptions import month_starts_by_customer

FIRST_SNAPSHOT = (2022, 4)
LAST_SNAPSHOT = (2024, 1)

#: Months looked back for tickets and revenue, and ahead for churn.
SPAN = 3

# The model inputs of a panel row, in order, and its label.
PANEL_INPUTS = ["tenure_months", "is_annual", "near_renewal", "tickets_3m", "mrr_3m"]
PANEL_LABEL = "churned_3m"

MONTHLY_CHURN_PANEL_SQL = f"""
WITH d AS (
  SELECT s, s::DATE AS day FROM range(DATE '2022-04-01', DATE '2024-01-02', INTERVAL 1 MONTH) t(s)),
p AS (
  SELECT c.customer_id, d.day, c.billing_cycle, c.signup_date FROM customers c, d
  WHERE EXISTS (SELECT 1 FROM subscriptions s WHERE s.customer_id = c.customer_id AND s.started_on <= d.day
                AND (s.ended_on IS NULL OR s.ended_on > d.day))),
known AS (
  SELECT d.day, r.customer_id, r.event_month, r.mrr FROM d JOIN revenue_events r ON r.recorded_at < timezone('UTC', d.s)
  QUALIFY row_number() OVER (PARTITION BY d.day, r.event_id ORDER BY r.recorded_at DESC) = 1),
m AS (
  SELECT day, customer_id, sum(mrr) AS mrr FROM known
  WHERE event_month IN (strftime(day - INTERVAL 1 MONTH, '%Y-%m'), strftime(day - INTERVAL 2 MONTH, '%Y-%m'), strftime(day - INTERVAL 3 MONTH, '%Y-%m'))
  GROUP BY 1, 2),
t AS (
  SELECT d.day, t.customer_id, count(*) AS n FROM d JOIN support_tickets t
    ON t.opened_at < timezone('UTC', d.s) AND t.opened_at >= timezone('UTC', d.s - INTERVAL 3 MONTH)
  GROUP BY 1, 2)
SELECT p.customer_id, p.day AS snapshot_date, p.billing_cycle,
       CAST(year(p.day) * 12 + month(p.day) - year(signup_date) * 12 - month(signup_date) AS INTEGER) AS tenure_months,
       coalesce(t.n, 0) AS tickets_3m, CAST(coalesce(m.mrr, 0) AS DECIMAL(28,2)) AS mrr_3m,
       CAST(NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.customer_id = p.customer_id AND s.started_on <= p.day + INTERVAL 3 MONTH
                        AND (s.ended_on IS NULL OR s.ended_on > p.day + INTERVAL 3 MONTH)) AS INTEGER) AS churned_3m
FROM p LEFT JOIN m USING (customer_id, day) LEFT JOIN t USING (customer_id, day)
"""


def _in_months(counts: DataFrame, since: Column, until: Column) -> DataFrame:
    """``counts`` once for each month from ``since`` to ``until``, as ``month``."""
    ranged = counts.withColumns({"_since": since, "_until": until}).where("_since <= _until")
    return ranged.withColumn("month", F.explode(F.sequence("_since", "_until"))).drop("_since", "_until")


def _known_revenue(revenue_events: DataFrame, first: int, last: int) -> DataFrame:
    """Revenue of the ``SPAN`` months before each month, as known at its start.

    A recording is known from the month after it was made until the month in which
    a newer one of its event comes.  Repeats of a recording cover no month.
    """
    recorded = Window.partitionBy("event_id").orderBy("recorded_at")
    recordings = revenue_events.select("event_id", "recorded_at", "customer_id", "mrr", month_index("event_month").alias("own"))
    events = recordings.select(
        "customer_id",
        "mrr",
        "own",
        (utc_month_index("recorded_at") + 1).alias("since"),
        F.coalesce(utc_month_index(F.lead("recorded_at").over(recorded)), F.lit(last)).alias("until"),
    )
    since = F.greatest("since", F.col("own") + 1, F.lit(first))
    until = F.least("until", F.col("own") + SPAN, F.lit(last))
    known = events.where("own is not null").groupBy("customer_id", since.alias("since"), until.alias("until")).agg(F.sum("mrr").alias("mrr"))
    return _in_months(known, F.col("since"), F.col("until")).select("customer_id", "month", "mrr")


def monthly_churn_panel(
    customers: DataFrame, revenue_events: DataFrame, support_tickets: DataFrame, subscriptions: DataFrame, snapshots=(FIRST_SNAPSHOT, LAST_SNAPSHOT)
) -> DataFrame:
    """One row per customer and month start on which they are subscribed.

    ``tickets_3m`` and ``mrr_3m`` cover the three calendar months before, the
    latter from the recordings made by then, so later corrections never change a
    row.  ``churned_3m`` is 1 if the customer isn't subscribed three months later.
    """
    first, last = (index_of(*month) for month in snapshots)
    months = month_starts_by_customer(subscriptions, first, last + SPAN).select("customer_id", "months", F.explode("months").alias("month"))
    subscribed = months.select("customer_id", "month", F.when(F.array_contains("months", F.col("month") + SPAN), 0).otherwise(1).alias(PANEL_LABEL))
    opened = support_tickets.select("customer_id", utc_month_index("opened_at").alias("own"), F.lit(1).alias("tickets"))
    tickets = _in_months(opened, F.greatest(F.col("own") + 1, F.lit(first)), F.least(F.col("own") + SPAN, F.lit(last)))
    facts = (
        subscribed.where(F.col("month") <= last)
        .unionByName(tickets.select("customer_id", "month", "tickets"), allowMissingColumns=True)
        .unionByName(_known_revenue(revenue_events, first, last), allowMissingColumns=True)
        .groupBy("customer_id", "month")
        .agg(
            F.max(PANEL_LABEL).alias(PANEL_LABEL),
            F.coalesce(F.sum("tickets"), F.lit(0)).alias("tickets_3m"),
            F.coalesce(money_sum("mrr"), zero_money()).alias("mrr_3m"),
        )
    )
    known = customers.select("customer_id", "billing_cycle", date_month_index("signup_date").alias("signup"))
    return facts.where(F.col(PANEL_LABEL).isNotNull()).join(known, "customer_id").select(
        "customer_id",
        F.to_date(F.concat(month_string("month"), F.lit("-01"))).alias("snapshot_date"),
        "billing_cycle",
        (F.col("month") - F.col("signup")).cast("int").alias("tenure_months"),
        "tickets_3m",
        "mrr_3m",
        PANEL_LABEL,
    )


def panel_model_rows(panel: DataFrame) -> DataFrame:
    """Key, snapshot, label and model inputs, these as doubles."""
    flags = feature_columns()
    rows = panel.withColumns({name: flags[name] for name in ("is_annual", "near_renewal")})
    return rows.select(KEY, "snapshot_date", PANEL_LABEL, *[F.col(c).cast("double").alias(c) for c in PANEL_INPUTS])
