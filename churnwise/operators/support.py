"""Support-ticket analyses: volume, backlog, resolution time and churn.

Ticket categories are free-typed ('Billing', ' billing', 'BILLING'); the raw
count keeps them apart so the mess is visible, while the monthly reports
group by a normalised category.  Months of timestamps are UTC months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.months import (
    index_of,
    utc_month,
    utc_month_index,
)
from churnwise.functions.numeric import ratio_pct
from churnwise.functions.text import normalised
from churnwise.operators.revenue import PERIOD_END, PERIOD_START, month_spine

TICKETS_BY_CATEGORY_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS ticket_count FROM support_tickets GROUP BY category
"""

SUPPORT_CHURN_PROFILE_SQL = """
WITH load AS (
    SELECT customer_id, count(*) AS tickets, count(days_to_resolve) AS resolved, sum(days_to_resolve) AS days
    FROM support_tickets GROUP BY customer_id
), totals AS (
    SELECT is_churned, count(*) AS customers, CAST(coalesce(sum(tickets), 0) AS HUGEINT) AS tickets,
           sum(usage_score * coalesce(tickets, 1)) AS usage,
           sum(coalesce(tickets, 1)) FILTER (WHERE usage_score IS NOT NULL) AS usage_rows,
           sum(days) AS days, sum(resolved) AS resolved
    FROM customers LEFT JOIN load USING (customer_id) GROUP BY is_churned
)
SELECT is_churned, usage / usage_rows AS avg_usage,
       CAST(CAST((200 * tickets + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS tickets_per_customer,
       round(days / resolved, 2) AS avg_resolution_time
FROM totals
"""

TICKET_VOLUME_MONTHLY_SQL = """
SELECT strftime(timezone('UTC', opened_at), '%Y-%m') AS month, lower(trim(category)) AS category_norm,
       CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(*) FILTER (WHERE resolved_at IS NULL) AS BIGINT) AS open_tickets,
       avg(days_to_resolve) AS avg_days
FROM support_tickets GROUP BY 1, 2
"""

TICKET_BACKLOG_BY_MONTH_SQL = f"""
WITH months AS (
  SELECT i, strftime(make_date(CAST((i - 1) // 12 AS INT), CAST((i - 1) % 12 + 1 AS INT), 1), '%Y-%m') AS month,
         make_timestamptz(CAST(i // 12 AS INT), CAST(i % 12 + 1 AS INT), 1, 0, 0, 0, 'UTC') AS e
  FROM range({index_of(*PERIOD_START)}, {index_of(*PERIOD_END) + 1}) t(i))
SELECT m.month,
       CAST((SELECT count(*) FROM support_tickets s
             WHERE s.opened_at < m.e AND (s.resolved_at IS NULL OR s.resolved_at >= m.e)) AS BIGINT) AS backlog
FROM months m ORDER BY m.month
"""

SUPPORT_TICKET_RECONCILIATION_SQL = """
WITH t AS (SELECT customer_id, count(*) AS n FROM support_tickets GROUP BY 1)
SELECT c.customer_id, c.support_tickets AS stored_tickets,
       CAST(coalesce(t.n, 0) AS BIGINT) AS actual_tickets,
       CAST(coalesce(t.n, 0) - c.support_tickets AS BIGINT) AS difference
FROM customers c LEFT JOIN t USING (customer_id)
WHERE c.support_tickets IS NULL OR c.support_tickets <> coalesce(t.n, 0)
"""

TICKET_SLA_BREACHES_SQL = """
WITH s AS (SELECT priority, min(target_days) AS target FROM sla_targets WHERE target_days IS NOT NULL GROUP BY 1)
SELECT strftime(timezone('UTC', opened_at), '%Y-%m') AS month, lower(trim(category)) AS category_norm,
       count(*) AS resolved_tickets, count(*) FILTER (WHERE days_to_resolve > target) AS breaches,
       100.0 * breaches / resolved_tickets AS breach_pct
FROM support_tickets t JOIN s USING (priority) WHERE days_to_resolve IS NOT NULL GROUP BY 1, 2
"""


def tickets_by_category(support_tickets: DataFrame) -> DataFrame:
    """Ticket rows per stored category value; NULL is its own group."""
    return support_tickets.groupBy("category").agg(F.count(F.lit(1)).alias("ticket_count"))


def _tickets_per_customer(support_tickets: DataFrame) -> DataFrame:
    return support_tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.sum("days_to_resolve").alias("sum_days"),
        F.count("days_to_resolve").alias("n_days"),
    )


def support_churn_profile(customers: DataFrame, support_tickets: DataFrame) -> DataFrame:
    """Usage, ticket load and resolution time of churned vs active customers.

    Same answer as joining every customer to each of its tickets (or once to
    nothing) and averaging over those pairs: ``avg_usage`` therefore weights
    a customer by ``max(1, tickets)``.  Tickets are first reduced to one row
    per customer, so the join is one-to-one and never fans out, and a hot
    account is a single row.  Orphan tickets do not count.
    """
    per_customer = _tickets_per_customer(support_tickets)
    joined = customers.select("customer_id", "is_churned", "usage_score").join(
        per_customer, "customer_id", "left"
    )
    n = F.coalesce(F.col("n_tickets"), F.lit(0))
    weight = F.greatest(n, F.lit(1))
    usage = F.col("usage_score")
    grouped = joined.groupBy("is_churned").agg(
        F.sum(usage * weight).alias("usage_sum"),
        F.sum(F.when(usage.isNotNull(), weight)).alias("usage_n"),
        F.sum(n).alias("tickets"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("sum_days").alias("days_sum"),
        F.sum("n_days").alias("days_n"),
    )
    per_customer_ratio = F.round(
        F.try_divide(F.col("tickets").cast("decimal(20,0)"), F.col("customers").cast("decimal(20,0)")), 2
    ).cast("decimal(38,2)")
    return grouped.select(
        "is_churned",
        F.try_divide(F.col("usage_sum"), F.col("usage_n").cast("double")).alias("avg_usage"),
        per_customer_ratio.alias("tickets_per_customer"),
        F.round(F.try_divide(F.col("days_sum"), F.col("days_n").cast("double")), 2).alias(
            "avg_resolution_time"
        ),
    )


def resolution_time_quantiles(support_tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of resolution days per
    normalised category (a mergeable sketch per group, relative rank error
    ``1 / accuracy``)."""
    return (
        support_tickets.where(F.col("days_to_resolve").isNotNull())
        .groupBy(normalised("category").alias("category_norm"))
        .agg(
            F.count(F.lit(1)).alias("resolved"),
            F.percentile_approx("days_to_resolve", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("category_norm", "resolved", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def ticket_volume_monthly(support_tickets: DataFrame) -> DataFrame:
    """Tickets, open tickets and mean resolution days per UTC month and
    normalised category."""
    return support_tickets.groupBy(
        utc_month("opened_at").alias("month"), normalised("category").alias("category_norm")
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("resolved_at").isNull(), 1)).alias("open_tickets"),
        F.avg("days_to_resolve").alias("avg_days"),
    )


def ticket_backlog_by_month(
    support_tickets: DataFrame, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Tickets still unresolved at the end of each month of the period.

    A ticket is in month m's backlog when it was opened before the end of m
    and is unresolved at that instant.  Each ticket contributes +1 from its
    opening month and -1 from the later of its opening and resolution months,
    so the backlog is a running sum of per-month deltas: one aggregation to a
    few dozen rows instead of pairing every ticket with every month.  Deltas
    before the period are folded into its first month; later ones are dropped.
    """
    spark = support_tickets.sparkSession
    first, last = index_of(*start), index_of(*end)
    opened = utc_month_index("opened_at")
    closed = F.when(F.col("resolved_at").isNotNull(), utc_month_index("resolved_at"))
    deltas = support_tickets.select(
        F.explode(
            F.array(
                F.struct(opened.alias("idx"), F.lit(1).alias("d")),
                # greatest() skips NULLs, so an open ticket must not get a -1.
                F.struct(F.when(closed.isNotNull(), F.greatest(opened, closed)).alias("idx"), F.lit(-1).alias("d")),
            )
        ).alias("e")
    ).where(F.col("e.idx").isNotNull() & (F.col("e.idx") <= last))
    per_month = deltas.groupBy(F.greatest(F.col("e.idx"), F.lit(first)).alias("idx")).agg(
        F.sum("e.d").alias("delta")
    )
    # The running sum sees one row per month of the period.
    running = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        month_spine(spark, start, end)
        .join(per_month, "idx", "left")
        .select(
            "month",
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("backlog"),
        )
        .orderBy("month")
    )


def support_ticket_reconciliation(
    customers: DataFrame, support_tickets: DataFrame
) -> DataFrame:
    """Customers whose stored ticket count is NULL or differs from their rows."""
    actual = support_tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    joined = customers.select("customer_id", "support_tickets").join(actual, "customer_id", "left")
    actual_n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.where(
        F.col("support_tickets").isNull() | (F.col("support_tickets") != actual_n)
    ).select(
        "customer_id",
        F.col("support_tickets").alias("stored_tickets"),
        actual_n.alias("actual_tickets"),
        (actual_n - F.col("support_tickets")).cast("bigint").alias("difference"),
    )


def ticket_sla_breaches(support_tickets: DataFrame, sla_targets: DataFrame) -> DataFrame:
    """Resolved tickets per UTC month and normalised category, and how many took
    longer than the target of their priority.

    A priority listed several times counts once, with its strictest target.  Open
    tickets and those of priorities without a target are left out.  The planner
    broadcasts the targets by their size.
    """
    targets = sla_targets.where("target_days is not null").groupBy("priority").agg(F.min("target_days").alias("target"))
    resolved = support_tickets.where("days_to_resolve is not null").join(targets, "priority")
    late = F.count_if(F.col("days_to_resolve") > F.col("target"))
    counts = resolved.groupBy(utc_month("opened_at").alias("month"), normalised("category").alias("category_norm")).agg(
        F.count("*").alias("resolved_tickets"), late.alias("breaches")
    )
    return counts.withColumn("breach_pct", ratio_pct("breaches", "resolved_tickets"))
