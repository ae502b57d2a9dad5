"""Recurring-revenue analyses over the revenue event log.

The log is append-only and dirty: exact re-deliveries, corrections sent later
with a new amount (the latest recording wins), rows recorded months after
their revenue month, malformed months and unknown customers.  Two views are
offered:

* *as stored* -- every row counts, which is what the raw SQL reports show;
* *current* -- one row per ``event_id``, its latest recording, which is what
  revenue figures should be computed from.

All money is summed as exact decimals.  Aggregations are keyed by month or
by (customer, month) and are partially combined on the map side, so the one
very large account collapses to a few rows per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.months import (
    date_month_index,
    index_of,
    is_valid_month,
    month_index,
    month_string,
    utc_month_index,
    valid_month,
)
from churnwise.functions.numeric import exact_percentage, money_sum



def zero_money():
    """A ``decimal(28,2)`` zero, the value of an empty exact sum."""
    return F.lit(0).cast("decimal(28,2)")

# First and last month of the analysis period.
PERIOD_START = (2022, 1)
PERIOD_END = (2024, 3)

EVENT_COLUMNS = ["event_id", "customer_id", "event_month", "event_type", "mrr", "recorded_at"]

MRR_BY_EVENT_TYPE_SQL = """
SELECT event_month, event_type, CAST(sum(mrr) AS DECIMAL(28,2)) AS total_mrr
FROM revenue_events GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, total_mrr DESC
"""

MRR_TREND_SQL = """
SELECT event_month, CAST(sum(mrr) AS DECIMAL(28,2)) AS total_mrr
FROM revenue_events GROUP BY event_month ORDER BY event_month NULLS FIRST
"""

# Shared DuckDB fragments: a valid month and the current row of each event.
VALID_MONTH_SQL = "regexp_full_match(coalesce({c}, ''), '[0-9]{{4}}-(0[1-9]|1[0-2])')"
CURRENT_ROWS_SQL = """
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC) AS rn
    FROM revenue_events) WHERE rn = 1)
"""

MRR_GROWTH_SQL = f"""
WITH {CURRENT_ROWS_SQL},
m AS (
  SELECT event_month,
         CAST(substr(event_month, 1, 4) AS INT) * 12 + CAST(substr(event_month, 6, 2) AS INT) AS idx,
         CAST(coalesce(sum(mrr), 0) AS DECIMAL(28,2)) AS total_mrr
  FROM current WHERE {VALID_MONTH_SQL.format(c='event_month')}
  GROUP BY event_month)
SELECT a.event_month, a.total_mrr, b.total_mrr AS prev_total_mrr,
       CASE WHEN b.total_mrr IS NULL OR b.total_mrr = 0 THEN NULL
            ELSE CAST(a.total_mrr - b.total_mrr AS DOUBLE) * 100.0 / CAST(b.total_mrr AS DOUBLE) END AS growth_pct
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1
ORDER BY a.event_month
"""

MRR_MOVEMENTS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT event_month,
  CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'New'), 0) AS DECIMAL(28,2)) AS new_mrr,
  CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'Renewal'), 0) AS DECIMAL(28,2)) AS renewal_mrr,
  CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'Expansion'), 0) AS DECIMAL(28,2)) AS expansion_mrr,
  CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'Contraction'), 0) AS DECIMAL(28,2)) AS contraction_mrr,
  CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'Churn'), 0) AS DECIMAL(28,2)) AS churn_mrr,
  CAST(coalesce(sum(mrr) FILTER (WHERE event_type IS NULL OR event_type NOT IN
       ('New', 'Renewal', 'Expansion', 'Contraction', 'Churn')), 0) AS DECIMAL(28,2)) AS other_mrr,
  CAST(coalesce(sum(mrr), 0) AS DECIMAL(28,2)) AS net_mrr
FROM current WHERE {VALID_MONTH_SQL.format(c='event_month')}
GROUP BY event_month
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT event_month, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS event_rows
FROM current WHERE {VALID_MONTH_SQL.format(c='event_month')}
GROUP BY event_month
"""

LATE_REVENUE_EVENTS_SQL = f"""
WITH v AS (
  SELECT event_month, mrr,
         (year(timezone('UTC', recorded_at)) * 12 + month(timezone('UTC', recorded_at)))
         - (CAST(substr(event_month, 1, 4) AS INT) * 12 + CAST(substr(event_month, 6, 2) AS INT)) AS lag_months
  FROM revenue_events WHERE {VALID_MONTH_SQL.format(c='event_month')})
SELECT event_month, CAST(lag_months AS INTEGER) AS lag_months, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(sum(mrr) AS DECIMAL(28,2)) AS late_mrr
FROM v WHERE lag_months >= 1 GROUP BY event_month, lag_months
"""

ORPHAN_REVENUE_EVENTS_SQL = """
SELECT event_month, CAST(count(*) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS orphan_customers,
       CAST(sum(mrr) AS DECIMAL(28,2)) AS orphan_mrr
FROM revenue_events r
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
GROUP BY event_month
"""

REVENUE_EVENTS_UPSERT_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT event_id, customer_id, event_month, event_type, mrr, recorded_at FROM current
"""

MRR_TREND_CURRENT_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT event_month, CAST(sum(mrr) AS DECIMAL(28,2)) AS total_mrr
FROM current GROUP BY event_month ORDER BY event_month NULLS FIRST
"""

CUSTOMER_REVENUE_SUMMARY_SQL = f"""
WITH {CURRENT_ROWS_SQL},
r AS (
  SELECT customer_id, count(*) AS event_count, sum(mrr) AS total_mrr,
         min(event_month) FILTER (WHERE {VALID_MONTH_SQL.format(c='event_month')}) AS first_month,
         max(event_month) FILTER (WHERE {VALID_MONTH_SQL.format(c='event_month')}) AS last_month
  FROM current GROUP BY customer_id),
t AS (
  SELECT customer_id, count(*) AS ticket_count, count(*) FILTER (WHERE resolved_at IS NULL) AS open_tickets
  FROM support_tickets GROUP BY customer_id)
SELECT c.customer_id,
       CAST(coalesce(r.event_count, 0) AS BIGINT) AS event_count,
       CAST(coalesce(r.total_mrr, 0) AS DECIMAL(28,2)) AS total_mrr,
       r.first_month, r.last_month,
       CAST(coalesce(t.ticket_count, 0) AS BIGINT) AS ticket_count,
       CAST(coalesce(t.open_tickets, 0) AS BIGINT) AS open_tickets
FROM customers c LEFT JOIN r USING (customer_id) LEFT JOIN t USING (customer_id)
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH s AS ({CUSTOMER_REVENUE_SUMMARY_SQL})
SELECT s.customer_id, c.plan_name, s.total_mrr,
       CAST(row_number() OVER (ORDER BY s.total_mrr DESC, s.customer_id) AS INTEGER) AS revenue_rank
FROM s JOIN customers c USING (customer_id)
ORDER BY revenue_rank LIMIT 100
"""

MONTHLY_KPI_SUMMARY_SQL = f"""
WITH {CURRENT_ROWS_SQL},
months AS (
  SELECT strftime(make_date(CAST((i - 1) // 12 AS INT), CAST((i - 1) % 12 + 1 AS INT), 1), '%Y-%m') AS month
  FROM range({index_of(*PERIOD_START)}, {index_of(*PERIOD_END) + 1}) t(i)),
r AS (
  SELECT event_month AS month, sum(mrr) AS total_mrr, count(DISTINCT customer_id) AS active_customers,
         count(*) FILTER (WHERE event_type = 'Churn') AS churn_events
  FROM current WHERE {VALID_MONTH_SQL.format(c='event_month')} GROUP BY 1),
s AS (SELECT strftime(signup_date, '%Y-%m') AS month, count(*) AS new_signups FROM customers GROUP BY 1),
t AS (SELECT strftime(timezone('UTC', opened_at), '%Y-%m') AS month, count(*) AS tickets_opened
      FROM support_tickets GROUP BY 1)
SELECT m.month,
       CAST(coalesce(r.total_mrr, 0) AS DECIMAL(28,2)) AS total_mrr,
       CAST(coalesce(r.active_customers, 0) AS BIGINT) AS active_customers,
       CAST(coalesce(r.churn_events, 0) AS BIGINT) AS churn_events,
       CAST(coalesce(s.new_signups, 0) AS BIGINT) AS new_signups,
       CAST(coalesce(t.tickets_opened, 0) AS BIGINT) AS tickets_opened
FROM months m LEFT JOIN r USING (month) LEFT JOIN s USING (month) LEFT JOIN t USING (month)
ORDER BY m.month
"""

EXECUTIVE_SUMMARY_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM customers) AS total_customers,
       (SELECT CAST(count(*) AS BIGINT) FROM revenue_events) AS revenue_event_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM support_tickets) AS ticket_rows,
       (SELECT min(event_month) FROM revenue_events WHERE {VALID_MONTH_SQL.format(c='event_month')}) AS first_month,
       (SELECT max(event_month) FROM revenue_events WHERE {VALID_MONTH_SQL.format(c='event_month')}) AS last_month,
       (SELECT CAST(sum(is_churned) AS BIGINT) FROM customers) AS churned_customers,
       (SELECT CAST(CAST(sign(sum(is_churned)) * ((20000 * abs(CAST(sum(is_churned) AS HUGEINT)) + count(*))
               // (2 * count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) FROM customers) AS churn_rate_percentage
"""


def revenue_preview(revenue_events: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the log, unchanged (a sanity check; reads one split)."""
    return revenue_events.limit(n)


def mrr_by_event_type(revenue_events: DataFrame) -> DataFrame:
    """Exact MRR per (month, type) as stored; largest total first per month."""
    return (
        revenue_events.groupBy("event_month", "event_type")
        .agg(money_sum("mrr").alias("total_mrr"))
        .orderBy(F.asc_nulls_first("event_month"), F.desc("total_mrr"))
    )


def mrr_trend(revenue_events: DataFrame) -> DataFrame:
    """Exact MRR per stored month string, in month order, NULL month first."""
    return (
        revenue_events.groupBy("event_month")
        .agg(money_sum("mrr").alias("total_mrr"))
        .orderBy(F.asc_nulls_first("event_month"))
    )


def current_rows(revenue_events: DataFrame) -> DataFrame:
    """One row per event_id: its latest recording.

    Rows sharing event_id and recorded_at are identical copies, so the first
    row in descending recording order is well defined.  This is one shuffle
    by event_id and a sort within it; columns a caller does not use are
    pruned from the scan.  Spark applies the ``rank = 1`` limit per input
    split before the shuffle (a partial window group limit), so even an
    event id re-sent millions of times ships at most one row per split.
    """
    newest_first = Window.partitionBy("event_id").orderBy(F.desc("recorded_at"))
    return (
        revenue_events.withColumn("_recording_rank", F.row_number().over(newest_first))
        .where(F.col("_recording_rank") == 1)
        .drop("_recording_rank")
    )


def _valid_current(revenue_events: DataFrame) -> DataFrame:
    return current_rows(revenue_events).where(is_valid_month("event_month"))


def _monthly_totals(current: DataFrame) -> DataFrame:
    return current.groupBy("event_month").agg(
        F.coalesce(money_sum("mrr"), zero_money()).alias("total_mrr")
    )


def mrr_growth(revenue_events: DataFrame) -> DataFrame:
    """Month-over-month growth of current MRR over valid months.

    The previous value is that of the calendar month just before (NULL if that
    month has no row).  ``lag`` runs over the per-month aggregate only, a few
    dozen rows, and is kept only when it is the adjacent calendar month.
    """
    totals = _monthly_totals(_valid_current(revenue_events)).withColumn(
        "idx", month_index("event_month")
    )
    in_order = Window.orderBy("idx")
    adjacent = F.lag("idx").over(in_order) == F.col("idx") - 1
    prev = F.when(adjacent, F.lag("total_mrr").over(in_order))
    growth = F.when(
        F.col("prev_total_mrr").isNull() | (F.col("prev_total_mrr") == 0), F.lit(None)
    ).otherwise(
        (F.col("total_mrr") - F.col("prev_total_mrr")).cast("double")
        * F.lit(100.0)
        / F.col("prev_total_mrr").cast("double")
    )
    return (
        totals.withColumn("prev_total_mrr", prev)
        .select("event_month", "total_mrr", "prev_total_mrr", growth.cast("double").alias("growth_pct"))
        .orderBy("event_month")
    )


MOVEMENT_TYPES = [
    ("new_mrr", "New"),
    ("renewal_mrr", "Renewal"),
    ("expansion_mrr", "Expansion"),
    ("contraction_mrr", "Contraction"),
    ("churn_mrr", "Churn"),
]


def mrr_movements(revenue_events: DataFrame) -> DataFrame:
    """Monthly revenue bridge of current rows: one exact sum per movement type.

    Types match exactly; case variants and NULL types land in ``other_mrr``,
    so the six columns always add up to ``net_mrr``.
    """
    known = [t for _, t in MOVEMENT_TYPES]
    et = F.col("event_type")
    aggs = [
        F.coalesce(money_sum(F.when(et == t, F.col("mrr"))), zero_money()).alias(name)
        for name, t in MOVEMENT_TYPES
    ]
    other = F.coalesce(~et.isin(known), F.lit(True))
    aggs.append(F.coalesce(money_sum(F.when(other, F.col("mrr"))), zero_money()).alias("other_mrr"))
    aggs.append(F.coalesce(money_sum("mrr"), zero_money()).alias("net_mrr"))
    return _valid_current(revenue_events).groupBy("event_month").agg(*aggs)


def monthly_active_customers(revenue_events: DataFrame) -> DataFrame:
    """Exact distinct customers and row count per valid month (current rows)."""
    return _valid_current(revenue_events).groupBy("event_month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("event_rows"),
    )


def monthly_active_customers_approx(
    revenue_events: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per valid month.

    Needs no deduplication (repeats do not change a distinct count) and
    shuffles one sketch per month per task instead of customer ids.
    """
    return (
        revenue_events.where(is_valid_month("event_month"))
        .groupBy("event_month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est"))
    )


def late_revenue_events(revenue_events: DataFrame) -> DataFrame:
    """Rows recorded one or more calendar months (UTC) after their month."""
    lag = utc_month_index("recorded_at") - month_index("event_month")
    return (
        revenue_events.where(is_valid_month("event_month"))
        .select("event_month", "mrr", lag.cast("int").alias("lag_months"))
        .where(F.col("lag_months") >= 1)
        .groupBy("event_month", "lag_months")
        .agg(F.count(F.lit(1)).alias("late_rows"), money_sum("mrr").alias("late_mrr"))
    )


def orphan_revenue_events(revenue_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue of customer ids with no customer row, per stored month.

    Events are first reduced to one row per (customer, month), which also
    collapses any hot account, and only those rows meet the anti-join.
    Each surviving row is one distinct customer of its month.
    """
    per_customer = revenue_events.groupBy("customer_id", "event_month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("mrr").alias("mrr")
    )
    orphans = per_customer.join(customers.select("customer_id"), "customer_id", "left_anti")
    return orphans.groupBy("event_month").agg(
        F.sum("rows").cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_customers"),
        money_sum("mrr").alias("orphan_mrr"),
    )


def customer_revenue_summary(
    customers: DataFrame,
    revenue_events: DataFrame,
    support_tickets: DataFrame,
    with_plan: bool = False,
) -> DataFrame:
    """One revenue and support profile per customer row.

    Both fact tables are aggregated per customer before the joins, so the
    joins are one-to-one and the large account is a single row.
    """
    current = current_rows(revenue_events)
    vm = valid_month("event_month")
    revenue = current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        money_sum("mrr").alias("total_mrr"),
        F.min(vm).alias("first_month"),
        F.max(vm).alias("last_month"),
    )
    tickets = support_tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count(F.when(F.col("resolved_at").isNull(), 1)).alias("open_tickets"),
    )
    return (
        customers.select("customer_id", "plan_name")
        .join(revenue, "customer_id", "left")
        .join(tickets, "customer_id", "left")
        .select(
            "customer_id",
            *(["plan_name"] if with_plan else []),
            F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
            F.coalesce("total_mrr", zero_money()).alias("total_mrr"),
            "first_month",
            "last_month",
            F.coalesce("ticket_count", F.lit(0)).cast("bigint").alias("ticket_count"),
            F.coalesce("open_tickets", F.lit(0)).cast("bigint").alias("open_tickets"),
        )
    )


def top_customers_by_revenue(
    customers: DataFrame, revenue_events: DataFrame, support_tickets: DataFrame, k: int = 100
) -> DataFrame:
    """The ``k`` customers with the largest current MRR total, ranked 1..k."""
    top = (
        customer_revenue_summary(customers, revenue_events, support_tickets, with_plan=True)
        .orderBy(F.desc("total_mrr"), "customer_id")
        .limit(k)
    )
    # The ranking window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("total_mrr"), "customer_id"))
    return top.select("customer_id", "plan_name", "total_mrr", rank.cast("int").alias("revenue_rank"))


def month_spine(spark: SparkSession, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """One row per month of the analysis period: ``idx`` and ``month``."""
    return spark.range(index_of(*start), index_of(*end) + 1).select(
        F.col("id").cast("int").alias("idx"), month_string(F.col("id")).alias("month")
    )


def monthly_kpi_summary(
    customers: DataFrame, revenue_events: DataFrame, support_tickets: DataFrame
) -> DataFrame:
    """Headline figures per month of the analysis period, empty months included.

    Each fact is aggregated to one row per month before it meets the spine.
    """
    spark = customers.sparkSession
    revenue = (
        _valid_current(revenue_events)
        .groupBy(month_index("event_month").alias("idx"))
        .agg(
            money_sum("mrr").alias("total_mrr"),
            F.count_distinct("customer_id").alias("active_customers"),
            F.count(F.when(F.col("event_type") == "Churn", 1)).alias("churn_events"),
        )
    )
    signups = customers.groupBy(date_month_index("signup_date").alias("idx")).agg(
        F.count(F.lit(1)).alias("new_signups")
    )
    tickets = support_tickets.groupBy(utc_month_index("opened_at").alias("idx")).agg(
        F.count(F.lit(1)).alias("tickets_opened")
    )
    return (
        month_spine(spark)
        .join(revenue, "idx", "left")
        .join(signups, "idx", "left")
        .join(tickets, "idx", "left")
        .select(
            "month",
            F.coalesce("total_mrr", zero_money()).alias("total_mrr"),
            F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
            F.coalesce("churn_events", F.lit(0)).cast("bigint").alias("churn_events"),
            F.coalesce("new_signups", F.lit(0)).cast("bigint").alias("new_signups"),
            F.coalesce("tickets_opened", F.lit(0)).cast("bigint").alias("tickets_opened"),
        )
        .orderBy("month")
    )


def executive_summary(
    customers: DataFrame, revenue_events: DataFrame, support_tickets: DataFrame
) -> DataFrame:
    """One row of headline figures over all three tables.

    The three tables are projected to a few columns, stacked and reduced by a
    single global aggregation, so each is scanned once and no join is needed.
    """
    nul_int = F.lit(None).cast("int")
    nul_str = F.lit(None).cast("string")
    c = customers.select(
        F.lit(1).alias("c"), F.lit(0).alias("r"), F.lit(0).alias("t"),
        F.col("is_churned"), nul_str.alias("m"),
    )
    r = revenue_events.select(
        F.lit(0).alias("c"), F.lit(1).alias("r"), F.lit(0).alias("t"),
        nul_int.alias("is_churned"), valid_month("event_month").alias("m"),
    )
    t = support_tickets.select(
        F.lit(0).alias("c"), F.lit(0).alias("r"), F.lit(1).alias("t"),
        nul_int.alias("is_churned"), nul_str.alias("m"),
    )
    return (
        c.unionByName(r)
        .unionByName(t)
        .agg(
            F.sum("c").cast("bigint").alias("total_customers"),
            F.sum("r").cast("bigint").alias("revenue_event_rows"),
            F.sum("t").cast("bigint").alias("ticket_rows"),
            F.min("m").alias("first_month"),
            F.max("m").alias("last_month"),
            F.sum("is_churned").cast("bigint").alias("churned_customers"),
        )
        .withColumn(
            "churn_rate_percentage",
            exact_percentage("churned_customers", "total_customers"),
        )
    )
