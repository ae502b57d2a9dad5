"""Signup cohorts and their month-by-month activity.

A customer's cohort is its signup month.  An event's offset is the number of
calendar months between the signup month and the event's revenue month, so
only the month parts count.  Any revenue event counts as activity, whatever
its type or amount; events of unknown customers drop out; negative offsets
(revenue before signup) stay; an invalid revenue month gives a NULL offset.

Distinct-customer counts are computed on (customer, month) pairs that are
de-duplicated before the join to customers, so the join and the final count
see each pair once and a hot account contributes a few rows, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.months import date_month_index, month_index
from churnwise.functions.numeric import ratio_pct
from churnwise.functions.skew import keyed_join

COHORT_OFFSETS = list(range(13))

_COHORT_ACTIVITY_BODY = """
SELECT r.customer_id, strftime(c.signup_date, '%Y-%m') AS cohort_month,
       CAST(CASE WHEN regexp_full_match(coalesce(r.event_month, ''), '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN CAST(substr(r.event_month, 1, 4) AS INT) * 12 + CAST(substr(r.event_month, 6, 2) AS INT)
                 - (year(c.signup_date) * 12 + month(c.signup_date)) END AS INTEGER) AS month_number
FROM revenue_events r JOIN customers c ON r.customer_id = c.customer_id
"""

COHORT_ACTIVITY_SQL = _COHORT_ACTIVITY_BODY

COHORT_RETENTION_SQL = f"""
SELECT cohort_month, month_number, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_users
FROM ({_COHORT_ACTIVITY_BODY}) a
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

COHORT_RETENTION_RATE_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL}),
s AS (SELECT strftime(signup_date, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM customers GROUP BY 1)
SELECT r.cohort_month, r.month_number, r.active_users, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       100.0 * r.active_users / s.cohort_size AS retention_pct
FROM r JOIN s USING (cohort_month)
WHERE r.month_number IS NOT NULL
ORDER BY 1, 2
"""

COHORT_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT cohort_month,
""" + ",\n".join(
    f"  max(active_users) FILTER (WHERE month_number = {k}) AS m{k}" for k in COHORT_OFFSETS
) + """
FROM r GROUP BY cohort_month ORDER BY cohort_month
"""


def _cohorts(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        F.date_format("signup_date", "yyyy-MM").alias("cohort_month"),
        date_month_index("signup_date").alias("signup_idx"),
    )


def cohort_activity(customers: DataFrame, revenue_events: DataFrame) -> DataFrame:
    """One row per revenue event of a known customer, with cohort and offset.

    This output is event-level, so the join keeps every row; hot accounts are
    split off and joined against a broadcast of their few customer rows.
    """
    events = revenue_events.select("customer_id", month_index("event_month").alias("event_idx"))
    joined = keyed_join(events, _cohorts(customers), "customer_id", "inner")
    return joined.select(
        "customer_id",
        "cohort_month",
        (F.col("event_idx") - F.col("signup_idx")).cast("int").alias("month_number"),
    )


def _active_pairs(customers: DataFrame, revenue_events: DataFrame) -> DataFrame:
    """Distinct (customer, revenue month) pairs of known customers.

    Each customer's distinct months are collected by one aggregation keyed by
    customer_id (map-side combined, at most a few dozen months per customer,
    however many events), so its output is already partitioned for the join
    and only the customer table is shuffled to meet it.  Months are wrapped
    in a struct so that an invalid (NULL) month is kept as a value.
    """
    months = revenue_events.groupBy("customer_id").agg(
        F.collect_set(F.struct(month_index("event_month").alias("event_idx"))).alias("months")
    )
    return (
        months.join(_cohorts(customers), "customer_id", "inner")
        .select("customer_id", "cohort_month", "signup_idx", F.explode("months").alias("m"))
        .select(
            "customer_id",
            "cohort_month",
            (F.col("m.event_idx") - F.col("signup_idx")).cast("int").alias("month_number"),
        )
    )


def cohort_retention(customers: DataFrame, revenue_events: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month, offset), NULL offset first.

    Pairs are unique per customer and offset, so a plain count is the exact
    distinct count.
    """
    return (
        _active_pairs(customers, revenue_events)
        .groupBy("cohort_month", "month_number")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .orderBy("cohort_month", F.asc_nulls_first("month_number"))
    )


def cohort_sizes(customers: DataFrame) -> DataFrame:
    return customers.groupBy(
        F.date_format("signup_date", "yyyy-MM").alias("cohort_month")
    ).agg(F.count(F.lit(1)).alias("cohort_size"))


def cohort_retention_rate(customers: DataFrame, revenue_events: DataFrame) -> DataFrame:
    """Active users of each cohort and offset as a share of the cohort's size."""
    retention = cohort_retention(customers, revenue_events).where(
        F.col("month_number").isNotNull()
    )
    return (
        retention.join(cohort_sizes(customers), "cohort_month", "inner")
        .select(
            "cohort_month",
            "month_number",
            "active_users",
            "cohort_size",
            ratio_pct(F.col("active_users"), F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_number")
    )


def cohort_matrix(
    customers: DataFrame, revenue_events: DataFrame, offsets=COHORT_OFFSETS
) -> DataFrame:
    """Retention heatmap: one row per cohort, one column ``mK`` per offset.

    The pivot values are given, so no discovery job runs and the schema is
    fixed; empty cells stay NULL and cohorts with activity only outside the
    shown offsets still get a row.
    """
    retention = cohort_retention(customers, revenue_events)
    wide = retention.groupBy("cohort_month").pivot("month_number", list(offsets)).agg(
        F.first("active_users")
    )
    return wide.select(
        "cohort_month", *[F.col(str(k)).cast("bigint").alias(f"m{k}") for k in offsets]
    ).orderBy("cohort_month")


def cohort_retention_approx(
    customers: DataFrame, revenue_events: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Cohort retention with HyperLogLog++ distinct counts.

    Events are reduced to each customer's months before they meet the customers,
    and only sketches are shuffled for the final counts.
    """
    return _active_pairs(customers, revenue_events).groupBy("cohort_month", "month_number").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_users_est")
    )
