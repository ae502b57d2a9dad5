"""Data-quality checks that quarantine rows the reports or models cannot use.

Each check is a boolean column expression; the failing checks of a row are
collected into an ordered array, so one pass over the table finds every
problem at once.  Checks compare stored text exactly (case and spaces count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.months import is_valid_month
from churnwise.functions.skew import keyed_join
from churnwise.functions.text import normalised

# Canonical values of the customer and ticket domains.
PLANS = ["Starter", "Professional", "Business", "Enterprise"]
CYCLES = ["Annual", "Monthly"]
COMPANY_SIZES = ["1-10", "11-50", "51-200", "201-500", "500+"]
TICKET_CATEGORIES = ["Billing", "Technical", "Onboarding", "Account", "Feature Request"]

# Checks whose failure makes a customer unusable by the churn models.
MODEL_BLOCKING = [
    "unknown_plan", "unknown_size", "null_price", "null_usage", "null_tenure", "null_tickets", "bad_label",
]


def _not_in(c: str, values) -> F.Column:
    return ~F.coalesce(F.col(c).isin(values), F.lit(False))


def _problems(checks) -> F.Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def customer_checks():
    """Ordered (name, failing-condition) pairs for a customer row."""
    usage = F.col("usage_score")
    return [
        ("unknown_plan", _not_in("plan_name", PLANS)),
        ("unknown_cycle", _not_in("billing_cycle", CYCLES)),
        ("unknown_size", _not_in("company_size", COMPANY_SIZES)),
        ("null_price", F.col("monthly_price").isNull()),
        ("null_usage", usage.isNull()),
        ("usage_out_of_range", F.coalesce((usage < 0) | (usage > 100), F.lit(False))),
        ("null_tenure", F.col("tenure_months").isNull()),
        ("null_tickets", F.col("support_tickets").isNull()),
        ("bad_label", _not_in("is_churned", [0, 1])),
        (
            "reason_on_active",
            F.coalesce((F.col("is_churned") == 0) & F.col("churn_reason").isNotNull(), F.lit(False)),
        ),
    ]


def customers_validation(customers: DataFrame) -> DataFrame:
    """Customers failing at least one check, with every failed check in order."""
    return (
        customers.select("customer_id", _problems(customer_checks()).alias("problems"))
        .where(F.size("problems") > 0)
    )


def support_tickets_validation(support_tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Tickets with unknown customers, messy categories or impossible durations."""
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    t = keyed_join(
        support_tickets.select(
            "ticket_id", "customer_id", "category", "resolved_at", "days_to_resolve"
        ),
        known,
        "customer_id",
        "left",
    )
    cat = F.col("category")
    canonical_lower = [v.lower() for v in TICKET_CATEGORIES]
    exact = F.coalesce(cat.isin(TICKET_CATEGORIES), F.lit(False))
    loose = F.coalesce(normalised(cat).isin(canonical_lower), F.lit(False))
    days = F.col("days_to_resolve")
    checks = [
        ("orphan", F.col("_known").isNull()),
        ("null_category", cat.isNull()),
        ("noncanonical_category", cat.isNotNull() & ~exact & loose),
        ("unknown_category", cat.isNotNull() & ~loose),
        ("negative_duration", F.coalesce(days < 0, F.lit(False))),
        ("open_with_duration", F.col("resolved_at").isNull() & days.isNotNull()),
    ]
    return t.select("ticket_id", "customer_id", _problems(checks).alias("problems")).where(
        F.size("problems") > 0
    )


def revenue_event_reasons(revenue_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Every revenue row with ``reason``: the first failing rule, NULL if clean.

    Rules in order: bad_month, null_mrr, null_type, orphan, superseded (a later
    recording of the event exists), duplicate (all but one of identical rows
    reaching this rule).  Identical rows share event_id and recorded_at, so
    the latest recordings of an event pass or fail the first four rules
    together and at most one row per event is clean.
    """
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    rows = keyed_join(revenue_events, known, "customer_id", "left")
    per_event = Window.partitionBy("event_id")
    newest_first = per_event.orderBy(F.desc("recorded_at"))
    rows = rows.withColumn("_latest", F.max("recorded_at").over(per_event)).withColumn(
        "_rn", F.row_number().over(newest_first)
    )
    reason = (
        F.when(~is_valid_month("event_month"), "bad_month")
        .when(F.col("mrr").isNull(), "null_mrr")
        .when(F.col("event_type").isNull(), "null_type")
        .when(F.col("_known").isNull(), "orphan")
        .when(F.col("recorded_at") < F.col("_latest"), "superseded")
        .when(F.col("_rn") > 1, "duplicate")
    )
    return rows.withColumn("reason", reason).drop("_known", "_latest", "_rn")


def revenue_events_validation(revenue_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Failing revenue rows (repeats included) with their first failing rule."""
    return (
        revenue_event_reasons(revenue_events, customers)
        .where(F.col("reason").isNotNull())
        .select("event_id", "recorded_at", "customer_id", "reason")
    )


def revenue_events_clean(revenue_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows passing every rule: at most one per event_id, all columns kept."""
    return (
        revenue_event_reasons(revenue_events, customers)
        .where(F.col("reason").isNull())
        .drop("reason")
    )


CUSTOMERS_VALIDATION_SQL = """
SELECT customer_id, problems FROM (
  SELECT customer_id, list_filter([
    CASE WHEN plan_name IS NULL OR plan_name NOT IN ('Starter','Professional','Business','Enterprise') THEN 'unknown_plan' END,
    CASE WHEN billing_cycle IS NULL OR billing_cycle NOT IN ('Annual','Monthly') THEN 'unknown_cycle' END,
    CASE WHEN company_size IS NULL OR company_size NOT IN ('1-10','11-50','51-200','201-500','500+') THEN 'unknown_size' END,
    CASE WHEN monthly_price IS NULL THEN 'null_price' END,
    CASE WHEN usage_score IS NULL THEN 'null_usage' END,
    CASE WHEN usage_score < 0 OR usage_score > 100 THEN 'usage_out_of_range' END,
    CASE WHEN tenure_months IS NULL THEN 'null_tenure' END,
    CASE WHEN support_tickets IS NULL THEN 'null_tickets' END,
    CASE WHEN is_churned IS NULL OR is_churned NOT IN (0, 1) THEN 'bad_label' END,
    CASE WHEN is_churned = 0 AND churn_reason IS NOT NULL THEN 'reason_on_active' END
  ], lambda x: x IS NOT NULL) AS problems FROM customers)
WHERE len(problems) > 0
"""

SUPPORT_TICKETS_VALIDATION_SQL = """
SELECT ticket_id, customer_id, problems FROM (
  SELECT t.ticket_id, t.customer_id, list_filter([
    CASE WHEN c.customer_id IS NULL THEN 'orphan' END,
    CASE WHEN t.category IS NULL THEN 'null_category' END,
    CASE WHEN t.category NOT IN ('Billing','Technical','Onboarding','Account','Feature Request')
          AND lower(trim(t.category)) IN ('billing','technical','onboarding','account','feature request')
         THEN 'noncanonical_category' END,
    CASE WHEN lower(trim(t.category)) NOT IN ('billing','technical','onboarding','account','feature request')
         THEN 'unknown_category' END,
    CASE WHEN t.days_to_resolve < 0 THEN 'negative_duration' END,
    CASE WHEN t.resolved_at IS NULL AND t.days_to_resolve IS NOT NULL THEN 'open_with_duration' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM support_tickets t LEFT JOIN customers c ON t.customer_id = c.customer_id)
WHERE len(problems) > 0
"""

REVENUE_EVENTS_VALIDATION_SQL = """
WITH r AS (
  SELECT e.*, c.customer_id IS NOT NULL AS known,
         max(e.recorded_at) OVER (PARTITION BY e.event_id) AS latest,
         row_number() OVER (PARTITION BY e.event_id ORDER BY e.recorded_at DESC) AS rn
  FROM revenue_events e LEFT JOIN customers c ON e.customer_id = c.customer_id)
SELECT event_id, recorded_at, customer_id, reason FROM (
  SELECT *, CASE
    WHEN NOT regexp_full_match(coalesce(event_month, ''), '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
    WHEN mrr IS NULL THEN 'null_mrr'
    WHEN event_type IS NULL THEN 'null_type'
    WHEN NOT known THEN 'orphan'
    WHEN recorded_at < latest THEN 'superseded'
    WHEN rn > 1 THEN 'duplicate' END AS reason
  FROM r)
WHERE reason IS NOT NULL
"""
