"""Declared schemas of the input tables.

Column names and types are the contract between the exports a business hands
over and every job in this library; readers match columns by header name and
cast to these types.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("monthly_price", T.DecimalType(18, 2)),
        T.StructField("billing_cycle", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("company_size", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("usage_score", T.DoubleType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("support_tickets", T.IntegerType()),
        T.StructField("is_churned", T.IntegerType()),
        T.StructField("churn_reason", T.StringType()),
    ]
)

REVENUE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("event_month", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("mrr", T.DecimalType(18, 2)),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

SUPPORT_TICKETS = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("resolved_at", T.TimestampType()),
        T.StructField("days_to_resolve", T.DoubleType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("started_on", T.DateType()),
        T.StructField("ended_on", T.DateType()),
    ]
)

SLA_TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("priority", T.StringType()),
        T.StructField("target_days", T.DoubleType()),
    ]
)

# The tables of the analysis script, which the catalog jobs load and report on.
TABLES = {
    "customers": CUSTOMERS,
    "revenue_events": REVENUE_EVENTS,
    "support_tickets": SUPPORT_TICKETS,
}

CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
