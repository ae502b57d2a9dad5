"""The analysis reports, each as ``report(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding ``customers.parquet``, ``revenue_events.parquet``
and ``support_tickets.parquet``, and for some reports ``subscriptions.parquet`` or
``sla_targets.parquet``.  Every function
only builds a plan; nothing runs until the caller collects or writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import churn, cohorts, drivers, forecast, panel, retention, revenue, subscriptions, support, survival, validation
from churnwise.sources import tables


def _c(spark, d):
    return tables.customers(spark, d)


def _r(spark, d):
    return tables.revenue_events(spark, d)


def _t(spark, d):
    return tables.support_tickets(spark, d)


def _s(spark, d):
    return tables.subscriptions(spark, d)


# Sanity checks and the eight analyses of the SQL report.

def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customer rows."""
    return churn.customer_count(_c(spark, data_dir))


def revenue_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any five revenue event rows, unchanged."""
    return revenue.revenue_preview(_r(spark, data_dir))


def tickets_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket rows per stored category value."""
    return support.tickets_by_category(_t(spark, data_dir))


def churn_rate_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and exact churn percentage per billing cycle."""
    return churn.churn_rate(_c(spark, data_dir), "billing_cycle")


def mrr_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact MRR per stored month and event type, largest first per month."""
    return revenue.mrr_by_event_type(_r(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revenue event of a known customer with its cohort month and offset."""
    return cohorts.cohort_activity(_c(spark, data_dir), _r(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active customers per cohort month and months since signup."""
    return cohorts.cohort_retention(_c(spark, data_dir), _r(spark, data_dir))


def support_churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage, ticket load and resolution time of churned vs active customers."""
    return support.support_churn_profile(_c(spark, data_dir), _t(spark, data_dir))


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 50 active annual customers with usage below 40, least engaged first."""
    return churn.at_risk_customers(_c(spark, data_dir))


def churn_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL churn flags per churn status."""
    return churn.churn_status_counts(_c(spark, data_dir))


def mrr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact MRR per stored month, in month order."""
    return revenue.mrr_trend(_r(spark, data_dir))


def billing_churn_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows per billing cycle and churn status."""
    return churn.billing_churn_breakdown(_c(spark, data_dir))


# Churn timing, reasons, outreach lists and headline figures.

def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churner counts and shares per billing cycle and tenure month."""
    return churn.churn_by_tenure(_c(spark, data_dir))


def churn_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each churn reason among a billing cycle's churners."""
    return churn.churn_reason_share(_c(spark, data_dir))


def churn_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and exact churn percentage per acquisition channel."""
    return churn.churn_rate(_c(spark, data_dir), "acquisition_channel")


def renewal_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active annual customers at the renewal-outreach month."""
    return churn.renewal_outreach(_c(spark, data_dir))


def low_usage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active customer with usage below 30."""
    return churn.low_usage_alerts(_c(spark, data_dir))


def arr_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual recurring revenue won back if annual churn fell by ten points."""
    return churn.arr_recovery(_c(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures over the three tables."""
    return revenue.executive_summary(_c(spark, data_dir), _r(spark, data_dir), _t(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention heatmap: one row per cohort, columns m0 to m12."""
    return cohorts.cohort_matrix(_c(spark, data_dir), _r(spark, data_dir))


# Segment, cohort and survival analyses.

def cohort_retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention as a share of each cohort's size."""
    return cohorts.cohort_retention_rate(_c(spark, data_dir), _r(spark, data_dir))


def cohort_retention_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention with approximate distinct counts."""
    return cohorts.cohort_retention_approx(_c(spark, data_dir), _r(spark, data_dir))


def churn_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate for every subtotal of plan, billing cycle and channel."""
    return churn.churn_rate_cube(_c(spark, data_dir))


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival per billing cycle and tenure month."""
    return survival.tenure_survival_curve(_c(spark, data_dir))


def usage_quantiles_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate usage quartiles and 90th percentile per churn status."""
    return churn.usage_quantiles_by_status(_c(spark, data_dir))


# Support analyses.

def resolution_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of resolution days per category."""
    return support.resolution_time_quantiles(_t(spark, data_dir))


def ticket_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, open tickets and mean resolution days per UTC month and category."""
    return support.ticket_volume_monthly(_t(spark, data_dir))


def ticket_backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved tickets at the end of each month of the analysis period."""
    return support.ticket_backlog_by_month(_t(spark, data_dir))


def support_ticket_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose stored ticket count disagrees with their ticket rows."""
    return support.support_ticket_reconciliation(_c(spark, data_dir), _t(spark, data_dir))


# Revenue analyses on current rows.

def mrr_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of current MRR."""
    return revenue.mrr_growth(_r(spark, data_dir))


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue bridge by movement type on current rows."""
    return revenue.mrr_movements(_r(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers and rows per valid month (current rows)."""
    return revenue.monthly_active_customers(_r(spark, data_dir))


def monthly_active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per valid month."""
    return revenue.monthly_active_customers_approx(_r(spark, data_dir))


def late_revenue_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows recorded one or more months after their revenue month."""
    return revenue.late_revenue_events(_r(spark, data_dir))


def orphan_revenue_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of unknown customer ids per stored month."""
    return revenue.orphan_revenue_events(_r(spark, data_dir), _c(spark, data_dir))


def customer_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One revenue and support profile per customer."""
    return revenue.customer_revenue_summary(_c(spark, data_dir), _r(spark, data_dir), _t(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the largest current MRR total."""
    return revenue.top_customers_by_revenue(_c(spark, data_dir), _r(spark, data_dir), _t(spark, data_dir))


def monthly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per month of the analysis period."""
    return revenue.monthly_kpi_summary(_c(spark, data_dir), _r(spark, data_dir), _t(spark, data_dir))


# Data-quality checks.

def customers_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers failing any check, with every failed check."""
    return validation.customers_validation(_c(spark, data_dir))


def support_tickets_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets failing any check, with every failed check."""
    return validation.support_tickets_validation(_t(spark, data_dir), _c(spark, data_dir))


def revenue_events_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing revenue rows with the first rule each fails."""
    return validation.revenue_events_validation(_r(spark, data_dir), _c(spark, data_dir))


# Revenue retention and revenue per customer.

def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's current MRR per month as a share of its signup-month MRR."""
    return retention.net_revenue_retention(_c(spark, data_dir), _r(spark, data_dir))


def arpu_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average current MRR per active customer per month and plan."""
    return retention.arpu_by_plan(_c(spark, data_dir), _r(spark, data_dir))


def first_year_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each acquisition channel's customers bring in their first year."""
    return retention.first_year_revenue_by_channel(_c(spark, data_dir), _r(spark, data_dir))


def retained_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of today's customers expected to remain in the next twelve months."""
    return forecast.retained_revenue_forecast(_c(spark, data_dir))


def churn_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and exact churn percentage per signup month."""
    return churn.churn_rate_by_cohort(_c(spark, data_dir))


def churn_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churners per month of churn and normalised reason, with monthly shares."""
    return churn.churn_reason_trend(_c(spark, data_dir))


def churn_rate_by_model_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate with and without each 0/1 input of the churn models."""
    return churn.churn_rate_by_model_flag(_c(spark, data_dir))


# Subscription periods: who was really subscribed, and when they left.

def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken spells of subscription per customer, with the breaks between them."""
    return subscriptions.subscription_spells(_s(spark, data_dir))


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers lost and gained per month and billing cycle, with the churn rate."""
    return subscriptions.monthly_churn_rate(_c(spark, data_dir), _s(spark, data_dir))


def churn_flag_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose churn flag disagrees with their subscription periods."""
    return subscriptions.churn_flag_reconciliation(_c(spark, data_dir), _s(spark, data_dir))


def activity_subscription_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, whether revenue activity agrees with who was subscribed."""
    return subscriptions.activity_subscription_reconciliation(_r(spark, data_dir), _s(spark, data_dir))


def monthly_churn_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training row per subscribed customer and month, as known at the time."""
    return panel.monthly_churn_panel(_c(spark, data_dir), _r(spark, data_dir), _t(spark, data_dir), _s(spark, data_dir))


# What comes before churn, and what drives it.

def ticket_subject_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often tickets of each subject come shortly before the customer leaves."""
    return subscriptions.ticket_subject_churn(_t(spark, data_dir), _s(spark, data_dir))


def churn_driver_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test and strength of each customer attribute's link with churn."""
    return drivers.churn_driver_tests(_c(spark, data_dir))


def ticket_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets resolved later than their priority's target, per month and category."""
    return support.ticket_sla_breaches(_t(spark, data_dir), tables.sla_targets(spark, data_dir))
