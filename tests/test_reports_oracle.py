"""Each report equals its DuckDB reference SQL on the mid-size tables."""

import os

import pytest

from churnwise.operators import churn, cohorts, forecast, month_close, panel, retention, revenue, subscriptions, support, survival, validation
from churnwise.plans import jobs, reports
from tests.compare import assert_same_rows

CASES = {
    "customer_count": (reports.customer_count, churn.CUSTOMER_COUNT_SQL),
    "tickets_by_category": (reports.tickets_by_category, support.TICKETS_BY_CATEGORY_SQL),
    "churn_rate_by_cycle": (reports.churn_rate_by_cycle, churn.CHURN_RATE_BY_CYCLE_SQL),
    "mrr_by_event_type": (reports.mrr_by_event_type, revenue.MRR_BY_EVENT_TYPE_SQL),
    "cohort_activity": (reports.cohort_activity, cohorts.COHORT_ACTIVITY_SQL),
    "cohort_retention": (reports.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    "support_churn_profile": (reports.support_churn_profile, support.SUPPORT_CHURN_PROFILE_SQL),
    "at_risk_customers": (reports.at_risk_customers, churn.AT_RISK_CUSTOMERS_SQL),
    "churn_status_counts": (reports.churn_status_counts, churn.CHURN_STATUS_COUNTS_SQL),
    "mrr_trend": (reports.mrr_trend, revenue.MRR_TREND_SQL),
    "billing_churn_breakdown": (reports.billing_churn_breakdown, churn.BILLING_CHURN_BREAKDOWN_SQL),
    "churn_by_tenure": (reports.churn_by_tenure, churn.CHURN_BY_TENURE_SQL),
    "churn_reason_share": (reports.churn_reason_share, churn.CHURN_REASON_SHARE_SQL),
    "churn_by_channel": (reports.churn_by_channel, churn.CHURN_BY_CHANNEL_SQL),
    "renewal_outreach": (reports.renewal_outreach, churn.RENEWAL_OUTREACH_SQL),
    "low_usage_alerts": (reports.low_usage_alerts, churn.LOW_USAGE_ALERTS_SQL),
    "arr_recovery": (reports.arr_recovery, churn.ARR_RECOVERY_SQL),
    "executive_summary": (reports.executive_summary, revenue.EXECUTIVE_SUMMARY_SQL),
    "cohort_matrix": (reports.cohort_matrix, cohorts.COHORT_MATRIX_SQL),
    "cohort_retention_rate": (reports.cohort_retention_rate, cohorts.COHORT_RETENTION_RATE_SQL),
    "churn_rate_cube": (reports.churn_rate_cube, churn.CHURN_RATE_CUBE_SQL),
    "tenure_survival_curve": (reports.tenure_survival_curve, survival.TENURE_SURVIVAL_CURVE_SQL),
    "ticket_volume_monthly": (reports.ticket_volume_monthly, support.TICKET_VOLUME_MONTHLY_SQL),
    "ticket_backlog_by_month": (reports.ticket_backlog_by_month, support.TICKET_BACKLOG_BY_MONTH_SQL),
    "support_ticket_reconciliation": (
        reports.support_ticket_reconciliation,
        support.SUPPORT_TICKET_RECONCILIATION_SQL,
    ),
    "mrr_growth": (reports.mrr_growth, revenue.MRR_GROWTH_SQL),
    "mrr_movements": (reports.mrr_movements, revenue.MRR_MOVEMENTS_SQL),
    "monthly_active_customers": (reports.monthly_active_customers, revenue.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "late_revenue_events": (reports.late_revenue_events, revenue.LATE_REVENUE_EVENTS_SQL),
    "orphan_revenue_events": (reports.orphan_revenue_events, revenue.ORPHAN_REVENUE_EVENTS_SQL),
    "customer_revenue_summary": (reports.customer_revenue_summary, revenue.CUSTOMER_REVENUE_SUMMARY_SQL),
    "top_customers_by_revenue": (reports.top_customers_by_revenue, revenue.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "monthly_kpi_summary": (reports.monthly_kpi_summary, revenue.MONTHLY_KPI_SUMMARY_SQL),
    "customers_validation": (reports.customers_validation, validation.CUSTOMERS_VALIDATION_SQL),
    "support_tickets_validation": (
        reports.support_tickets_validation,
        validation.SUPPORT_TICKETS_VALIDATION_SQL,
    ),
    "revenue_events_validation": (
        reports.revenue_events_validation,
        validation.REVENUE_EVENTS_VALIDATION_SQL,
    ),
    "net_revenue_retention": (reports.net_revenue_retention, retention.NET_REVENUE_RETENTION_SQL),
    "arpu_by_plan": (reports.arpu_by_plan, retention.ARPU_BY_PLAN_SQL),
    "churn_rate_by_cohort": (reports.churn_rate_by_cohort, churn.CHURN_RATE_BY_COHORT_SQL),
    "churn_reason_trend": (reports.churn_reason_trend, churn.CHURN_REASON_TREND_SQL),
    "churn_rate_by_model_flag": (reports.churn_rate_by_model_flag, churn.CHURN_RATE_BY_MODEL_FLAG_SQL),
    "subscription_spells": (reports.subscription_spells, subscriptions.SUBSCRIPTION_SPELLS_SQL),
    "monthly_churn_rate": (reports.monthly_churn_rate, subscriptions.MONTHLY_CHURN_RATE_SQL),
    "churn_flag_reconciliation": (reports.churn_flag_reconciliation, subscriptions.CHURN_FLAG_RECONCILIATION_SQL),
    "monthly_churn_panel": (reports.monthly_churn_panel, panel.MONTHLY_CHURN_PANEL_SQL),
    "ticket_subject_churn": (reports.ticket_subject_churn, subscriptions.TICKET_SUBJECT_CHURN_SQL),
    "month_close_run": (jobs.month_close_run, month_close.MONTH_CLOSES_SQL),
    "retained_revenue_forecast": (reports.retained_revenue_forecast, forecast.RETAINED_REVENUE_FORECAST_SQL),
    "first_year_revenue_by_channel": (reports.first_year_revenue_by_channel, retention.FIRST_YEAR_REVENUE_BY_CHANNEL_SQL),
    "activity_subscription_reconciliation": (
        reports.activity_subscription_reconciliation,
        subscriptions.ACTIVITY_SUBSCRIPTION_RECONCILIATION_SQL,
    ),
    "ticket_sla_breaches": (reports.ticket_sla_breaches, support.TICKET_SLA_BREACHES_SQL),
}

ORDERED = {"at_risk_customers", "mrr_trend", "cohort_retention", "churn_by_tenure", "top_customers_by_revenue",
           "monthly_kpi_summary", "ticket_backlog_by_month", "cohort_matrix", "mrr_growth",
           "cohort_retention_rate", "net_revenue_retention", "churn_rate_by_cohort",
           "churn_reason_trend", "churn_rate_by_model_flag"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, mid_dir, name):
    build, sql = CASES[name]
    assert_same_rows(build(spark, mid_dir), mid_dir, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    build, sql = CASES[name]
    assert_same_rows(build(spark, odd), odd, sql, ordered=name in ORDERED)
