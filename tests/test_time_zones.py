"""Month bucketing of timestamps is UTC whatever the session time zone."""

import pytest

from churnwise.operators import cohorts, revenue, support
from churnwise.plans import reports
from tests.compare import assert_same_rows

CASES = {
    "ticket_volume_monthly": (reports.ticket_volume_monthly, support.TICKET_VOLUME_MONTHLY_SQL),
    "ticket_backlog_by_month": (reports.ticket_backlog_by_month, support.TICKET_BACKLOG_BY_MONTH_SQL),
    "late_revenue_events": (reports.late_revenue_events, revenue.LATE_REVENUE_EVENTS_SQL),
    "monthly_kpi_summary": (reports.monthly_kpi_summary, revenue.MONTHLY_KPI_SUMMARY_SQL),
    "cohort_retention": (reports.cohort_retention, cohorts.COHORT_RETENTION_SQL),
}


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_reports_ignore_session_time_zone(spark, mid_dir, zone, name):
    build, sql = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_rows(build(spark, mid_dir), mid_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
