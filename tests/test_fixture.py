"""A small fixture whose answers were worked out by hand.

All rows are made up for the test.  Customer 5 has an unknown plan and
missing values, customer 3 has revenue before its signup month, and
customer 99 exists only in the revenue log.
"""

import datetime as dt
from decimal import Decimal

import pytest

from churnwise import schemas
from churnwise.functions.numeric import exact_percentage
from churnwise.functions.months import month_index
from churnwise.operators import churn, cohorts, revenue, support

D = dt.date
CUSTOMERS = [
    (1, D(2023, 1, 31), "Starter", Decimal("29"), "Annual", "Retail", "1-10", "Paid Ads", 10.0, 14, 4, 1, "Too expensive"),
    (2, D(2023, 1, 5), "Professional", Decimal("79"), "Annual", "Retail", "11-50", "Direct", 39.0, 10, 0, 0, None),
    (3, D(2023, 2, 10), "Business", Decimal("199"), "Annual", "Health", "51-200", "Referral", 40.0, 9, 3, 0, None),
    (4, D(2022, 12, 15), "Enterprise", Decimal("499"), "Monthly", "Health", "500+", "Social Media", 70.0, 15, 0, 1,
     "Missing features"),
    (5, D(2023, 2, 1), "Legacy", Decimal("10"), "Monthly", "Media", None, None, 29.0, None, 0, 0, None),
]
EVENTS = [
    (1, 1, "2023-01", "New", "29"),
    (2, 1, "2023-02", "Renewal", "29"),
    (3, 1, "2023-02", "Expansion", "10"),
    (4, 2, "2023-01", "New", "79"),
    (5, 3, "2023-01", "New", "199"),
    (6, 4, "2023-02", "Contraction", "-100"),
    (7, 99, "2023-02", "Renewal", "5"),
]
TICKETS = [
    (1, 1, "Billing", 2.0),
    (2, 1, "Billing", 4.0),
    (3, 1, "Technical", 6.0),
    (4, 1, "Technical", None),
    (5, 3, "Technical", 1.0),
    (6, 3, "Account", 1.0),
    (7, 3, None, 2.0),
]


@pytest.fixture(scope="module")
def fx(spark):
    c = spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS)
    at = dt.datetime(2023, 3, 1)
    r = spark.createDataFrame(
        [(e, cid, m, t, Decimal(a), at) for e, cid, m, t, a in EVENTS], schemas.REVENUE_EVENTS
    )
    t = spark.createDataFrame(
        [(i, cid, cat, "Normal", at, at if d is not None else None, d, "s", "b") for i, cid, cat, d in TICKETS],
        schemas.SUPPORT_TICKETS,
    )
    return c, r, t


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda x: tuple((v is None, str(v)) for v in x))


def test_tickets_by_category(fx):
    assert rows(support.tickets_by_category(fx[2])) == [("Account", 1), ("Billing", 2), ("Technical", 3), (None, 1)]


def test_churn_rate(fx):
    assert rows(churn.churn_rate(fx[0])) == [
        ("Annual", 3, 1, Decimal("33.33")),
        ("Monthly", 2, 1, Decimal("50.00")),
    ]


def test_cohort_retention(fx):
    assert rows(cohorts.cohort_retention(fx[0], fx[1])) == [
        ("2022-12", 2, 1),
        ("2023-01", 0, 2),
        ("2023-01", 1, 1),
        ("2023-02", -1, 1),
    ]


def test_support_churn_profile(fx):
    got = {r["is_churned"]: r for r in support.support_churn_profile(fx[0], fx[2]).collect()}
    assert got[0]["avg_usage"] == pytest.approx(37.6) and got[1]["avg_usage"] == pytest.approx(22.0)
    assert (got[0]["tickets_per_customer"], got[1]["tickets_per_customer"]) == (Decimal("1.00"), Decimal("2.00"))
    assert (got[0]["avg_resolution_time"], got[1]["avg_resolution_time"]) == (1.33, 4.0)


def test_lists(fx):
    c = fx[0]
    assert [r["customer_id"] for r in churn.at_risk_customers(c).collect()] == [2]
    assert [r["customer_id"] for r in churn.renewal_outreach(c).collect()] == [2]
    assert [r["customer_id"] for r in churn.low_usage_alerts(c).collect()] == [5]
    assert [r["customer_id"] for r in churn.at_risk_customers(c, max_usage=50, k=1).collect()] == [2]


def test_mrr_trend(fx):
    assert [tuple(r) for r in revenue.mrr_trend(fx[1]).collect()] == [
        ("2023-01", Decimal("307.00")),
        ("2023-02", Decimal("-56.00")),
    ]


def test_exact_percentage_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(exact_percentage("a", "b")).collect()]
    assert got == [Decimal("14.38"), None]


def test_invalid_month_gives_null_offset(spark):
    df = spark.createDataFrame([("2023-13",), (" 2023-05",), ("2023-7",), ("2023/07",), ("",), (None,), ("2024-03",)], "m string")
    assert [r[0] for r in df.select(month_index("m")).collect()] == [None] * 6 + [2024 * 12 + 3]
