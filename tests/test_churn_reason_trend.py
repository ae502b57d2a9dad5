"""Churn reasons per month of churn, on hand-built customers and on dirty tables."""

import datetime as dt
import os

import pytest

from churnwise.operators import churn
from churnwise.plans import reports
from tests.compare import assert_same_rows

SCHEMA = "customer_id bigint, signup_date date, tenure_months int, is_churned int, churn_reason string"


@pytest.fixture()
def customers(spark):
    rows = [
        # A month-end signup still lapses in the right month.
        (1, dt.date(2022, 1, 31), 1, 1, "Too expensive"),
        # Case and space variants of one reason count together.
        (2, dt.date(2022, 2, 1), 0, 1, "too expensive "),
        (3, dt.date(2021, 12, 15), 2, 1, " TOO EXPENSIVE"),
        (4, dt.date(2022, 1, 2), 1, 1, "Poor support"),
        # Unknown tenure gives no month; a missing reason stays NULL.
        (5, dt.date(2022, 3, 3), None, 1, None),
        (6, dt.date(2022, 3, 3), 4, 1, None),
        # Active customers and a NULL churn flag are not churners.
        (7, dt.date(2022, 1, 1), 1, 0, "Too expensive"),
        (8, dt.date(2022, 1, 1), 1, None, "Poor support"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_churn_month_is_signup_month_plus_tenure(spark, customers):
    got = {
        r["customer_id"]: r["m"]
        for r in customers.select("customer_id", churn.churn_month().alias("m")).collect()
    }
    assert got[1] == "2022-02"
    assert got[2] == "2022-02"
    assert got[3] == "2022-02"
    assert got[5] is None
    assert got[6] == "2022-07"


def test_reason_trend_counts_and_shares(customers):
    rows = [tuple(r) for r in churn.churn_reason_trend(customers).collect()]
    assert [r[:3] for r in rows] == [
        (None, None, 1),
        ("2022-02", "too expensive", 3),
        ("2022-02", "poor support", 1),
        ("2022-07", None, 1),
    ]
    assert [r[3] for r in rows] == pytest.approx([100.0, 75.0, 25.0, 100.0])


def test_reason_trend_matches_reference_sql_on_dirty_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(reports.churn_reason_trend(spark, odd), odd, churn.CHURN_REASON_TREND_SQL, ordered=True)
