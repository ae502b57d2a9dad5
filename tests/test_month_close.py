"""Monthly closes, the forecast and risk reasons on small rows made for the test."""

import datetime as dt
import math
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators.forecast import retained_revenue_forecast
from churnwise.operators.month_close import close_books, month_closes
from churnwise.plans import models


def log(spark, *rows):
    at = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    made = [(i, 1, month, "New", None if mrr is None else Decimal(mrr), at(recorded)) for i, month, mrr, recorded in rows]
    return spark.createDataFrame(made, schemas.REVENUE_EVENTS)


def read(closes):
    return sorted((r["event_month"], str(r["close_date"]), *map(int, (r["new_mrr"], r["corrected_mrr"], r["total_mrr"]))) for r in closes.collect())


def test_corrections_and_late_events_change_later_closes(spark):
    events = log(
        spark,
        (1, "2023-05", 100, "2023-05-10"), (1, "2023-05", 80, "2023-06-05"),
        (2, "2023-05", 7, "2023-07-01"),  # recorded as the books close, so the next close has it
        (3, "2023-05", 5, "2023-08-02"), (3, "2023-06", 5, "2023-10-02"),  # moved to another month
        (4, "2023-13", 9, "2023-05-01"), (5, "2023-05", None, "2023-05-01"),
    )
    assert read(month_closes(events)) == [
        ("2023-05", "2023-06-01", 100, 0, 100),
        ("2023-05", "2023-07-01", 0, -20, 80),
        ("2023-05", "2023-08-01", 7, 0, 87),
        ("2023-05", "2023-09-01", 5, 0, 92),
        ("2023-05", "2023-11-01", 0, -5, 87),
        ("2023-06", "2023-11-01", 0, 5, 5),
    ]


def test_stored_closes_stay(spark, scratch):
    books = os.path.join(scratch, f"books-{uuid.uuid4().hex}")
    may = [(1, "2023-05", 100, "2023-05-10"), (2, "2023-05", 1, "2023-06-10")]
    first = read(close_books(log(spark, *may), books, until="2023-06-01"))
    assert first == [("2023-05", "2023-06-01", 100, 0, 100)]
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(books) for f in names if f.startswith("part-")}
    before = files()
    more = log(spark, *may, (3, "2023-05", 50, "2023-05-11"))  # appeared in the log after its month was closed
    both = read(close_books(more, books))
    assert both[0] == first[0] and len(both) == 2 and before.items() <= files().items()
    after = files()
    assert read(close_books(more, books)) == both and files() == after


def test_forecast(spark):
    customers = spark.createDataFrame([("A", 1, 1, Decimal(9)), ("A", 2, 0, Decimal(30)), (None, 3, 0, None), ("A", None, 0, Decimal(1))], "billing_cycle string, tenure_months int, is_churned int, monthly_price decimal(18,2)")
    got = {(r["billing_cycle"], r["months_ahead"]): (r["expected_customers"], r["expected_mrr"]) for r in retained_revenue_forecast(customers).collect()}
    assert len(got) == 26 and got[None, 12] == (1, 0)
    assert [got["A", k] for k in range(3)] == [pytest.approx((p, 30 * p)) for p in (1, 2 / 3, 4 / 9)]


def test_reasons_add_up_to_the_log_odds(spark, mid_dir):
    m = models.models_for(spark, mid_dir)
    reasons = models.churn_risk_reasons(spark, mid_dir)
    per = reasons.groupBy("customer_id").agg(
        F.sum("contribution").alias("total"),
        F.array_sort(F.collect_list(F.struct("reason_rank", "contribution"))).alias("ranked"),
        F.count_distinct("feature").alias("n"),
    )
    rows = per.join(m.scored.select("customer_id", "probability"), "customer_id").collect()
    assert len(rows) == models.predictive_outreach(spark, mid_dir).count() > 0
    for r in rows:
        parts = [c["contribution"] for c in r["ranked"]]
        assert r["n"] == 10 and [c["reason_rank"] for c in r["ranked"]] == list(range(1, 11)) and parts == sorted(parts, reverse=True)
        assert r["total"] + m.logistic.intercept == pytest.approx(math.log(r["probability"] / (1 - r["probability"])), abs=1e-9)
