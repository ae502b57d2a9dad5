"""Relationships between analyses that must hold on dirty data."""

import math
import os

import pytest
from pyspark.sql import functions as F

from churnwise.operators import churn, revenue, support, validation
from churnwise.plans.models import ChurnModels
from churnwise.sources import tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = os.path.join(data_root, "odd")
    return tables.customers(spark, d), tables.revenue_events(spark, d), tables.support_tickets(spark, d)


def test_model_eligibility_matches_blocking_problems(odd):
    c = odd[0]
    flagged = validation.customers_validation(c)
    blocking = flagged.where(F.arrays_overlap("problems", F.array(*[F.lit(x) for x in validation.MODEL_BLOCKING])))
    expected = c.select("customer_id").join(blocking.select("customer_id"), "customer_id", "left_anti")
    got = ChurnModels(c).eligible.select("customer_id")
    assert expected.count() == got.count()
    assert expected.exceptAll(got).count() == 0


def test_split_sizes_and_cover(odd):
    m = ChurnModels(odd[0])
    split = m.split.select("customer_id", "is_churned", "split").toPandas()
    n = len(split)
    assert (split["split"] == "test").sum() == math.ceil(0.2 * n)
    assert split["customer_id"].is_unique
    for label, group in split.groupby("is_churned"):
        share = (group["split"] == "test").mean()
        assert abs(share - 0.2) < 0.02 or len(group) < 50


def test_revenue_bridges_add_up(odd):
    r = odd[1]
    growth = {x["event_month"]: x["total_mrr"] for x in revenue.mrr_growth(r).collect()}
    moves = {x["event_month"]: x for x in revenue.mrr_movements(r).collect()}
    assert set(growth) == set(moves)
    for month, row in moves.items():
        parts = sum(row[c] for c in ("new_mrr", "renewal_mrr", "expansion_mrr", "contraction_mrr", "churn_mrr", "other_mrr"))
        assert parts == row["net_mrr"] == growth[month]
    by_type = revenue.mrr_by_event_type(r).groupBy("event_month").agg(F.sum("total_mrr").alias("s"))
    trend = {x["event_month"]: x["total_mrr"] for x in revenue.mrr_trend(r).collect()}
    for x in by_type.collect():
        assert x["s"] == trend[x["event_month"]]


def test_segment_counts_add_up(odd):
    c = odd[0]
    n = c.count()
    assert churn.churn_rate(c).agg(F.sum("total_customers")).collect()[0][0] == n
    assert churn.billing_churn_breakdown(c).agg(F.sum("user_count")).collect()[0][0] == n
    cube = churn.churn_rate_cube(c)
    for level in range(8):
        assert cube.where(F.col("grouping_level") == level).agg(F.sum("total_customers")).collect()[0][0] == n


def test_ticket_counts_add_up(odd):
    c, _, t = odd
    n = t.count()
    assert support.tickets_by_category(t).agg(F.sum("ticket_count")).collect()[0][0] == n
    assert support.ticket_volume_monthly(t).agg(F.sum("tickets")).collect()[0][0] == n
    summary = revenue.customer_revenue_summary(c, odd[1], t)
    known = t.join(c.select("customer_id"), "customer_id", "left_semi").count()
    assert summary.agg(F.sum("ticket_count")).collect()[0][0] == known
    assert summary.count() == c.count()


def test_validation_partitions_revenue_rows(odd):
    c, r, _ = odd
    reasons = validation.revenue_event_reasons(r, c)
    assert reasons.count() == r.count()
    clean = reasons.where(F.col("reason").isNull())
    assert clean.groupBy("event_id").count().where("count > 1").count() == 0
