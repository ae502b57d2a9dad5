"""Approximate quantiles and distinct counts stay within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import churn, cohorts, revenue, support
from churnwise.functions.skew import keyed_join
from churnwise.sources import tables


def _rank_ok(values, q, estimate):
    """True when ``estimate`` is a value whose rank range overlaps
    ceil(q * n) +/- 0.01 * n."""
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    target = math.ceil(q * n)
    lo_rank = np.searchsorted(v, estimate, side="left") + 1
    hi_rank = np.searchsorted(v, estimate, side="right")
    return hi_rank >= lo_rank and hi_rank >= target - 0.01 * n and lo_rank <= target + 0.01 * n


def test_usage_quantiles(spark, mid_dir):
    c = tables.customers(spark, mid_dir)
    pdf = c.select("is_churned", "usage_score").where(F.col("usage_score").isNotNull()).toPandas()
    for row in churn.usage_quantiles_by_status(c).collect():
        group = pdf[pdf["is_churned"].isna()] if row["is_churned"] is None else pdf[pdf["is_churned"] == row["is_churned"]]
        vals = group["usage_score"].to_numpy()
        assert row["n"] == len(vals)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            assert _rank_ok(vals, q, row[name]), (row, name)


def test_resolution_time_quantiles(spark, mid_dir):
    t = tables.support_tickets(spark, mid_dir)
    pdf = (
        t.where(F.col("days_to_resolve").isNotNull())
        .select(F.lower(F.trim("category")).alias("c"), "days_to_resolve")
        .toPandas()
    )
    for row in support.resolution_time_quantiles(t).collect():
        group = pdf[pdf["c"].isna()] if row["category_norm"] is None else pdf[pdf["c"] == row["category_norm"]]
        vals = group["days_to_resolve"].to_numpy()
        assert row["resolved"] == len(vals)
        assert _rank_ok(vals, 0.5, row["p50"]) and _rank_ok(vals, 0.9, row["p90"])


def test_approx_distinct_within_five_percent(spark, mid_dir):
    r = tables.revenue_events(spark, mid_dir)
    c = tables.customers(spark, mid_dir)
    exact = {x["event_month"]: x["active_customers"] for x in revenue.monthly_active_customers(r).collect()}
    approx = {x["event_month"]: x["active_customers_est"] for x in revenue.monthly_active_customers_approx(r).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    def key(x):
        return (x["cohort_month"], x["month_number"])

    exact_c = {key(x): x["active_users"] for x in cohorts.cohort_retention(c, r).collect()}
    approx_c = {key(x): x["active_users_est"] for x in cohorts.cohort_retention_approx(c, r).collect()}
    assert set(exact_c) == set(approx_c)
    assert all(abs(approx_c[k] - exact_c[k]) <= 0.05 * exact_c[k] for k in exact_c)


@pytest.mark.parametrize("share", [0.0001, 0.5])
def test_hot_key_split_keeps_every_row(spark, mid_dir, share):
    r = tables.revenue_events(spark, mid_dir).select("event_id", "customer_id")
    c = tables.customers(spark, mid_dir).select("customer_id", "plan_name")
    for how in ("inner", "left", "left_anti"):
        plain = r.join(c, "customer_id", how)
        split = keyed_join(r, c, "customer_id", how, hot_share=share)
        assert plain.count() == split.count()
        assert plain.exceptAll(split.select(*plain.columns)).count() == 0
