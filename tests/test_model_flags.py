"""Churn rate with and without each model flag, on hand-built customers."""

import pytest

from churnwise.operators import churn

SCHEMA = "customer_id bigint, billing_cycle string, acquisition_channel string, tenure_months int, support_tickets int, is_churned int"


@pytest.fixture()
def customers(spark):
    rows = [
        (1, "Annual", "Paid Ads", 10, 4, 1),
        (2, "Annual", "Direct", 14, 3, 0),
        # Case variants and NULL inputs do not raise a flag.
        (3, "annual", "paid ads", 15, None, 1),
        (4, None, None, None, 9, 0),
        # A NULL label counts as a customer but not as a churner.
        (5, "Monthly", "Social Media", 9, 0, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_flag_splits_all_customers(customers):
    rows = {(r["flag"], r["flag_value"]): r for r in churn.churn_rate_by_model_flag(customers).collect()}
    assert sorted(rows) == [(f, v) for f in churn.MODEL_FLAGS for v in (0, 1)]
    for f in churn.MODEL_FLAGS:
        assert rows[(f, 0)]["total_customers"] + rows[(f, 1)]["total_customers"] == 5
    assert (rows[("is_annual", 1)]["total_customers"], rows[("is_annual", 1)]["churned_count"]) == (2, 1)
    assert (rows[("high_churn_channel", 1)]["total_customers"], rows[("high_churn_channel", 1)]["churned_count"]) == (2, 1)
    assert (rows[("near_renewal", 1)]["total_customers"], rows[("near_renewal", 1)]["churned_count"]) == (2, 1)
    assert (rows[("high_support", 1)]["total_customers"], rows[("high_support", 1)]["churned_count"]) == (2, 1)
    assert float(rows[("high_support", 0)]["churn_rate_percentage"]) == pytest.approx(33.33)
