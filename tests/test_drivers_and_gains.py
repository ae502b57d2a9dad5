"""The chi-square tests, the gains table and global ranks against plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from churnwise.functions.numeric import chi_square_p_value
from churnwise.functions.ranking import global_rank
from churnwise.operators.drivers import ATTRIBUTES, churn_driver_tests
from churnwise.operators.evaluation import gains_table, holdout_accuracy


def test_p_values(spark):
    # Known chances: 5% limits of 1, 3 and 10 degrees, and exact ones for 2 and 4.
    cases = [(3.841458821, 1, 0.05), (7.814727903, 3, 0.05), (18.30703805, 10, 0.05), (3.0, 2, math.exp(-1.5)), (3.0, 4, 2.5 * math.exp(-1.5)), (0.0, 5, 1.0), (1e5, 7, 0.0)]
    cases += [(x, 1, math.erfc(math.sqrt(x / 2))) for x in (1e-6, 0.1, 1.0, 9.0, 40.0)]
    got = spark.createDataFrame(cases, "x double, k int, p double").select("p", chi_square_p_value(F.col("x"), F.col("k")).alias("got")).collect()
    assert all(abs(r["p"] - r["got"]) < 1e-6 for r in got)


def test_churn_drivers(spark):
    # Two levels of 20 customers with 10 and 5 churners; one level only; none known.
    rows = [("A" if i < 20 else "B", "one", None, str(i), "x" if i % 2 else None, int(i < 10 or 20 <= i < 25)) for i in range(40)]
    rows += [("A", "other", None, "z", None, None), ("C", "other", None, "z", None, 7)]
    got = {r["attribute"]: tuple(r)[1:] for r in churn_driver_tests(spark.createDataFrame(rows, ", ".join(f"{a} string" for a in ATTRIBUTES) + ", is_churned int")).collect()}
    assert got["plan_name"] == (40, 2, pytest.approx(2.6667, abs=1e-4), 1, pytest.approx(0.1025, abs=1e-4), pytest.approx(0.2582, abs=1e-4))
    assert got["billing_cycle"] == (40, 1, None, None, None, None)
    assert got["industry"] == (0, 0, None, None, None, None)
    assert got["company_size"][:4] == (40, 40, pytest.approx(40.0), 39)
    none = churn_driver_tests(spark.createDataFrame([], ", ".join(f"{a} string" for a in ATTRIBUTES) + ", is_churned int")).collect()
    assert sorted(tuple(r)[:3] for r in none) == sorted((a, 0, 0) for a in ATTRIBUTES)


def test_global_rank_with_one_value_for_most_rows(spark):
    draw = random.Random(2)
    rows = [(i, 0.5 if i % 3 else draw.random()) for i in range(5000)]
    ranked = global_rank(spark.createDataFrame(rows, "id long, x double").repartition(7), F.desc("x"), F.asc("id"))
    assert [r["id"] for r in ranked.orderBy("rank").collect()] == [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert [r["rank"] for r in ranked.orderBy("rank").collect()] == list(range(1, 5001))


@pytest.mark.parametrize("n", [0, 3, 25, 400])
def test_gains(spark, n):
    draw = random.Random(n)
    rows = [(i, int(draw.random() < 0.3), round(draw.random(), 1)) for i in range(n)]
    got = gains_table(spark.createDataFrame(rows, "customer_id long, is_churned int, probability double")).collect()
    expected, churners, caught = {}, sum(r[1] for r in rows), 0
    for rank, row in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])), 1):
        expected.setdefault(-(-10 * rank // n), []).append(row)
    assert [r["decile"] for r in got] == list(expected)
    for r, own in zip(got, expected.values()):
        caught += sum(o[1] for o in own)
        assert (r["customers"], r["churners"]) == (len(own), sum(o[1] for o in own))
        assert r["mean_probability"] == pytest.approx(sum(o[2] for o in own) / len(own))
        assert r["captured"] == (pytest.approx(caught / churners) if churners else None)


def test_accuracy(spark):
    pred = spark.createDataFrame([(1, 1), (0, 1), (0, 0)], "is_churned int, prediction int")
    assert tuple(holdout_accuracy(pred).first()) == (3, 2, pytest.approx(2 / 3))
    assert tuple(holdout_accuracy(pred.limit(0)).first()) == (0, 0, None)
