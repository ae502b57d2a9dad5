"""Spells, monthly churn, the training panel and the backtest on small made-up rows."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators import panel, subscriptions
from churnwise.operators.support import ticket_sla_breaches
from churnwise.plans import jobs, reports
from churnwise.sources import csv_io, tables


def day(text):
    return text and dt.date.fromisoformat(text)


def periods(spark, *rows):
    return spark.createDataFrame([(i, c, day(a), day(b)) for i, (c, a, b) in enumerate(rows)], schemas.SUBSCRIPTIONS)


def test_spells_join_what_overlaps_or_touches(spark):
    got = subscriptions.subscription_spells(
        periods(
            spark,
            (1, "2022-01-01", "2022-12-01"), (1, "2022-02-01", "2022-03-01"), (1, "2022-06-01", "2023-01-01"),  # one inside another
            (1, "2023-01-01", "2023-02-01"),  # starts as the one before ends
            (1, "2023-02-02", None), (1, "2023-05-01", "2023-06-01"),  # back after a day, still running
            (2, "2022-01-01", "2022-01-01"), (2, "2022-05-01", "2022-04-01"),  # cover no day
            (3, "2022-01-05", None), (3, "2022-01-05", None),
        )
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, day("2022-01-01"), day("2023-02-01"), 4, None),
        (1, 2, day("2023-02-02"), None, 2, 1),
        (3, 1, day("2022-01-05"), None, 2, None),
    ]


def test_monthly_rates_follow_their_laws(spark, data_root):
    odd = os.path.join(data_root, "odd")
    rows = reports.monthly_churn_rate(spark, odd).collect()
    start = {(r["month"], r["billing_cycle"]): r["at_start"] for r in rows}
    assert len(start) == len(rows) == 27 * tables.customers(spark, odd).select("billing_cycle").distinct().count()
    for r in rows:
        assert r["at_end"] == r["at_start"] - r["lost"] + r["gained"]
        year, month = map(int, r["month"].split("-"))
        following = f"{year + month // 12}-{month % 12 + 1:02}"
        assert start.get((following, r["billing_cycle"]), r["at_end"]) == r["at_end"]


def test_back_before_the_month_ends_is_not_lost(spark):
    customers = spark.createDataFrame([(1, "Annual"), (2, None)], "customer_id long, billing_cycle string")
    spells = periods(spark, (1, "2022-01-01", "2022-01-10"), (1, "2022-01-20", "2022-02-15"), (9, "2022-01-01", None))
    rates = subscriptions.monthly_churn_rate(customers, spells, period=((2022, 1), (2022, 3)))
    got = {(r["month"], r["billing_cycle"]): tuple(r)[2:] for r in rates.collect()}
    assert got == {
        ("2022-01", "Annual"): (1, 0, 0, 1, 0.0), ("2022-02", "Annual"): (1, 1, 0, 0, 100.0), ("2022-03", "Annual"): (0, 0, 0, 0, None),
        **{(f"2022-0{m}", None): (0, 0, 0, 0, None) for m in (1, 2, 3)},
    }


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = os.path.join(data_root, "odd")
    return [read(spark, d) for read in (tables.customers, tables.revenue_events, tables.support_tickets, tables.subscriptions)]


def test_later_recordings_never_change_earlier_snapshots(spark, odd):
    customers, events, tickets, spells = odd
    until = "2023-03-01"
    late = events.where("event_month is not null").limit(2000).withColumns({"mrr": F.lit(10**6).cast("decimal(18,2)"), "recorded_at": F.lit("2023-03-01 00:00:00 UTC").cast("timestamp")})
    before = panel.monthly_churn_panel(customers, events, tickets, spells)
    after = panel.monthly_churn_panel(customers, events.unionByName(late), tickets, spells)
    changed = after.exceptAll(before)
    assert changed.where(F.col("snapshot_date") <= until).count() == 0
    assert changed.count() > 0


def test_backtest_saves_model_and_scores(spark, odd, scratch):
    rows = panel.monthly_churn_panel(*odd)
    out = os.path.join(scratch, f"backtest-{uuid.uuid4().hex}")
    got = jobs.run_backtest_job(rows, out).collect()
    tested = rows.where("snapshot_date >= '2023-09-01'")
    assert {r["snapshot_date"].month for r in got} == {9, 10, 11, 12, 1}
    assert sum(r["customers"] for r in got) == tested.count()
    scores = csv_io.read_csv_raw(spark, f"{out}/scores").select("snapshot_date", F.col("churned_3m").cast("int"), F.col("probability").cast("double")).toPandas()
    for r in got:
        own = scores[scores.snapshot_date == str(r["snapshot_date"])]
        left, stayed = own.probability[own.churned_3m == 1].to_numpy(), own.probability[own.churned_3m == 0].to_numpy()
        wins = (left[:, None] > stayed).mean() + (left[:, None] == stayed).mean() / 2
        assert r["churners"] == len(left) and r["auc"] == pytest.approx(wins, abs=1e-9)
    # The saved pipeline scales and scores on its own.
    scored = PipelineModel.load(f"{out}/model").transform(panel.panel_model_rows(tested))
    assert scored.count() == tested.count()
    # Without any churner to learn from, no date has an AUC.
    nobody_left = rows.withColumn("churned_3m", F.when(F.col("snapshot_date") > "2023-06-01", F.col("churned_3m")).otherwise(0))
    assert {r["auc"] for r in jobs.run_backtest_job(nobody_left, f"{out}-none").collect()} == {None}


def test_subjects_of_a_large_account(spark):
    # Account 1 has most tickets; it leaves 90 days after the first ones.
    spells = periods(spark, (1, "2022-01-01", "2022-04-11"), (2, "2022-01-01", None))
    opened = [(1, "2022-01-11", " Slow ")] * 500 + [(1, "2022-01-10", "slow")] * 100 + [(2, "2022-01-11", "SLOW"), (2, "2022-01-11", None), (1, "2022-04-11", "late"), (3, "2022-01-11", "x")]
    tickets = spark.createDataFrame([(c, dt.datetime.fromisoformat(d + "T12:00:00+00:00"), s) for c, d, s in opened], "customer_id long, opened_at timestamp, subject string")
    got = {r["subject_norm"]: r for r in subscriptions.ticket_subject_churn(tickets, spells).collect()}
    assert {s: (r["tickets"], r["before_churn"]) for s, r in got.items()} == {"slow": (601, 500), None: (1, 0)}
    assert got["slow"]["lift"] == pytest.approx(602 / 601) and got[None]["lift"] == 0


def test_targets_listed_twice_do_not_multiply_tickets(spark):
    targets = spark.createDataFrame([(1, "Low", 5.0), (2, "Low", 3.0), (3, "Low", None), (4, "High", None)], schemas.SLA_TARGETS)
    at = dt.datetime(2022, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    tickets = [("Low", 4.0, "A"), ("Low", 3.0, " a"), ("Low", -1.0, "a"), ("Low", None, "a"), ("low", 9.0, "a"), ("High", 9.0, "a"), (None, 9.0, "a")]
    tickets = spark.createDataFrame([(at, *t) for t in tickets], "opened_at timestamp, priority string, days_to_resolve double, category string")
    assert [tuple(r) for r in ticket_sla_breaches(tickets, targets).collect()] == [("2022-01", "a", 3, 1, pytest.approx(100 / 3))]


def spread(months):
    """How many partitions have rows of ``months``."""
    return months.select(F.spark_partition_id().alias("partition")).distinct().count()


def test_months_of_spells_stay_spread(spark):
    rows = periods(spark, *[(customer, "2022-01-01", None) for customer in range(200)])
    months = subscriptions.subscription_spells(rows).select("customer_id", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("month"))
    assert spread(months) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_panel_expands_nothing_in_a_joined_partition(spark):
    made = periods(spark, *[(customer, "2022-01-01", None) for customer in range(200)])
    opened = spark.range(200).select("id", F.lit("2022-06-05").cast("timestamp").alias("opened_at"))
    tickets = spark.createDataFrame([], schemas.SUPPORT_TICKETS).unionByName(
        opened.select(F.col("id").alias("ticket_id"), F.col("id").alias("customer_id"), "opened_at"), allowMissingColumns=True
    )
    customers = spark.createDataFrame([], schemas.CUSTOMERS).unionByName(
        spark.range(200).select(F.col("id").alias("customer_id"), F.lit("2022-01-01").cast("date").alias("signup_date")), allowMissingColumns=True
    )
    rows = panel.monthly_churn_panel(customers, spark.createDataFrame([], schemas.REVENUE_EVENTS), tickets, made)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "RangeFrame, 3" not in plan  # months aren't sorted again to look ahead
    assert rows.agg(F.sum("tickets_3m"), F.sum("churned_3m"), F.count("*")).first() == (600, 0, 22 * 200)


def test_months_with_two_spells_come_once(spark):
    rows = periods(spark, (1, "2022-01-03", "2022-01-05"), (1, "2022-01-20", "2022-03-01"), *[(c, "2022-01-01", None) for c in range(2, 200)])
    none = spark.createDataFrame([], schemas.REVENUE_EVENTS)
    got = subscriptions.activity_subscription_reconciliation(none, rows, period=((2022, 1), (2022, 3)))
    assert [r["subscribed_silent"] for r in got.orderBy("month").collect()] == [199, 199, 198]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "array_distinct" in plan  # one row per customer until months are exploded
