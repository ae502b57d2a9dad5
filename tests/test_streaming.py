"""Streaming jobs equal their batch counterparts across stops and restarts."""

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnwise.operators import cohorts, features, logistic, revenue, support
from churnwise.operators import scoring as score_ops
from churnwise.plans.jobs import run_logistic_job
from churnwise.sources import tables
from churnwise.streaming import cohort_counts, revenue_trend, scoring, ticket_counts
from churnwise.streaming.event_upsert import run_event_upsert_stream


def _dirs(scratch, name):
    base = os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")
    return base, f"{base}/landing", f"{base}/result", f"{base}/checkpoint"


def _land(df, order_col, landing, parts):
    """Write ``df`` in ``parts`` files ordered by ``order_col``; returns writers
    for the first and second half, so a stream can stop between them."""
    # The ranking window runs over small test tables only.
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order_col)))
    slices = [ranked.where(F.col("_p") == i).drop("_p") for i in range(1, parts + 1)]

    def write(group):
        for s in group:
            s.coalesce(1).write.mode("append").parquet(landing)

    half = parts // 2
    return (lambda: write(slices[:half])), (lambda: write(slices[half:]))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mrr_trend_stream_survives_restart(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    events = tables.revenue_events(spark, odd)
    _, landing, result, ck = _dirs(scratch, "mrr")
    for land in _land(events, "recorded_at", landing, 6):
        land()
        revenue_trend.run_mrr_trend_stream(spark, landing, result, ck)
    expected = revenue.mrr_trend(revenue.current_rows(events))
    _same(expected, revenue_trend.mrr_trend_result(spark, result))


def test_mrr_stream_replay_of_a_file_changes_nothing(spark, small_dir, scratch):
    events = tables.revenue_events(spark, small_dir)
    _, landing, result, ck = _dirs(scratch, "mrr-replay")
    first, second = _land(events, "recorded_at", landing, 4)
    first()
    second()
    first()  # the same rows arrive again as new files
    revenue_trend.run_mrr_trend_stream(spark, landing, result, ck, files_per_batch=2)
    _same(revenue.mrr_trend(revenue.current_rows(events)), revenue_trend.mrr_trend_result(spark, result))


def test_ticket_count_stream(spark, small_dir, scratch):
    tickets = tables.support_tickets(spark, small_dir)
    _, landing, result, ck = _dirs(scratch, "tickets")
    for land in _land(tickets, "opened_at", landing, 4):
        land()
        ticket_counts.run_ticket_count_stream(spark, landing, result, ck)
    _same(support.tickets_by_category(tickets), ticket_counts.ticket_count_result(spark, result))


def test_cohort_stream(spark, small_dir, scratch):
    customers = tables.customers(spark, small_dir)
    events = tables.revenue_events(spark, small_dir)
    _, landing, result, ck = _dirs(scratch, "cohorts")
    for land in _land(events, "recorded_at", landing, 4):
        land()
        cohort_counts.run_cohort_stream(spark, landing, customers, result, ck)
    _same(cohorts.cohort_retention(customers, events), cohort_counts.cohort_stream_result(spark, result))


def test_scoring_stream_uses_saved_model(spark, small_dir, scratch):
    customers = tables.customers(spark, small_dir)
    base, landing, output, ck = _dirs(scratch, "scoring")
    run_logistic_job(customers, f"{base}/job")
    for land in _land(customers, "customer_id", landing, 4):
        land()
        scoring.run_scoring_stream(spark, landing, f"{base}/job/model", output, ck)
    # Expected: the saved pipeline applied to the eligible customers in one batch.
    model = PipelineModel.load(f"{base}/job/model")
    enriched = features.with_features(customers)
    eligible = enriched.where(features.logistic_eligible(enriched))
    expected = score_ops.churn_predictions(score_ops.score_columns(logistic.churn_probability(model, eligible)))
    _same(expected, scoring.scored_result(spark, output))
    quarantined = scoring.quarantine_result(spark, output).count()
    assert quarantined + expected.count() == customers.count()


def test_event_upsert_stream_survives_restart(spark, small_dir, scratch):
    events = tables.revenue_events(spark, small_dir)
    base, landing, _, ck = _dirs(scratch, "upsert")
    table = None
    for land in _land(events, "recorded_at", landing, 4):
        land()
        table = run_event_upsert_stream(spark, landing, f"{base}/table", ck)
    table.compact()
    _same(revenue.current_rows(events), table.current())


def test_mrr_stream_takes_corrections_and_ignores_older_recordings(spark, scratch):
    _, landing, result, ck = _dirs(scratch, "mrr-corrections")
    # Made-up events: id, month, amount, day of recording; one list per batch.
    batches = [
        [(1, "2024-01", 10, 2), (2, "2024-01", 5, 2), (3, None, None, 2), (None, "2024-02", 1, 2)],
        [(1, "2024-02", 12, 3), (2, "2024-01", 99, 1), (3, None, None, 2)],
        [(2, "2024-03", None, 4), (1, "2024-01", 10, 2), (None, "2024-02", 2, 5)],
    ]
    expected = [
        {"2024-01": 15, None: None, "2024-02": 1},
        {"2024-01": 5, None: None, "2024-02": 13},
        {"2024-03": None, None: None, "2024-02": 14},
    ]
    for rows, totals in zip(batches, expected):
        made = spark.createDataFrame(rows, "event_id long, event_month string, mrr int, day int")
        made.selectExpr(
            "event_id", "1L as customer_id", "event_month", "'new' as event_type", "cast(mrr as decimal(18,2)) as mrr", "timestamp_seconds(day * 86400) as recorded_at"
        ).coalesce(1).write.mode("append").parquet(landing)
        revenue_trend.run_mrr_trend_stream(spark, landing, result, ck)
        assert {r["event_month"]: r["total_mrr"] for r in revenue_trend.mrr_trend_result(spark, result).collect()} == totals


def test_ticket_stream_keeps_running_with_a_processing_time_trigger(spark, small_dir, scratch):
    tickets = tables.support_tickets(spark, small_dir)
    _, landing, result, ck = _dirs(scratch, "tickets-live")
    first, second = _land(tickets, "opened_at", landing, 4)
    first()
    second()
    query = ticket_counts.run_ticket_count_stream(
        spark, landing, result, ck, files_per_batch=4, trigger={"processingTime": "1 second"}
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _same(support.tickets_by_category(tickets), ticket_counts.ticket_count_result(spark, result))
