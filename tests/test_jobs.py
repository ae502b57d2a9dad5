"""The command-line jobs write every output they promise."""

import os
import uuid

import pytest

from churnwise import schemas
from churnwise.operators import revenue
from churnwise.plans import jobs
from churnwise.sources import csv_io, month_store, tables
from churnwise.sources.catalog import save_table
from tests.compare import assert_same_rows


def test_logistic_and_forest_jobs(spark, small_dir, scratch):
    out = os.path.join(scratch, f"logistic-{uuid.uuid4().hex}")
    jobs.main(["logistic", "--customers", os.path.join(small_dir, "customers.parquet"), "--out", out])
    for name in ("model_performance", "feature_importance", "churn_predictions"):
        assert csv_io.read_csv_raw(spark, f"{out}/{name}").count() > 0
    assert os.path.isdir(f"{out}/model") and os.path.isdir(f"{out}/quarantine")
    perf = [r["metric"] for r in csv_io.read_csv_raw(spark, f"{out}/model_performance").collect()]
    assert perf == ["Accuracy", "Precision", "Recall", "F1 Score", "AUC-ROC"]

    # The forest job reads a CSV export of the customers.
    export = os.path.join(scratch, f"customers-export-{uuid.uuid4().hex}")
    csv_io.write_csv(tables.customers(spark, small_dir), export)
    forest_out = os.path.join(scratch, f"forest-{uuid.uuid4().hex}")
    jobs.main(["forest", "--customers", export, "--out", forest_out])
    top = csv_io.read_csv_raw(spark, f"{forest_out}/high_risk_customers").collect()
    probs = [float(r["churn_probability"]) for r in top]
    assert 0 < len(top) <= 50 and probs == sorted(probs, reverse=True)


def test_report_workbook_and_validation_jobs(spark, small_dir, scratch):
    for job, expected in (("report", 11), ("workbook", 10)):
        out = os.path.join(scratch, f"{job}-{uuid.uuid4().hex}")
        jobs.main([job, "--data", small_dir, "--out", out])
        assert len([d for d in os.listdir(out) if not d.startswith(".")]) == expected
    out = os.path.join(scratch, f"validate-{uuid.uuid4().hex}")
    jobs.main(["validate", "--data", small_dir, "--out", out])
    clean = spark.read.parquet(f"{out}/revenue_events_clean")
    quarantine = spark.read.parquet(f"{out}/revenue_events_quarantine")
    total = spark.read.parquet(os.path.join(small_dir, "revenue_events.parquet")).count()
    assert clean.count() + quarantine.count() == total
    assert clean.groupBy("event_id").count().where("count > 1").count() == 0


def test_report_covers_the_tables_it_is_given(spark, small_dir, mid_dir, scratch):
    sizes = lambda report: {r["report"]: r["row_count"] for r in report.collect()}
    for data_dir in (small_dir, mid_dir):
        given = [read(spark, data_dir) for read in (tables.customers, tables.revenue_events, tables.support_tickets)]
        expected = sizes(jobs.run_report(spark, *given, os.path.join(scratch, f"report-{uuid.uuid4().hex}")))
        assert sizes(jobs.sql_report_run(spark, data_dir)) == expected


def test_report_leaves_no_namespace_behind(spark, small_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    assert jobs.sql_report_run(spark, small_dir).count() == 11
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_stored_report(spark, small_dir, mid_dir):
    inputs, results = f"inputs_{uuid.uuid4().hex}", f"results_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {inputs}")
    given = {name: tables.read_table(spark, small_dir, name) for name in schemas.TABLES}
    for name in ("customers", "support_tickets"):
        save_table(given[name], f"{inputs}.{name}")
    with pytest.raises(ValueError, match=f"{inputs}.revenue_events"):
        jobs.run_stored_report(spark, results, inputs)
    assert not spark.catalog.databaseExists(results)
    save_table(given["revenue_events"], f"{inputs}.revenue_events")
    with pytest.raises(ValueError, match="input tables"):
        jobs.run_stored_report(spark, inputs, inputs)
    for _ in range(2):  # a second run replaces the first one's tables
        report = jobs.run_stored_report(spark, results, inputs).orderBy("position").collect()
        assert [r["report"] for r in report] == [name for name, _ in jobs.report_steps(*given.values())]
        for r in report:
            assert spark.table(f"{results}.{r['report']}").count() == r["row_count"]
    assert_same_rows(spark.table(f"{results}.mrr_trend"), small_dir, revenue.MRR_TREND_SQL)
    for name, table in given.items():
        assert spark.table(f"{inputs}.{name}").exceptAll(table).count() == 0
    assert len(spark.catalog.listTables(inputs)) == 3


def test_month_store_keeps_the_rows(spark, small_dir, scratch):
    path = os.path.join(scratch, f"months-{uuid.uuid4().hex}")
    events = tables.revenue_events(spark, small_dir)
    month_store.write_month_store(events, path)
    assert spark.read.parquet(path).columns == [*events.columns, "valid_month"]
    stored = month_store.read_month_store(spark, path)
    assert stored.exceptAll(events).count() == events.exceptAll(stored).count() == 0


def test_export_and_store_match_reference_sql(spark, mid_dir):
    assert_same_rows(jobs.customers_csv_round_trip(spark, mid_dir), mid_dir, jobs.CUSTOMERS_CSV_ROUND_TRIP_SQL)
    assert_same_rows(jobs.revenue_events_month_store(spark, mid_dir), mid_dir, jobs.REVENUE_EVENTS_MONTH_STORE_SQL)


def test_catalog_job_from_the_command_line(spark, small_dir, scratch):
    paths = {}
    for name in schemas.TABLES:
        paths[name] = os.path.join(scratch, f"cli-export-{name}-{uuid.uuid4().hex}")
        csv_io.write_csv(tables.read_table(spark, small_dir, name), paths[name])
    out = os.path.join(scratch, f"cli-rejects-{uuid.uuid4().hex}")
    jobs.main([
        "catalog", "--customers", paths["customers"], "--revenue-events", paths["revenue_events"],
        "--support-tickets", paths["support_tickets"], "--namespace", "cli_check", "--out", out,
    ])
    for name in schemas.TABLES:
        assert spark.table(f"cli_check.{name}").count() == tables.read_table(spark, small_dir, name).count()
