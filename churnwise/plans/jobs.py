"""End-to-end jobs that write their outputs, runnable from the command line.

    python -m churnwise logistic --customers PATH --out DIR
    python -m churnwise forest   --customers PATH --out DIR
    python -m churnwise report   --data DIR --out DIR
    python -m churnwise report   [--namespace saas_analytics] --out DIR
    python -m churnwise catalog-report [--namespace saas_analytics] --results NAMESPACE
    python -m churnwise backtest --data DIR --out DIR
    python -m churnwise close    --data DIR --out BOOKS [--until 2024-04-01]
    python -m churnwise workbook --data DIR --out DIR
    python -m churnwise validate --data DIR --out DIR
    python -m churnwise catalog  --customers CSV --revenue-events CSV --support-tickets CSV \
                                 [--namespace saas_analytics] --out REJECTS_DIR

``--customers`` takes a Parquet dataset (``*.parquet``) or a CSV export.
The ``(spark, data_dir)`` functions run the same jobs into a fresh folder
under the session's ``spark.checkpoint.dir`` and return their main result.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import churn, cohorts, evaluation, logistic, month_close, panel, revenue, scoring, support, validation
from churnwise.plans import reports
from churnwise.plans.models import ChurnModels, models_for
from churnwise.session import materialize, run_dir
from churnwise import schemas
from churnwise.sources import csv_io, month_store, tables
from churnwise.sources.catalog import NAMESPACE, catalog_tables, load_catalog, save_table, use_namespace
from churnwise.sources.tables import read_export


# Logistic churn model.

def run_logistic_job(customers: DataFrame, out_dir: str) -> ChurnModels:
    """Quarantine, split, scale, fit, evaluate, explain, score and save.

    Writes ``quarantine/`` (ineligible customers and failing columns),
    ``model_performance/``, ``feature_importance/`` and ``churn_predictions/``
    as CSV exports with headers (predictions riskiest first), and ``model/``:
    the scaling and the model saved together as one pipeline.
    """
    return write_logistic_outputs(ChurnModels(customers), out_dir)


def write_logistic_outputs(m: ChurnModels, out_dir: str) -> ChurnModels:
    """Write the logistic job's outputs from an already prepared model run."""
    out = out_dir.rstrip("/")
    m.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    csv_io.write_csv(evaluation.model_performance(m.test_predictions), f"{out}/model_performance", single_file=True)
    csv_io.write_csv(evaluation.feature_importance(m.coefficients), f"{out}/feature_importance", single_file=True)
    csv_io.write_csv(m.predictions, f"{out}/churn_predictions")
    m.logistic.model.write().overwrite().save(f"{out}/model")
    return m


def logistic_churn_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logistic job into a fresh run folder; returns the predictions."""
    m = write_logistic_outputs(models_for(spark, data_dir), run_dir(spark, "logistic-churn"))
    return m.predictions


# Random forest.

def run_forest_job(customers: DataFrame, out_dir: str, k: int = 50) -> DataFrame:
    """Encode, split, fit 100 trees, report holdout accuracy, score active
    customers and export the ``k`` riskiest (``high_risk_customers/``)."""
    return write_forest_outputs(ChurnModels(customers), out_dir, k)


def write_forest_outputs(m: ChurnModels, out_dir: str, k: int = 50) -> DataFrame:
    """Write the forest job's outputs from an already prepared model run."""
    out = out_dir.rstrip("/")
    accuracy = evaluation.classification_metrics(m.forest_test_predictions).select("accuracy")
    csv_io.write_csv(accuracy, f"{out}/holdout_accuracy", single_file=True)
    top = m.forest_top_risk(k)
    csv_io.write_csv(top, f"{out}/high_risk_customers", single_file=True, order_by=[F.desc("churn_probability"), "customer_id"])
    return top


def forest_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest job into a fresh run folder; returns the 50 riskiest."""
    return write_forest_outputs(models_for(spark, data_dir), run_dir(spark, "forest-risk"))


# Backtest: a model of past months, tested on later ones.

#: Last snapshot trained on, and first one tested: the outcome of every training
#: row, three months later, was known by then.
TRAINED_UNTIL = "2023-06-01"
TESTED_FROM = "2023-09-01"


def run_backtest_job(churn_panel: DataFrame, out_dir: str, trained_until: str = TRAINED_UNTIL, tested_from: str = TESTED_FROM) -> DataFrame:
    """Fit the logistic churn model on early months of a panel (see
    ``operators.panel``) and rank the customers of each later month with it.

    Writes ``model/``, the scaling and the model as one pipeline, and ``scores/``,
    every tested row with its churn probability as CSV with a header.  Returns
    ``snapshot_date``, ``customers``, ``churners`` and ``auc``.  If the training
    months lack a class there is no model: ``auc`` and all scores are NULL.
    """
    out = out_dir.rstrip("/")
    label = panel.PANEL_LABEL
    rows = materialize(panel.panel_model_rows(churn_panel))
    train, test = rows.where(F.col("snapshot_date") <= trained_until), rows.where(F.col("snapshot_date") >= tested_from)
    if train.select(label).distinct().count() == 2:
        fit = logistic.fit_logistic(train, panel.PANEL_INPUTS, label)
        fit.model.write().overwrite().save(f"{out}/model")
        scored = logistic.churn_probability(fit.model, test)
    else:
        scored = test.withColumn("probability", F.lit(None).cast("double"))
    scored = materialize(scored.select("snapshot_date", "customer_id", label, "probability"))
    csv_io.write_csv(scored, f"{out}/scores")
    counts = scored.groupBy("snapshot_date").agg(F.count("*").alias("customers"), F.count_if(F.col(label) == 1).alias("churners"), F.count("probability").alias("scored"))
    months = counts.orderBy("snapshot_date").collect()  # one row per tested month
    ranked = lambda m: evaluation.auc_value(scored.where(F.col("snapshot_date") == m["snapshot_date"]), label) if m["scored"] else None
    result = [(m["snapshot_date"], m["customers"], m["churners"], ranked(m)) for m in months]
    return scored.sparkSession.createDataFrame(result, "snapshot_date date, customers bigint, churners bigint, auc double")


def churn_backtest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the churn model on a panel of the four tables, into a fresh run folder."""
    return run_backtest_job(reports.monthly_churn_panel(spark, data_dir), run_dir(spark, "churn-backtest"))


# Exports and stores.

# Reference SQL (DuckDB dialect) of the two exact results, used by the tests.
CUSTOMERS_CSV_ROUND_TRIP_SQL = "SELECT * FROM customers"
REVENUE_EVENTS_MONTH_STORE_SQL = """
SELECT CASE WHEN regexp_full_match(coalesce(event_month, ''), '[0-9]{4}-(0[1-9]|1[0-2])') THEN event_month END
         AS event_month,
       CAST(count(*) AS BIGINT) AS row_count
FROM revenue_events GROUP BY 1
"""

def customers_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers table as a CSV export and read it back with the
    declared schema."""
    path = run_dir(spark, "customers-export") + "/customers"
    customers = tables.customers(spark, data_dir)
    csv_io.write_csv(customers, path)
    return csv_io.read_csv(spark, path, schemas.CUSTOMERS)


def revenue_events_month_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the event log partitioned by revenue month and report partition sizes."""
    path = run_dir(spark, "revenue-month-store")
    month_store.write_month_store(tables.revenue_events(spark, data_dir), path)
    return month_store.partition_sizes(spark, path)


def month_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the revenue books for every month of the log, in a fresh run folder."""
    return month_close.close_books(tables.revenue_events(spark, data_dir), run_dir(spark, "revenue-books") + "/books")


# Data quality.

def write_revenue_validation(revenue_events: DataFrame, customers: DataFrame, out_dir: str) -> None:
    """Write clean revenue rows and quarantined ones; each row is checked once."""
    out = out_dir.rstrip("/")
    reasons = validation.revenue_event_reasons(revenue_events, customers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reasons.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/revenue_events_clean")
        failed = reasons.where(F.col("reason").isNotNull()).select("event_id", "recorded_at", "customer_id", "reason")
        failed.write.mode("overwrite").parquet(f"{out}/revenue_events_quarantine")
    finally:
        reasons.unpersist()


def run_validation_job(customers: DataFrame, revenue_events: DataFrame, support_tickets: DataFrame, out_dir: str) -> None:
    """Write clean revenue rows and the three quarantine tables."""
    out = out_dir.rstrip("/")
    write_revenue_validation(revenue_events, customers, out)
    validation.customers_validation(customers).write.mode("overwrite").parquet(f"{out}/customers_quarantine")
    validation.support_tickets_validation(support_tickets, customers).write.mode("overwrite").parquet(f"{out}/support_tickets_quarantine")


def revenue_events_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean and failing revenue rows; returns the stored quarantine."""
    out = run_dir(spark, "validation")
    write_revenue_validation(tables.revenue_events(spark, data_dir), tables.customers(spark, data_dir), out)
    return spark.read.parquet(f"{out}/revenue_events_quarantine")


def customers_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customers that fail any check, with every problem; returns the stored table."""
    path = run_dir(spark, "validation") + "/customers_quarantine"
    validation.customers_validation(tables.customers(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def support_tickets_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store tickets that fail any check, with every problem; returns the stored table."""
    path = run_dir(spark, "validation") + "/support_tickets_quarantine"
    failed = validation.support_tickets_validation(tables.support_tickets(spark, data_dir), tables.customers(spark, data_dir))
    failed.write.parquet(path)
    return spark.read.parquet(path)


# The SQL analysis report and the executive workbook.

def report_steps(c: DataFrame, r: DataFrame, t: DataFrame) -> list:
    """The analysis script in order: three sanity checks, eight analyses."""
    return [
        ("customer_count", churn.customer_count(c)),
        ("revenue_preview", revenue.revenue_preview(r)),
        ("tickets_by_category", support.tickets_by_category(t)),
        ("churn_rate_by_cycle", churn.churn_rate(c, "billing_cycle")),
        ("mrr_by_event_type", revenue.mrr_by_event_type(r)),
        ("cohort_retention", cohorts.cohort_retention(c, r)),
        ("support_churn_profile", support.support_churn_profile(c, t)),
        ("at_risk_customers", churn.at_risk_customers(c)),
        ("churn_status_counts", churn.churn_status_counts(c)),
        ("mrr_trend", revenue.mrr_trend(r)),
        ("billing_churn_breakdown", churn.billing_churn_breakdown(c)),
    ]


# Sheets whose size grows with the customer base; written as many part files.
LARGE_SHEETS = {"predictive_risk_list"}


def _write_steps(
    spark: SparkSession, steps: list, out_dir: str, label: str, parallel_writes: int = 4
) -> DataFrame:
    """Write each (name, frame) as a CSV export; small summaries go to one
    file each, customer-level lists to many part files."""
    out = out_dir.rstrip("/")
    rows = [(i, name, f"{out}/{name}") for i, (name, _) in enumerate(steps, start=1)]

    def write(step):
        (name, df), (_, _, path) = step
        csv_io.write_csv(df, path, single_file=name not in LARGE_SHEETS)

    # The outputs are independent; submitting their jobs from a few threads
    # lets the scheduler run small jobs side by side instead of one by one.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        list(pool.map(write, zip(steps, rows)))
    listing = spark.createDataFrame(rows, f"step int, {label} string, path string")
    counts = [
        csv_io.read_csv_raw(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for _, name, path in rows
    ]
    sizes = counts[0]
    for df in counts[1:]:
        sizes = sizes.unionByName(df)
    return listing.join(sizes, label).select("step", label, "row_count").orderBy("step")


def run_report(spark: SparkSession, c: DataFrame, r: DataFrame, t: DataFrame, out_dir: str) -> DataFrame:
    """Write every step of the analysis script as a CSV report; returns
    ``step, report, row_count``."""
    return _write_steps(spark, report_steps(c, r, t), out_dir, "report")


def run_catalog_report(spark: SparkSession, out_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Run the analysis script over the tables stored in ``namespace``."""
    stored = catalog_tables(spark, namespace)
    return run_report(spark, stored["customers"], stored["revenue_events"], stored["support_tickets"], out_dir)


def run_stored_report(spark: SparkSession, results: str, namespace: str = NAMESPACE) -> DataFrame:
    """Run the analysis script over the tables of ``namespace`` and store each
    result as a table of the ``results`` namespace, replacing an earlier one.

    The input tables are only read.  If one is missing, an error names it before
    anything is stored.  Returns ``report``, ``position`` and ``row_count``.
    """
    if results == namespace:
        raise ValueError(f"results would be stored among the input tables of {namespace}")
    stored = catalog_tables(spark, namespace)
    steps = report_steps(stored["customers"], stored["revenue_events"], stored["support_tickets"])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {results}")
    with ThreadPoolExecutor(max_workers=4) as pool:  # independent small jobs, run side by side
        list(pool.map(lambda step: save_table(step[1], f"{results}.{step[0]}"), steps))
    rows = [(name, at, spark.table(f"{results}.{name}").count()) for at, (name, _) in enumerate(steps, 1)]
    return spark.createDataFrame(rows, "report string, position int, row_count bigint")


def sql_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tables in a catalog namespace of this run, run the analysis script
    over them and drop the namespace; other namespaces are neither read nor
    replaced.  The result is read from the written reports."""
    out = run_dir(spark, "sql-report")
    namespace = f"{NAMESPACE}_{out.rsplit('-', 1)[1]}"
    previous = spark.catalog.currentDatabase()
    use_namespace(spark, namespace)
    try:
        for name in schemas.TABLES:
            save_table(tables.read_table(spark, data_dir, name), name, f"{out}/tables/{name}")
        return run_catalog_report(spark, f"{out}/reports", namespace)
    finally:
        spark.catalog.setCurrentDatabase(previous)
        spark.sql(f"DROP DATABASE {namespace} CASCADE")


def workbook_sheets(m: ChurnModels, c: DataFrame, r: DataFrame, t: DataFrame) -> list:
    """Data behind the four dashboard pages and workbook sheets."""
    risk = m.predictions.where((F.col("is_churned") == 0) & (F.col("predicted_churn") == 1))
    return [
        ("overview", revenue.executive_summary(c, r, t)),
        ("overview_churn_by_cycle", churn.churn_rate(c, "billing_cycle")),
        ("mrr_trends", revenue.mrr_growth(r)),
        ("mrr_movements", revenue.mrr_movements(r)),
        ("churn_deep_dive_tenure", churn.churn_by_tenure(c)),
        ("churn_deep_dive_reasons", churn.churn_reason_share(c)),
        ("churn_deep_dive_channels", churn.churn_rate(c, "acquisition_channel")),
        ("churn_deep_dive_cohorts", cohorts.cohort_matrix(c, r)),
        ("predictive_risk_list", risk),
        ("predictive_risk_bands", scoring.active_risk_distribution(m.predictions)),
    ]


def executive_workbook_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every sheet of the executive workbook; returns
    ``step, sheet, row_count``."""
    c, r, t = tables.customers(spark, data_dir), tables.revenue_events(spark, data_dir), tables.support_tickets(spark, data_dir)
    sheets = workbook_sheets(models_for(spark, data_dir), c, r, t)
    return _write_steps(spark, sheets, run_dir(spark, "executive-workbook"), "sheet")


def main(argv=None) -> None:
    """Command-line entry point of the jobs."""
    parser = argparse.ArgumentParser(prog="churnwise", description="Run a churn analytics job.")
    parser.add_argument("job", choices=["logistic", "forest", "backtest", "close", "report", "catalog-report", "workbook", "validate", "catalog"])
    parser.add_argument("--customers", help="customers export (Parquet or CSV)")
    parser.add_argument("--revenue-events", help="revenue_events CSV export (catalog job)")
    parser.add_argument("--support-tickets", help="support_tickets CSV export (catalog job)")
    parser.add_argument("--namespace", default=NAMESPACE, help="catalog namespace (catalog jobs, and report without --data)")
    parser.add_argument("--results", help="catalog namespace for the results (catalog-report job)")
    parser.add_argument("--data", help="folder with the Parquet tables")
    parser.add_argument("--until", help="date of the last close to store (close job)")
    parser.add_argument("--out", help="output folder")
    args = parser.parse_args(argv)
    needed = "results" if args.job == "catalog-report" else "out"
    if not getattr(args, needed):
        parser.error(f"the {args.job} job needs --{needed}")
    spark = (
        SparkSession.builder.appName(f"churnwise-{args.job}")
        # Runtime re-planning: coalesce small shuffles, split skewed join
        # partitions, and switch to broadcast joins by measured size.
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    if args.job == "catalog":
        exports = {
            "customers": args.customers,
            "revenue_events": args.revenue_events,
            "support_tickets": args.support_tickets,
        }
        load_catalog(spark, exports, args.namespace, rejects_dir=args.out).show(truncate=False)
        return
    if args.job in ("logistic", "forest"):
        customers = read_export(spark, args.customers or f"{args.data}/customers.parquet", "customers")
        if args.job == "logistic":
            m = run_logistic_job(customers, args.out)
            evaluation.model_performance(m.test_predictions).show()
        else:
            m = ChurnModels(customers)
            write_forest_outputs(m, args.out)
            evaluation.classification_metrics(m.forest_test_predictions).select("accuracy").show()
        return
    if args.job == "report" and not args.data:
        run_catalog_report(spark, args.out, args.namespace).show(truncate=False)
        return
    if args.job == "catalog-report":
        run_stored_report(spark, args.results, args.namespace).show(truncate=False)
        return
    if args.job == "backtest":
        run_backtest_job(reports.monthly_churn_panel(spark, args.data), args.out).show()
        return
    if args.job == "close":
        month_close.close_books(tables.revenue_events(spark, args.data), args.out, args.until).orderBy("close_date", "event_month").show()
        return
    c, r, t = tables.customers(spark, args.data), tables.revenue_events(spark, args.data), tables.support_tickets(spark, args.data)
    if args.job == "report":
        run_report(spark, c, r, t, args.out).show(truncate=False)
    elif args.job == "workbook":
        _write_steps(spark, workbook_sheets(ChurnModels(c), c, r, t), args.out, "sheet").show(truncate=False)
    else:
        run_validation_job(c, r, t, args.out)


if __name__ == "__main__":
    main()
