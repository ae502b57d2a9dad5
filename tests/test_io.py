"""Exports, catalog tables, the month store and the current-event table."""

import os
import uuid

from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators.revenue import current_rows
from churnwise.sources import csv_io, month_store, tables
from churnwise.sources.catalog import catalog_tables, load_catalog
from churnwise.sources.event_store import CurrentEventTable


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def _same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_text_nulls_and_types(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    for name in schemas.TABLES:
        src = tables.read_table(spark, odd, name)
        path = _fresh(scratch, name)
        csv_io.write_csv(src, path)
        csv_io.write_csv(src, path)
        _same_rows(src, csv_io.read_csv(spark, path, schemas.TABLES[name]))


def test_csv_keeps_quotes_commas_spaces_and_empty_strings(spark, scratch):
    # Made-up values: a quote and comma, surrounding spaces, empty vs NULL.
    df = spark.createDataFrame(
        [(1, 'say "hi", then', " padded ", ""), (2, None, "Zürich", None)],
        "id long, a string, b string, c string",
    )
    path = _fresh(scratch, "quoting")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_raw(spark, path).select(F.col("id").cast("long"), "a", "b", "c")
    _same_rows(df, back)


def test_csv_reader_matches_by_header_and_rejects_bad_values(spark, scratch):
    path = _fresh(scratch, "reorder")
    # Made-up rows: columns in another order, and one unparsable price.
    raw = spark.createDataFrame(
        [("2", "x", "1.50"), ("3", "y", "cheap")], "customer_id string, plan_name string, monthly_price string"
    )
    csv_io.write_csv(raw.select("monthly_price", "plan_name", "customer_id"), path)
    schema = schemas.CUSTOMERS
    subset = type(schema)([f for f in schema.fields if f.name in ("customer_id", "plan_name", "monthly_price")])
    checked = csv_io.read_csv_checked(spark, path, subset).orderBy("customer_id").collect()
    assert checked[0]["customer_id"] == 2 and str(checked[0]["monthly_price"]) == "1.50"
    assert checked[1]["_rejected"] == ["monthly_price"]


def test_catalog_load_twice_gives_same_tables(spark, small_dir, scratch):
    exports = {}
    for name in schemas.TABLES:
        path = _fresh(scratch, f"export-{name}")
        csv_io.write_csv(tables.read_table(spark, small_dir, name), path)
        exports[name] = path
    location = _fresh(scratch, "catalog")
    first = {r["table_name"]: tuple(r) for r in load_catalog(spark, exports, location=location).collect()}
    second = {r["table_name"]: tuple(r) for r in load_catalog(spark, exports, location=location).collect()}
    assert first == second
    stored = catalog_tables(spark)
    for name in schemas.TABLES:
        src = tables.read_table(spark, small_dir, name)
        assert first[name][1:] == (src.count(), 0)
        _same_rows(src, stored[name])


def test_month_store_round_trip(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    events = tables.revenue_events(spark, odd)
    path = _fresh(scratch, "months")
    month_store.write_month_store(events, path)
    month_store.write_month_store(events, path)
    _same_rows(events, month_store.read_month_store(spark, path).select(*events.columns))
    sizes = month_store.partition_sizes(spark, path)
    assert sizes.agg(F.sum("row_count")).collect()[0][0] == events.count()
    bad = sizes.where(F.col("event_month").isNull()).collect()[0]["row_count"]
    valid = F.col("event_month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    assert bad == events.where(~F.coalesce(valid, F.lit(False))).count()


def test_current_event_table_any_batch_order_and_replay(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    events = tables.revenue_events(spark, odd)
    expected = current_rows(events)
    buckets = events.withColumn("_b", F.pmod(F.xxhash64("event_id", "recorded_at"), F.lit(4)))
    batches = [buckets.where(F.col("_b") == i).drop("_b") for i in range(4)]
    table = CurrentEventTable(spark, _fresh(scratch, "current"))
    for i in (3, 1, 0):
        table.merge_batch(batches[i], i)
    table.compact()
    table.merge_batch(batches[2], 2)
    table.merge_batch(batches[1], 1)
    _same_rows(expected, table.current())


def test_csv_without_schema_infers_types(spark, small_dir, scratch):
    src = tables.customers(spark, small_dir)
    path = _fresh(scratch, "infer")
    csv_io.write_csv(src, path)
    back = csv_io.read_csv(spark, path)
    assert back.columns == src.columns
    assert dict(back.dtypes)["tenure_months"] == "int" and back.count() == src.count()


def test_part_files_of_an_export_are_limited(spark, small_dir, scratch):
    src = tables.read_table(spark, small_dir, "support_tickets").coalesce(1)
    path = os.path.join(scratch, uuid.uuid4().hex)
    csv_io.write_csv(src, path, part_rows=100)
    back = csv_io.read_csv(spark, path, schemas.SUPPORT_TICKETS)
    assert max(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) == 100
    assert back.exceptAll(src).isEmpty() and src.exceptAll(back).isEmpty()
