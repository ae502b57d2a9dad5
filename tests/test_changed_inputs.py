"""Inputs that change or arrive damaged: rewritten tables, broken export rows,
streams that start afresh."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.skew import hot_keys
from churnwise.operators.forest import fit_forest
from churnwise.plans import models
from churnwise.sources import tables
from churnwise.sources.csv_io import read_csv_checked
from churnwise.streaming.ticket_counts import run_ticket_count_stream, ticket_count_result


def test_models_follow_a_rewritten_customer_table(spark, small_dir, mid_dir):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "customers.parquet")
    counts = []
    for source in (small_dir, mid_dir):
        tables.customers(spark, source).write.mode("overwrite").parquet(path)
        counts.append(models.stratified_split(spark, folder).count())
        assert models.models_for(spark, folder) is models.models_for(spark, folder)
    assert counts[1] > 5 * counts[0]


def test_broken_export_rows_are_rejected(spark):
    path = os.path.join(tempfile.mkdtemp(), "export.csv")
    # Made-up rows: good, short, long, over-precise, not a number.
    with open(path, "w") as out:
        out.write("id,name,price\n1,a,12.30\n2,b\n3,c,1.00,x\n4,d,12.345\n5,e,much\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("price", T.DecimalType(18, 2))])
    rows = {r["id"]: list(r["_rejected"]) for r in read_csv_checked(spark, path, schema).collect()}
    assert rows == {1: [], 2: ["_malformed"], 3: ["_malformed"], 4: ["price"], 5: ["price"]}


def test_new_checkpoint_shows_only_its_own_result(spark, small_dir):
    root = tempfile.mkdtemp()
    tickets = tables.support_tickets(spark, small_dir)
    for name, rows in (("many", tickets), ("few", tickets.limit(10))):
        rows.repartition(3 if name == "many" else 1).write.parquet(f"{root}/{name}")
        run_ticket_count_stream(spark, f"{root}/{name}", f"{root}/result", f"{root}/checkpoint-{name}")
        total = ticket_count_result(spark, f"{root}/result").agg(F.sum("ticket_count")).first()[0]
        assert total == rows.count()


def test_keys_too_large_for_a_partition_are_hot(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") < 900, 0).otherwise(F.col("id")).alias("key"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        assert hot_keys(rows, "key") == [0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_forest_can_split_between_neighbouring_scores(spark):
    rows = spark.range(2002).select(
        F.col("id").alias("customer_id"), (F.floor(F.col("id") / 2) / 10).alias("usage_score"), (F.col("id") >= 1234).cast("int").alias("is_churned")
    )
    fit = fit_forest(rows, features=["usage_score"], trees=1, max_depth=1)
    threshold = float(fit.model.stages[-1].toDebugString.split("<=")[1].split(")")[0])
    assert 61.6 <= threshold <= 61.7
