"""Revenue books, closed month by month with what was known at the time.

A close is the first of a month, 00:00 UTC, and knows the rows recorded before
it.  Late events and corrections change months that were reported already; the
books show by how much, at the close that first knew of them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.months import month_string, utc_month_index, valid_month
from churnwise.functions.numeric import money_sum
from churnwise.operators.revenue import VALID_MONTH_SQL, zero_money

#: Layout of the stored books; each close is a folder of its own.
BOOKS = "event_month string, new_mrr decimal(28,2), corrected_mrr decimal(28,2), total_mrr decimal(28,2), close_date date"

# Totals of every month at every close from all rows recorded before it.
MONTH_CLOSES_SQL = f"""
WITH r AS (SELECT *, timezone('UTC', recorded_at) AS known_at FROM revenue_events),
closes AS (
  SELECT unnest(range(CAST(date_trunc('month', min(known_at)) AS TIMESTAMP), date_trunc('month', max(known_at)) + INTERVAL 2 MONTH, INTERVAL 1 MONTH)) AS c FROM r),
known AS (
  SELECT c, event_id, event_month, mrr FROM r JOIN closes ON known_at < c
  QUALIFY row_number() OVER (PARTITION BY c, event_id ORDER BY known_at DESC) = 1),
born AS (SELECT event_id, min(known_at) AS born FROM r GROUP BY 1),
totals AS (
  SELECT k.c, event_month, sum(mrr) AS total, sum(mrr) FILTER (WHERE born >= k.c - INTERVAL 1 MONTH) AS new
  FROM known k JOIN born b ON k.event_id IS NOT DISTINCT FROM b.event_id
  WHERE {VALID_MONTH_SQL.format(c='event_month')} GROUP BY 1, 2),
grid AS (SELECT c, event_month FROM closes, (SELECT DISTINCT event_month FROM totals)),
steps AS (
  SELECT event_month, c, coalesce(total, 0) AS total, coalesce(new, 0) AS new,
         coalesce(total, 0) - coalesce(lag(total) OVER (PARTITION BY event_month ORDER BY c), 0) AS change
  FROM grid LEFT JOIN totals USING (c, event_month))
SELECT event_month, CAST(c AS DATE) AS close_date, CAST(new AS DECIMAL(28,2)) AS new_mrr,
       CAST(change - new AS DECIMAL(28,2)) AS corrected_mrr, CAST(total AS DECIMAL(28,2)) AS total_mrr
FROM steps WHERE new <> 0 OR change - new <> 0
"""


def month_closes(revenue_events: DataFrame) -> DataFrame:
    """What each close changed in each valid revenue month.

    ``new_mrr`` comes from events unknown at the close before, ``corrected_mrr``
    from changed amounts and from events moved into or out of the month;
    ``total_mrr`` is the month's total at that close.  Months that a close leaves
    as they were have no row for it.

    Recordings are first reduced to the last one per event and close, so an event
    brings one row for each close that changed it, and events never meet closes at
    which nothing happened to them.
    """
    recording = F.struct(valid_month("event_month").alias("month"), "mrr")
    states = revenue_events.groupBy("event_id", (utc_month_index("recorded_at") + 1).alias("close")).agg(
        F.max_by(recording, "recorded_at").alias("now")
    )
    before = F.lag("now").over(Window.partitionBy("event_id").orderBy("close"))
    states = states.withColumn("before", before)
    known = F.col("before").isNotNull()
    change = lambda state, amount, new: F.struct(state["month"].alias("event_month"), amount.alias("mrr"), new.alias("new"))
    changes = F.array(change(F.col("now"), F.col("now.mrr"), ~known), change(F.col("before"), -F.col("before.mrr"), F.lit(False)))
    moved = states.select("close", F.inline(changes)).where("event_month is not null and mrr is not null")
    part = lambda new: F.coalesce(money_sum(F.when(F.col("new") == new, F.col("mrr"))), zero_money())
    closed = moved.groupBy("event_month", "close").agg(part(True).alias("new_mrr"), part(False).alias("corrected_mrr"))
    so_far = Window.partitionBy("event_month").orderBy("close").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(F.col("new_mrr") + F.col("corrected_mrr")).over(so_far).cast("decimal(28,2)")
    return closed.withColumn("total_mrr", total).where("new_mrr <> 0 or corrected_mrr <> 0").select(
        "event_month", F.to_date(F.concat(month_string("close"), F.lit("-01"))).alias("close_date"), "new_mrr", "corrected_mrr", "total_mrr"
    )


def read_books(spark: SparkSession, path: str) -> DataFrame:
    """All closes stored under ``path``; none before the first one."""
    try:
        books = spark.read.schema(BOOKS).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        books = spark.createDataFrame([], BOOKS)
    return books.select("event_month", "close_date", "new_mrr", "corrected_mrr", "total_mrr")


def close_books(revenue_events: DataFrame, path: str, until: str | None = None) -> DataFrame:
    """Add the closes up to the date ``until`` that ``path`` lacks, and return all.

    Stored closes are never written again, whatever the log holds by now, and
    repeating a close adds nothing.  Each is one small file that appears whole, so
    a run that broke off goes on where it stopped.  Without ``until``, the last
    close is the one after the newest recording: only leave it out once that
    recording's month is over.
    """
    spark = revenue_events.sparkSession
    closes = month_closes(revenue_events)
    if until:
        closes = closes.where(F.col("close_date") <= F.lit(until).cast("date"))
    stored = read_books(spark, path).select("close_date").distinct()
    missing = closes.join(stored, "close_date", "left_anti")
    missing.repartition("close_date").sortWithinPartitions("close_date", "event_month").write.mode("append").partitionBy("close_date").parquet(path)
    return read_books(spark, path)
