"""A table of current revenue events, merged batch by batch on event_id.

The table is log-structured so that a merge costs the size of its batch, not
the size of the table:

* ``merge_batch`` reduces a batch to its latest recording per event_id and
  writes it as the delta of that batch id, then records the id in a small
  commit log.  A replayed batch id overwrites its own delta, so replays
  change nothing; a batch that stopped before its commit record is simply
  written again on resume.
* ``current`` reads the latest compacted base plus every committed delta
  after it and keeps, per event_id, the row with the latest recorded_at, so
  an older recording never replaces a newer one whatever order batches
  arrive in.
* ``compact`` writes the current rows as a new base.  Earlier folders are
  left in place (readers ignore them); retiring them is an operations task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schemas
from churnwise.operators.revenue import EVENT_COLUMNS, current_rows
from churnwise.sources.tables import conform


def _read_or_none(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class CurrentEventTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts) -> str:
        return "/".join([self.root, *parts])

    def _commits(self) -> DataFrame | None:
        return _read_or_none(self.spark, self._path("commits"))

    def _base(self):
        """(version, included batch ids) of the latest compacted base, or None."""
        bases = _read_or_none(self.spark, self._path("compactions"))
        if bases is None:
            return None
        version = bases.agg(F.max("version")).collect()[0][0]
        return version, bases.where(F.col("version") == version).select("batch_id").distinct()

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of revenue events (idempotent per ``batch_id``)."""
        delta = current_rows(conform(batch, schemas.REVENUE_EVENTS))
        delta.write.mode("overwrite").parquet(self._path("deltas", f"batch_id={int(batch_id)}"))
        self.spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("append").parquet(
            self._path("commits")
        )

    def current(self) -> DataFrame:
        """One row per event_id: its latest recording across all merges."""
        parts = []
        base = self._base()
        if base is not None:
            parts.append(self.spark.read.parquet(self._path("base", f"version={int(base[0])}")))
        commits = self._commits()
        deltas = _read_or_none(self.spark, self._path("deltas"))
        if commits is not None and deltas is not None:
            committed = commits.select("batch_id").distinct()
            if base is not None:
                committed = committed.join(base[1], "batch_id", "left_anti")
            parts.append(deltas.join(committed, "batch_id", "left_semi").drop("batch_id"))
        if not parts:
            return self.spark.createDataFrame([], schemas.REVENUE_EVENTS)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return current_rows(conform(rows, schemas.REVENUE_EVENTS)).select(*EVENT_COLUMNS)

    def compact(self) -> None:
        """Write the current rows as a new base that includes every batch
        committed so far; later deltas are read on top of it."""
        commits = self._commits()
        if commits is None:
            return
        included = commits.select("batch_id").distinct().collect()
        base = self._base()
        version = 1 if base is None else int(base[0]) + 1
        self.current().write.mode("overwrite").parquet(self._path("base", f"version={version}"))
        self.spark.createDataFrame(
            [(version, int(r["batch_id"])) for r in included], "version long, batch_id long"
        ).write.mode("append").parquet(self._path("compactions"))
