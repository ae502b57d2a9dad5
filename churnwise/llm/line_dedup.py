"""Drop lines that many documents share, reversibly and incrementally.

A ``LineStore`` counts in how many documents each line occurs.  Documents can be
added and removed at any time, also in a later session that opens the saved
store; a line that falls below the limit again comes back.  Beside the exact counts it keeps one cuckoo filter per shard of the keys
that are over the limit.  The lines of documents pass the filters first, and
only those that a filter knows are looked up in the exact counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.rows import TEXT_KEY, broadcast_if_small, join_by_row, with_text_key
from churnwise.session import materialize

#: Characters that don't count at either end of a line.
_BLANKS = " \t\n\x0b\f\r"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Shared lines per filter; more lines make more shards.
SHARD_LINES = 50_000

#: Parts that the lines of a shard are dealt over, so that one very common line
#: doesn't gather all its documents in one task.
PARTS = 32


class CuckooFilter:
    """A set of 16-byte keys as 16-bit fingerprints in buckets of four.

    Each key has two possible buckets.  Inserting moves fingerprints between
    theirs to make room; those that find none go to a list beside the buckets,
    so no key is ever lost.  Only inserted keys may be deleted.
    """

    MOVES = 200

    def __init__(self, capacity: int):
        buckets = 1 << max(4, math.ceil(math.log2(capacity / 3 + 1)))
        self.cells = np.zeros((buckets, 4), np.uint16)
        self.extra: list[tuple[int, int]] = []

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        self = cls(1)
        buckets = int.from_bytes(data[:8], "little")
        self.cells = np.frombuffer(data, np.uint16, buckets * 4, 8).reshape(-1, 4).copy()
        self.extra = [tuple(e) for e in np.frombuffer(data, np.int64, offset=8 + buckets * 8).reshape(-1, 2).tolist()]
        return self

    def to_bytes(self) -> bytes:
        return len(self.cells).to_bytes(8, "little") + self.cells.tobytes() + np.array(self.extra, np.int64).tobytes()

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        prints = (halves[:, 1] % np.uint64(65535)).astype(np.int64) + 1
        return prints, (halves[:, 0] % np.uint64(len(self.cells))).astype(np.int64)

    def _other(self, prints, bucket):
        return bucket ^ (prints * 0x5BD1E995 % len(self.cells))

    def insert(self, keys: list[bytes]) -> None:
        for found, bucket in zip(*(a.tolist() for a in self._places(keys))):
            for move in range(self.MOVES):
                for place in (bucket, self._other(found, bucket)):
                    free = np.flatnonzero(self.cells[place] == 0)
                    if len(free):
                        self.cells[place, free[0]] = found
                        break
                else:
                    cell = (found + move) % 4
                    found, self.cells[bucket, cell] = int(self.cells[bucket, cell]), found
                    bucket = self._other(found, bucket)
                    continue
                break
            else:
                self.extra.append((found, min(bucket, self._other(found, bucket))))

    def delete(self, keys: list[bytes]) -> None:
        for found, bucket in zip(*(a.tolist() for a in self._places(keys))):
            beside = (found, min(bucket, self._other(found, bucket)))
            if beside in self.extra:
                self.extra.remove(beside)
                continue
            for place in (bucket, self._other(found, bucket)):
                held = np.flatnonzero(self.cells[place] == found)
                if len(held):
                    self.cells[place, held[0]] = 0
                    break

    def contains(self, keys: list[bytes]) -> np.ndarray:
        if not keys:
            return np.zeros(0, bool)
        prints, bucket = self._places(keys)
        other = self._other(prints, bucket)
        found = ((self.cells[bucket] == prints[:, None]) | (self.cells[other] == prints[:, None])).any(axis=1)
        if self.extra:
            beside = set(self.extra)
            found |= np.array([(p, b) in beside for p, b in zip(prints.tolist(), np.minimum(bucket, other).tolist())])
        return found


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def _same_line(line: Column) -> Column:
    """What two lines must share to count as the same."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def _key(line: Column) -> Column:
    return F.unhex(F.md5(_same_line(line)))


@dataclass(frozen=True)
class LineStore:
    """Counts of lines over a changing set of documents.

    ``references`` has ``key`` and ``n_docs``, ``filters`` one row for each of
    the ``shards`` that has shared lines.  Lines count as the same if only case
    (A to Z) and blanks at their ends differ.  Lines of fewer than ``least_chars``
    characters are never shared, and those in ``most_docs`` documents or more are.
    """

    references: DataFrame
    filters: DataFrame
    shards: int
    most_docs: int
    least_chars: int

    @classmethod
    def empty(cls, spark: SparkSession, most_docs: int = 10, least_chars: int = 1) -> LineStore:
        references = spark.createDataFrame([], "key binary, n_docs long")
        return cls(references, spark.createDataFrame([], "shard long, cells binary"), 0, most_docs, least_chars)

    def save(self, path: str) -> LineStore:
        """Write the store to the new folder ``path``, which later sessions can open,
        and return it as read from there."""
        spark = self.references.sparkSession
        self.references.write.parquet(f"{path}/references")
        self.filters.write.parquet(f"{path}/filters")
        # Written last, so that a store with settings is a whole one.
        settings = [(self.shards, self.most_docs, self.least_chars)]
        spark.createDataFrame(settings, "shards int, most_docs int, least_chars int").write.parquet(f"{path}/settings")
        return LineStore.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LineStore:
        """The store saved in ``path``.  Changes to it are kept once they are saved to
        another folder."""
        settings = spark.read.parquet(f"{path}/settings").first()
        return cls(spark.read.parquet(f"{path}/references"), spark.read.parquet(f"{path}/filters"), **settings.asDict())

    def add(self, docs: DataFrame) -> LineStore:
        return self._changed(docs, 1)

    def remove(self, docs: DataFrame) -> LineStore:
        """Forget documents that were added before."""
        return self._changed(docs, -1)

    def exchange(self, old: DataFrame, new: DataFrame) -> LineStore:
        """Forget ``old`` documents and add ``new`` ones in one pass."""
        by = lambda docs, n: docs.select("text", F.lit(n).alias("by"))
        return self._changed(by(old, -1).unionByName(by(new, 1)), F.col("by"))

    def _distinct_keys(self, docs: DataFrame) -> Column:
        whole = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _UPPER, _LOWER)
        lines = F.transform(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)))
        counted = F.array_distinct(F.filter(lines, lambda line: F.length(line) >= max(1, self.least_chars)))
        return F.transform(counted, lambda line: F.unhex(F.md5(line)))

    def _changed(self, docs: DataFrame, by: int | Column) -> LineStore:
        counted = docs.select(F.explode(self._distinct_keys(docs)).alias("key"), F.lit(by).cast("long").alias("n"), F.lit(0).cast("long").alias("was"))
        known = self.references.select("key", F.col("n_docs").alias("n"), F.col("n_docs").alias("was"))
        summed = known.unionByName(counted).groupBy("key").agg(F.sum("n").alias("n_docs"), F.sum("was").alias("was"))
        summed = materialize(summed)
        shared = F.col("n_docs") >= self.most_docs
        changes = summed.where(shared != (F.col("was") >= self.most_docs)).select("key", shared.alias("added"))
        references = summed.where("n_docs > 0").select("key", "n_docs")
        shards = math.ceil(references.where(shared).count() / SHARD_LINES)
        old = self.filters
        if shards > self.shards:  # deal all shared lines out anew
            changes, old = references.where(shared).select("key", F.lit(True).alias("added")), old.limit(0)
        else:
            shards = self.shards
        store = replace(self, references=references, shards=shards)
        return replace(store, filters=materialize(store._updated(old, changes))) if shards else store

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.shards))

    def _updated(self, filters: DataFrame, changes: DataFrame) -> DataFrame:
        def update(old: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
            filled = CuckooFilter.from_bytes(old.cells[0]) if len(old) else CuckooFilter(2 * SHARD_LINES)
            for keys, change in ((changed.key[~changed.added], filled.delete), (changed.key[changed.added], filled.insert)):
                if len(keys):
                    change(list(keys))
            return pd.DataFrame({"shard": [(old if len(old) else changed).shard.iloc[0]], "cells": [filled.to_bytes()]})

        by_shard = changes.withColumn("shard", self._shard()).groupBy("shard")
        return filters.groupBy("shard").cogroup(by_shard).applyInPandas(update, "shard long, cells binary")

    def _known_to_filters(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose ``key`` its shard's filter has.  Each part
        of a shard reads the filter first and then its lines as a stream."""
        names = lines.columns
        none = [F.lit(None).cast(f.dataType).alias(f.name) for f in lines.schema.fields]
        heads = self.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), "cells", *none)
        part = F.pmod(F.xxhash64("doc_id", TEXT_KEY), F.lit(PARTS)).cast("int")
        rows = lines.select(self._shard().alias("shard"), part.alias("part"), F.lit(None).cast("binary").alias("cells"), *names)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = None
            for batch in batches:
                heads = np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False)).tolist()
                starts = sorted({0, *heads})
                for since, until in zip(starts, [*starts[1:], len(batch)]):
                    if since in heads:
                        held = CuckooFilter.from_bytes(batch.column(2)[since].as_py())
                        since += 1
                    some = batch.slice(since, until - since).select(names)
                    if held is not None and until > since:
                        yield some.filter(pa.array(held.contains(some.column("key").to_pylist())))

        dealt = heads.unionByName(rows).repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("cells").isNull())
        return dealt.mapInArrow(probe, lines.schema)

    def _shared_keys(self, docs: DataFrame, *more: str) -> DataFrame:
        """``doc_id``, text key, ``more`` and ``key`` of each shared line of ``docs``."""
        keys = docs.select("doc_id", TEXT_KEY, *more, F.explode(self._distinct_keys(docs)).alias("key"))
        shared = self.references.where(F.col("n_docs") >= self.most_docs).select("key")
        return self._known_to_filters(keys).join(shared, "key")

    def mostly_shared(self, docs: DataFrame) -> DataFrame:
        """Those of ``docs`` of whose different lines more than half are shared."""
        if not self.shards:
            return docs.limit(0)
        docs = with_text_key(docs)
        # Counted before the lines are exploded: once per text, not once per line.
        found = self._shared_keys(docs.withColumn("n_keys", F.size(self._distinct_keys(docs))), "n_keys")
        found = found.groupBy("doc_id", TEXT_KEY, "n_keys").agg(F.collect_set("key").alias("shared"))
        rows = materialize(found.where(2 * F.size("shared") > F.col("n_keys")).select("doc_id", TEXT_KEY))
        return join_by_row(docs, broadcast_if_small(rows), how="inner")

    def drop_shared_lines(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines that too many documents of the store have.

        Adds ``n_lines`` (before) and ``n_dropped``.  Every occurrence of a shared
        line goes.  A NULL or empty text is one empty line; without lines left, the
        text is empty.
        """
        docs = with_text_key(docs.drop("n_lines", "n_dropped"))
        lines = _lines(F.col("text"))
        if self.shards:
            found = self._shared_keys(docs).groupBy("doc_id", TEXT_KEY).agg(F.collect_set("key").alias("__shared"))
            docs = join_by_row(docs, found)
            long_enough = lambda line: F.length(_same_line(line)) >= max(1, self.least_chars)
            kept = F.when(F.col("__shared").isNull(), lines).otherwise(
                F.filter(lines, lambda line: ~(long_enough(line) & F.array_contains("__shared", _key(line))))
            )
        else:
            docs, kept = docs.drop(TEXT_KEY).withColumn("__shared", F.lit(None)), lines
        return (
            docs.withColumn("__kept", kept)
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.col("n_lines") - F.size("__kept"))
            .withColumn("text", F.array_join("__kept", "\n"))
            .drop("__kept", "__shared")
        )
