"""Attach results computed per text to whole document rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from churnwise.llm.tokens import text_groups

TEXT_KEY = "__text_key"

#: Join sides of up to this many narrow rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Marks ``df``, which is counted for this and should be saved, for broadcast."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_columns_from_text(docs: DataFrame, fields: list[T.StructField], compute: Callable[[pa.Array], list]) -> DataFrame:
    """Every row of ``docs`` with the columns ``compute`` makes from its text.

    ``compute`` takes an Arrow array of texts, NULL ones empty, and returns one list or array per
    field, which gets the field's declared type, so that batches without any
    value look like all others.  A computed column replaces an input column of
    the same name.
    """
    made = {f.name for f in fields}
    kept = [f for f in docs.schema.fields if f.name not in made]
    texts = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col("text").cast("string").alias("__text"))
    schema = T.StructType(kept + fields)
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        for batch in batches:
            for begin, texts in text_groups(batch.column(len(kept))):  # small results bound a worker's memory
                made = [r.cast(t) if isinstance(r, pa.Array) else pa.array(r, t) for r, t in zip(compute(texts), types, strict=True)]
                columns = [c.slice(begin, len(texts)) for c in batch.columns[: len(kept)]]
                yield pa.RecordBatch.from_arrays([*columns, *made], names=[f.name for f in schema.fields])

    return texts.mapInArrow(run, schema)


def with_text_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a digest of the text, so that ``(doc_id, TEXT_KEY)`` finds
    a row again even where ids are missing or repeated."""
    return docs.withColumn(TEXT_KEY, F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def join_by_row(docs: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """Join of keyed ``docs`` to ``found``, which has at most one row per
    ``(doc_id, TEXT_KEY)``; the keys of ``found`` are dropped."""
    found = found.withColumnsRenamed({"doc_id": "__found_id", TEXT_KEY: "__found_key"})
    same = docs["doc_id"].eqNullSafe(found["__found_id"]) & (docs[TEXT_KEY] == found["__found_key"])
    return docs.join(found, same, how).drop("__found_id", "__found_key", TEXT_KEY)
