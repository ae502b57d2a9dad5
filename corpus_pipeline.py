"""The corpus pipeline: stages that turn raw documents into a training mix.

Each stage is a function of ``(spark, docs, data_dir)``.  Its result is written
as Parquet and read again as the next stage's ``docs``, so a failed run can go on
from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontamination import remove_leaks
from churnwise.llm.line_dedup import LineStore
from churnwise.llm.mixing import mix_sources
from churnwise.llm.ngram_join import Similar, keep_one_of_each
from churnwise.llm.quality_rules import keep_good_documents
from churnwise.session import materialize, run_dir

#: What counts as near copies.
NEAR_COPIES = Similar(size=5, percent=80)


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with just ``columns`` and the length of the changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*[f"`{c}`" for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop bad lines and documents that are short, repetitive or mostly bad lines."""
    return _measured(keep_good_documents(docs), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that 10 or more documents have.  Near copies made mostly of such
    lines count as one document, or a text with many copies would be lost."""
    store = LineStore.empty(spark, most_docs=10).add(docs)
    mostly = materialize(store.mostly_shared(docs.select("doc_id", "text")))
    if not mostly.isEmpty():
        store = store.exchange(mostly, keep_one_of_each(mostly, NEAR_COPIES))
    return _measured(store.drop_shared_lines(docs), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs, NEAR_COPIES).select(*[f"`{c}`" for c in docs.columns])


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark; drop documents made mostly of them."""
    return _measured(remove_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")), docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the training mix takes, with the words taken from each."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
