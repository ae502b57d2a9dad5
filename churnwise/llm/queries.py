"""Corpus operators applied to whole tables: each query takes ``(spark,
data_dir)`` and returns one digest row per document, page or conversation."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.centroid_clustering import cluster_vectors
from churnwise.llm.chat_format import format_conversations, loss_text, read_turns
from churnwise.llm.decontamination import find_leaks
from churnwise.llm.license_scan import scan_licenses
from churnwise.llm.line_dedup import LineStore
from churnwise.llm.mixing import mix_sources
from churnwise.llm.ngram_join import Similar, group_similar
from churnwise.llm.prefix_tree import prefix_tree
from churnwise.llm.quality_rules import clean_lines
from churnwise.llm.substring_dedup import drop_repeated_passages
from churnwise.llm.toxicity import tag_toxic, train_tagger
from churnwise.llm.url_filter import judge_urls
from churnwise.llm.vector_search import top_k, whole_numbers


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 35 words that occur elsewhere."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, window=35).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources to target weights takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix = mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


#: Which hosts and folders the crawl takes pages from.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the site rules allow, and the rule that decides."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from its training text."""
    line = lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    return (
        format_conversations(conversations)
        .withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", loss_text(F.col("segments")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: fixed phrases and all signature rules.

    ``score`` tells how sure it is that the document carries a license: from 0
    without a detection towards 1 with many or specific ones.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    phrases = F.filter("detections", lambda d: d["phrase"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    doubt = F.aggregate("detections", F.lit(1.0), lambda left, d: left * (1 - 0.9 * F.least(d["priority"], F.lit(50)) / 50))
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda d: d["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda d: d["start"])).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        (1 - doubt).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that windows of 10 benchmark words cover."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    n_hit = F.aggregate("leaks", F.lit(0), lambda n, s: n + s["until"] - s["since"]).cast("long")
    items = F.array_sort(F.transform("leaked_items", lambda i: i.cast("string")))
    return find_leaks(docs, _table(spark, data_dir, "benchmark"), window=10).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether line-first cleaning keeps it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).drop("text", "clean_text")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that 10 or more documents have."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = LineStore.empty(spark, most_docs=10).add(docs).drop_shared_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document.  A third of all ids is held out:
    their labels are never used."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    tagger = train_tagger(docs, _table(spark, data_dir, "labels"), usable=~held_out)
    score = F.col("toxic_score")
    return tag_toxic(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"), F.size("toxic_spans").alias("n_spans")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85% the same."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return group_similar(docs, Similar(size=4, percent=85)).select("doc_id", "n_shingles", "component_id")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors most similar to every hundredth one, by inner product."""
    vectors = _vectors(spark, data_dir)
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components after 10 rounds of k-means, from
    8 centroids that a digest of their ids picks."""
    vectors = _vectors(spark, data_dir).where("size(vector) = 64")
    first = vectors.orderBy(F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256), "vector").limit(8)
    found = cluster_vectors(vectors, [r["vector"] for r in first.collect()], rounds=10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    clusters = list(zip(range(len(digests)), found.inertia, digests))
    facts = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(found.inertia)).cast("long").alias("inertia"), "centroid_sha256"
    )


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``node``.  Ids come
    sorted and are digested as they pass, so a node with very many needs no memory."""

    def digest(batches):
        node, state = None, None
        for batch in batches:
            nodes, ids = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
            bounds = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist(), len(ids)] if ids else [0]
            done = []
            for since, until in zip(bounds, bounds[1:]):
                if nodes[since] != node:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = nodes[since], hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids[since:until])).encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    dealt = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return dealt.mapInArrow(digest, "node string, ends_sha256 string")


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """What conversations save by sharing their first turns, per distinct beginning,
    and a digest of the conversations that consist of just these turns."""
    tree = prefix_tree(turns)
    return tree.nodes.join(_id_digests(tree.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "n_nodes",
    )
