"""Exact top-k search by inner product, with MaxScore pruning.

Each dimension is a term whose postings are the vectors that have a weight
there.  A query knows from the largest and smallest weight of a term how much
the term can add to any score.  Terms that together can't lift a vector into the
k best found so far are non-essential: only the postings of the others are
traversed, and the non-essential ones are probed for vectors that can still get
there.  Vectors are dealt into shards and queries into blocks; every pair of
these is searched on its own, and the shards' results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors of a shard and most queries of a block, which bound a task's memory.
GROUP_ROWS = 1 << 16

#: Postings are built for so many vectors at a time; each part raises the score
#: that the next one has to beat.
PART_ROWS = 4096

#: Non-essential terms that are probed before vectors are ruled out again.
PROBED = 8


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component.  NULL for a NULL vector and for one
    with a component that is NULL, infinite or not a number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return F.when(F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))), whole)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    return rows


class Postings:
    """Weights by term of a part of the vectors, with each term's extremes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.weights = np.ascontiguousarray(vectors.T, np.float64)
        self.most, self.least = self.weights.max(axis=1, initial=0), self.weights.min(axis=1, initial=0)

    def competitive(self, query: np.ndarray, worst: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all vectors that score ``worst`` or more, and maybe others."""
        bound = np.maximum(query * self.most, query * self.least)
        order = np.argsort(-bound)
        rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0.0)  # what the terms from each on can add
        essential = int(np.count_nonzero(rest[:-1] >= worst))
        at = order[:essential]
        scores = query[at] @ self.weights[at]
        alive = np.flatnonzero(scores + rest[essential] >= worst)
        scores = scores[alive]
        for i in range(essential, len(order), PROBED):
            at = order[i : i + PROBED]
            scores = scores + query[at] @ self.weights[np.ix_(at, alive)]
            still = scores + rest[min(i + PROBED, len(order))] >= worst
            alive, scores = alive[still], scores[still]
        return self.ids[alive], scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    if len(ids) > k:
        least = np.partition(scores, len(ids) - k)[len(ids) - k]
        ids, scores = ids[scores >= least], scores[scores >= least]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_group(group: pa.Table, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    asks = group.column("asks").to_numpy()
    ids, vectors = group.column("vec_id").to_numpy(), matrix(group.column("vector"))
    queries, query_ids = vectors[asks].astype(np.float64), ids[asks]
    ids, vectors = ids[~asks], vectors[~asks]
    found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
    for begin in range(0, len(ids), PART_ROWS):
        part = Postings(ids[begin : begin + PART_ROWS], vectors[begin : begin + PART_ROWS])
        for q, (best_ids, best) in enumerate(found):
            more, scores = part.competitive(queries[q], best[-1] if len(best) == k else -math.inf)
            other = more != query_ids[q]
            found[q] = _best(np.append(best_ids, more[other]), np.append(best, scores[other]), k)
    for query, (best_ids, best) in zip(query_ids.tolist(), found):
        yield query, best_ids, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id.

    Both sides have ``vec_id`` and ``vector``, an array of integers; NULL vectors
    take no part, and missing components count as 0.  A query never finds its own
    id.  Of several queries with one id the smallest vector asks.  Scores are exact
    below 2**53.  Queries find fewer than ``k`` if there are fewer vectors.
    """
    vectors = vectors.select("vec_id", "vector").where("vector is not null and vec_id is not null")
    queries = queries.where("vector is not null and vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n, asked = vectors.count(), queries.count()
    # Small tables are dealt over all cores, large ones into full groups.
    even = math.ceil(n / vectors.sparkSession.sparkContext.defaultParallelism)
    shards = max(1, math.ceil(n / min(GROUP_ROWS, max(PART_ROWS, even))))
    blocks = max(1, math.ceil(asked / GROUP_ROWS))
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    own = lambda number: F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")
    pairs = vectors.select(every(blocks).alias("block"), own(shards).alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector").unionByName(
        queries.select(own(blocks).alias("block"), every(shards).alias("shard"), F.lit(True).alias("asks"), "vec_id", "vector")
    )

    def search(group: pa.Table) -> pa.Table:
        found = list(_search_group(group, k))
        sizes = [len(ids) for _, ids, _ in found]
        flat = lambda i: np.concatenate([np.zeros(0), *[f[i] for f in found]]).astype(np.int64)
        return pa.table({"query_id": np.repeat(np.array([q for q, *_ in found], np.int64), sizes), "vec_id": np.concatenate([np.zeros(0, np.int64), *[f[1] for f in found]]), "score": flat(2)})

    found = pairs.groupBy("block", "shard").applyInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
