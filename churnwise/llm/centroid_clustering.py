"""K-means over a VA-file: vectors approximated by small cells per dimension.

Each component is kept as the number of the cell it lies in.  Lookup tables give
for every centroid and cell the least and most that the component can add to the
distance, and so an interval for the whole distance.  Only where the intervals of
several centroids overlap is the vector itself fetched.

Sums of the clusters are kept from round to round.  A task finds out from the
cells which vectors have changed their cluster since the round before, and
reports only what they move from one sum to another, so no assignment is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.vector_search import matrix
from churnwise.session import materialize

#: Bits per dimension of an approximation, 8 at most.  Fewer bits take less room, but
#: more vectors have to be fetched.
BITS = 8


class Cells:
    """Equal ranges of whole numbers per dimension, from the least to the most."""

    def __init__(self, least: np.ndarray, most: np.ndarray, bits: int = BITS):
        span = most - least + 1
        self.edges = np.array([[a + i * int(s) // (1 << bits) for i in range((1 << bits) + 1)] for a, s in zip(least.tolist(), span)], np.int64)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        found = [np.searchsorted(edges, column, side="right") - 1 for edges, column in zip(self.edges[:, :-1], vectors.T)]
        return np.array(found, np.uint8).T.reshape(vectors.shape)


class Nearest:
    """Finds the nearest of several centroids, ties to the smaller number.

    All distances of a vector share the square of its own length.  It is left out
    (see ``partial``), which keeps the intervals narrow.
    """

    def __init__(self, centroids: list[list[int]], cells: Cells):
        self.centroids = np.array(centroids, np.int64)
        # Lengths are taken from the middle of the cells, where they are smallest.
        self.origin = (cells.edges[:, 0] + cells.edges[:, -1]) // 2
        self.moved = self.centroids - self.origin
        first, last = (side - self.origin[:, None] for side in (cells.edges[:, :-1], cells.edges[:, 1:] - 1))
        ends = [self.moved[:, :, None] * (self.moved[:, :, None] - 2 * side) for side in (first, last)]
        # Dimension, cell and centroid.
        self.low, self.high = (pick(*ends).transpose(1, 2, 0).copy() for pick in (np.minimum, np.maximum))

    def partial(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to all centroids, less the squares of the vectors."""
        return (self.moved**2).sum(axis=1) - 2 * ((vectors - self.origin) @ self.moved.T)

    def of(self, cells: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, int]:
        """The nearest centroid of each vector, and how many had to be fetched."""
        low = np.zeros((len(cells), len(self.centroids)), np.int64)
        high = low.copy()
        for d in range(cells.shape[1]):
            low += self.low[d, cells[:, d]]
            high += self.high[d, cells[:, d]]
        nearest = high.argmin(axis=1)
        rival = low <= high[np.arange(len(cells)), nearest][:, None]
        unsure = np.flatnonzero(rival.sum(axis=1) > 1)
        nearest[unsure] = self.partial(vectors[unsure]).argmin(axis=1)
        return nearest, len(unsure)


@dataclass(frozen=True)
class Clustering:
    """``assigned`` has ``vec_id``, ``cluster`` and the squared ``distance`` of every
    vector; ``centroids`` and the summed distances of their vectors, ``inertia``,
    stand in the order of cluster numbers."""

    assigned: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def _approximated(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = matrix(batch.column("vector"))
    return np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(vectors.shape), vectors


def _moves(points: DataFrame, old: Nearest | None, new: Nearest) -> DataFrame:
    """What to add to each cluster's sums (``at`` is the dimension) and size (``at``
    is -1) when vectors go from their ``old`` nearest centroid to their ``new`` one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(new.centroids), new.centroids.shape[1] + 1), np.int64)
        for batch in batches:
            cells, vectors = _approximated(batch)
            to = new.of(cells, vectors)[0]
            before = old.of(cells, vectors)[0] if old else np.full(len(to), -1)
            for cluster in range(len(total)):
                for sign, side, other in ((1, to, before), (-1, before, to)):
                    moved = (side == cluster) & (other != cluster)
                    total[cluster, 0] += sign * np.count_nonzero(moved)
                    total[cluster, 1:] += sign * vectors[moved].sum(axis=0)
        cluster, at = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel(), pa.int64()) for a in (cluster, at - 1, total)], names=["cluster", "at", "n"])

    return points.select("vector", "cells").mapInArrow(run, "cluster long, at long, n long").groupBy("cluster", "at").agg(F.sum("n").alias("n"))


def cluster_vectors(vectors: DataFrame, start: list[list[int]], rounds: int = 10) -> Clustering:
    """K-means from the centroids in ``start``, in whole numbers.

    ``vectors`` has ``vec_id`` and ``vector``, an array of as many integers as each
    centroid has.  In each round every vector goes to its nearest centroid, and
    every centroid that has any becomes their mean, rounded down per component.
    Then vectors are assigned once more.  Without ``start`` the result is empty.
    Centroids, their sums and sizes are all that reaches the driver.
    """
    spark, size = vectors.sparkSession, len(start[0]) if start else 0
    if not start:
        return Clustering(spark.createDataFrame([], "vec_id long, cluster int, distance long"), [], [])

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(0))
            if len(rows):
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (np.arange(size), rows.min(axis=0), rows.max(axis=0))], names=["at", "least", "most"])

    ends = vectors.select("vector").mapInArrow(extremes, "at long, least long, most long").groupBy("at").agg(F.min("least"), F.max("most")).orderBy("at").collect()
    cells = Cells(*(np.array([r[i] for r in ends], np.int64) for i in (1, 2)))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells.of(matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in found], pa.binary())], names=["vec_id", "vector", "cells"])

    points = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"))
    points = materialize(points.mapInArrow(approximate, "vec_id long, vector array<long>, cells binary"))
    centroids, before = [list(c) for c in start], None
    sums = [[0] * (size + 1) for _ in start]
    for _ in range(rounds):
        nearest = Nearest(centroids, cells)
        for row in _moves(points, before, nearest).collect():  # a row per cluster and dimension
            sums[row["cluster"]][row["at"] + 1] += row["n"]
        centroids = [[total // n for total in own] if n else old for (n, *own), old in zip(sums, centroids)]
        before = nearest
    last = Nearest(centroids, cells)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rows = _approximated(batch)
            cluster = last.of(own, rows)[0]
            distance = ((rows - last.centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], names=["vec_id", "cluster", "distance"])

    assigned = materialize(points.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}  # a row per cluster
    return Clustering(assigned, centroids, [inertia.get(i, 0) for i in range(len(centroids))])
