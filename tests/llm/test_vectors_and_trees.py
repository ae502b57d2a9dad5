"""Vector search, clustering and the prefix tree against plain Python, on made-up rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import centroid_clustering
from churnwise.llm.centroid_clustering import Cells, Nearest, cluster_vectors
from churnwise.llm.list_ranking import sums_to_end
from churnwise.llm.prefix_tree import conversation_turns, prefix_tree
from churnwise.llm.vector_search import Postings, top_k, whole_numbers


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    centres = draw.integers(-400, 400, (5, 12))
    rows = centres[draw.integers(0, 5, 600)] + draw.integers(-90, 90, (600, 12))
    rows[100:300] = rows[100]  # one vector holds a third of all rows
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, r if r is None else [int(x) for x in r]) for i, r in enumerate(rows)], "vec_id long, vector array<long>")


def test_whole_numbers(spark):
    odd = [None, [1.0, None], [float("nan")], [float("inf")], [], [-0.0001, 0.5]]
    got = spark.createDataFrame([(v,) for v in odd], "v array<float>").select(whole_numbers(F.col("v")))
    assert [r[0] for r in got.collect()] == [None, None, None, None, [], [-1, 512]]


def test_top_k(spark, vectors):
    rows = [*vectors, None, [7], [0] * 12]  # a NULL vector, a short one and zeros
    full = np.array([[*r, *[0] * (12 - len(r))] for r in rows if r is not None])
    ids = np.array([i for i, r in enumerate(rows) if r is not None])
    expected = []
    for q in ids[ids % 20 == 0].tolist():
        scores = full @ full[ids == q][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        expected += [(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)]
    table = frame(spark, rows)
    assert sorted(map(tuple, top_k(table, table.where("vec_id % 20 = 0")).collect())) == expected
    few = table.where("vec_id < 3")
    assert top_k(few, few).count() == 6
    assert top_k(table.limit(0), table).count() == top_k(table, table.limit(0)).count() == 0


def test_pruning_keeps_every_competitive_vector(vectors):
    part = Postings(np.arange(len(vectors)), vectors)
    for query in vectors[::50].astype(float):
        scores = vectors @ query
        worst = np.sort(scores)[-10]
        ids, found = part.competitive(query, worst)
        assert set(np.flatnonzero(scores >= worst)) <= set(ids) and (found == scores[ids]).all()
        assert len(ids) < len(vectors) / 2 or (scores >= worst).sum() > 100


def test_clusters(spark, vectors):
    start = [vectors[i].tolist() for i in (0, 1, 2, 150)] + [[9999] * 12]  # the last one stays empty
    centroids = [list(c) for c in start]
    distances = lambda: ((vectors[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for _ in range(4):
        own = distances().argmin(axis=1)
        centroids = [(vectors[own == j].sum(axis=0) // max(1, (own == j).sum())).tolist() if (own == j).any() else c for j, c in enumerate(centroids)]
    got = cluster_vectors(frame(spark, vectors), start, rounds=4)
    assert got.centroids == centroids
    last = distances()
    assert sorted(map(tuple, got.assigned.collect())) == [(i, int(d.argmin()), int(d.min())) for i, d in enumerate(last)]
    assert got.inertia == [int(last.min(axis=1)[last.argmin(axis=1) == j].sum()) for j in range(5)]
    assert cluster_vectors(frame(spark, []), []).assigned.count() == 0


@pytest.mark.parametrize("bits", [1, 4, centroid_clustering.BITS])
def test_cells_never_hide_the_nearest_centroid(vectors, bits):
    cells = Cells(vectors.min(axis=0), vectors.max(axis=0), bits)
    nearest, fetched = Nearest(vectors[:6].tolist(), cells).of(cells.of(vectors), vectors)
    assert (nearest == ((vectors[:, None] - vectors[:6]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert bits < 8 or fetched < len(vectors) / 2


def test_sums_along_a_list(spark):
    order = random.Random(1).sample(range(5000), 3000)
    rows = [(a, b, a % 7, 1) for a, b in zip(order, [*order[1:], None])]
    got = {r["id"]: (r["w"], r["n"]) for r in sums_to_end(spark.createDataFrame(rows, "id long, next long, w long, n long"), ["w", "n"], short=900).collect()}
    total, expected = 0, {}
    for n, i in enumerate(reversed(order), 1):
        total += i % 7
        expected[i] = (total, n)
    assert got == expected


def test_prefix_tree(spark):
    draw = random.Random(8)
    # Made-up conversations: most start alike, one is long, some have no text or number.
    talks = {i: [("user", "hello")] * (i % 3 > 0) + [(draw.choice(["user", "assistant"]), draw.choice(["a", "é", ""])) for _ in range(draw.randint(1, 4))] for i in range(120)}
    talks[200] = [("user", f"turn {i}") for i in range(300)]
    talks[201] = talks[202] = [(None, None)]
    turns = [(c, None if n == 0 and c % 2 else n, *turn) for c, own in talks.items() for n, turn in enumerate(own)]
    draw.shuffle(turns)
    given = conversation_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    silent = spark.createDataFrame([(-5, None), (300, [])], "conv_id long, turns array<struct<content: binary, cost: long>>")
    talks |= {-5: [], 300: []}

    members, ends = defaultdict(list), Counter()
    for c, own in talks.items():
        own = tuple((role or "", text or "") for role, text in own)
        ends[own] += 1
        for depth in range(len(own) + 1):
            members[own[:depth]].append(c)
    below, children = defaultdict(lambda: np.zeros(3, int)), Counter(node[:-1] for node in members if node)
    for node, own in members.items():
        saved = (len(own) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            below[node[:depth]] += (1, node not in children, saved)
    expected = [(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], *below[node].tolist(), ends[node]) for node, own in members.items()]

    tree = prefix_tree(given.unionByName(silent))
    ended = tree.ends.groupBy("node").count()
    got = tree.nodes.join(ended, "node", "left").fillna(0, ["count"]).drop("node")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert prefix_tree(given.limit(0)).nodes.count() == 0
