"""Every corpus query against plain Python, digests and types included.

All texts, pages, vectors and conversations are made up for the test.  Odd rows are
among them: missing, empty and very long texts, equal rows and missing sources.
"""

import hashlib
import math
import os
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from churnwise.llm import queries
from churnwise.llm.prefix_tree import conversation_turns

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _texts():
    draw = random.Random(11)
    prose = lambda n: " ".join(draw.choice(["alpha", "Beta", "gamma", "Éta", "x1", "the", "the", "of"]) + draw.choice(["", "", ".", ",", str(draw.randint(0, 99))]) for _ in range(n))
    passage, item = prose(45), prose(14)
    texts = [prose(draw.randint(0, 120)) for _ in range(40)]
    texts += [f"{prose(20)} {passage}\n{prose(20)}", f"{passage}  {prose(60)}", f"{passage} {passage}", prose(12) + " " + item.upper() + " end"]
    near = [f"n{i}" for i in range(80)]
    texts += [" ".join(near), " ".join(near), " ".join([*near[:40], "changed", *near[41:]]), " ".join([*near, "and", "more"]), "one two", "One  two", "one two three"]
    texts += [f"Menu \n own line {i} $ |\n\nmenu\nFoot" for i in range(12)]
    texts += ["Under the MIT-License, under the mit license. Apache License, Version 2.0", "CC BY-NC cc by nc 4.0 cc by", "permit license", "apache  license version 20"]
    texts += [None, "", " \n \x0b\n", "a " * 4000, "é\u00a0ü\u2003ö", "short item", "$#*\n$#*\n\n"]
    return texts, item


@pytest.fixture(scope="module")
def tables(spark, scratch):
    texts, item = _texts()
    docs = [(i, t, "en", [None, "b", "a", "é"][min(3, i % 7)], len(t or "")) for i, t in enumerate(texts)]
    docs += [docs[0], docs[41], docs[41]]
    folder = os.path.join(scratch, f"corpus-{uuid.uuid4().hex}")
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    items = [("q2", item), ("q10", "Short, item"), ("q3", None), ("q4", "..."), ("q1", item + " and another end of it"), ("q1", item)]
    draw = random.Random(2)
    urls = ["http://Example.com/en/a?b", "https://www.example.com/en/", "ftp://a.www.example.com/en/x#y", "http://x.net/es/1", "http://net/fr/", "http://x.net/fr", "http://notcom/", "example.com/en/", "http://a.org?u=://b.com/", "://com", None, "", "http://EXAMPLE.com/en", "a://b://c.com/"]
    vectors = [(i, None if i == 5 else [draw.uniform(-1, 1) for _ in range(63 if i == 6 else 64)]) for i in range(260)]
    vectors += [(260, [float("nan")] * 64), (261, [None] * 64), (262, vectors[0][1]), (263, vectors[0][1])]
    save("documents", docs, "doc_id long, text string, lang string, source string, n_chars long")
    save("benchmark", items, "item_id string, text string")
    save("pages", list(enumerate(urls)), "page_id long, url string")
    save("embeddings", vectors, "vec_id long, embedding array<float>")
    return folder, docs, items, urls


def same(got, expected, types):
    assert [t for _, t in got.dtypes][: len(types.split())] == types.split()
    rows = [tuple(r)[: len(types.split())] for r in got.collect()]
    assert sorted(map(str, rows)) == sorted(map(str, expected))


def test_repeated_passages(spark, tables):
    folder, docs, *_ = tables
    split = [SPACED.findall(t or "") for _, t, *_ in docs]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = []
    for (doc_id, *_), w in zip(docs, split):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((doc_id, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    same(queries.repeated_passages(spark, folder), expected, "bigint bigint bigint string")


def test_similar_documents(spark, tables):
    folder, docs, *_ = tables
    sets = []
    for _, text, *_ in docs:
        w = SPACED.findall((text or "").translate(LOWER))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(docs)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(docs[i][0] for i, own in enumerate(group) if own == g) for g in set(group)}
    same(queries.similar_documents(spark, folder), [(d[0], len(x), least[g]) for d, x, g in zip(docs, sets, group)], "bigint bigint bigint")


def test_license_notices(spark, tables):
    folder, docs, *_ = tables
    got = queries.license_notices(spark, folder)
    expected = []
    for doc_id, text, *_ in docs:
        w = ALNUM.findall((text or "").translate(LOWER))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        expected.append((doc_id, len(w), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))))
    assert sum(e[2] for e in expected) >= 5
    same(got, expected, "bigint bigint bigint bigint bigint string")
    for r in got.collect():
        labels = r["labels"].split(",")
        assert labels == sorted(set(labels)) and set(filter(None, r["base_labels"].split(","))) <= set(labels) and 0 <= r["score"] <= 1


def test_document_quality(spark, tables):
    folder, docs, *_ = tables
    expected = []
    for doc_id, text, *_ in docs:
        w = SPACED.findall(text or "")
        lines, known, copies = (text or "").split("\n"), set(), 0
        for line in lines:
            copies += bool(SPACED.search(line)) and line in known
            known.add(line)
        seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = len({j for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)})
        expected.append((doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), copies, repeated, len(w) < 50 or 100 * repeated > 50 * len(w)))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = queries.document_quality(spark, folder)
    same(got.select(names), expected, "bigint bigint bigint bigint bigint bigint boolean")
    assert got.where("kept is null or kept and base_failed").count() == 0 < got.where("kept").count()


def test_benchmark_leaks(spark, tables):
    folder, docs, items, _ = tables
    windows = defaultdict(set)
    for item, text in items:
        w = ALNUM.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    expected = []
    for doc_id, text, *_ in docs:
        w = ALNUM.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        expected.append((doc_id, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    assert sum(e[5] for e in expected) >= 2
    same(queries.benchmark_leaks(spark, folder), expected, "bigint bigint bigint bigint string boolean")


def test_judged_urls(spark, tables):
    folder, *_, urls = tables
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    got = {r["page_id"]: r for r in queries.judged_urls(spark, folder).collect()}
    for page, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.translate(LOWER)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        row = got[page]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), url
        assert row["verdict"] == verdict if rule else row["verdict"] in ("allow", "block")


def test_mixed_sources(spark, tables):
    folder, docs, *_ = tables
    sizes = Counter()
    for _, text, _, source, _ in docs:
        sizes[source] += len(SPACED.findall(text or ""))
    order = sorted(filter(None, sizes)) + [None] * (None in sizes)
    weights, target, left = dict(zip(order, [3, 1, 2] * len(order))), {}, 1.5 * sum(sizes.values())
    while over := [s for s in order if s not in target and left * weights[s] / sum(weights[t] for t in order if t not in target) > 2 * sizes[s]]:
        target |= {s: 2.0 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    open_weights = sum(weights[s] for s in order if s not in target)
    target |= {s: left * weights[s] / open_weights for s in order if s not in target}
    rows = queries.mixed_sources(spark, folder).collect()
    taken, largest = Counter(), Counter()
    source = {d[0]: d[3] for d in docs}
    assert len(rows) == len(docs)
    for r in rows:
        own = source[r["doc_id"]]
        assert r["source_size"] == sizes[own] and math.isclose(r["target"], target[own]) and r["taken"] <= 2 * r["size"]
        taken[own] += r["taken"]
        largest[own] = max(largest[own], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in order)


def test_shared_lines(spark, tables):
    folder, docs, *_ = tables
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    seen = Counter(k for _, text, *_ in docs for k in {key(line) for line in (text or "").split("\n")} if k)
    expected = []
    for doc_id, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if seen[key(line)] < 10]
        expected.append((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert sum(e[2] for e in expected) == 36
    same(queries.shared_lines(spark, folder), expected, "bigint bigint bigint string")


def test_conversations(spark):
    talks = {1: [("user", "hi </s> \\"), ("assistant", "é\n[INST]"), ("assistant", None)], 2: [("assistant", "")], 3: [("user", "hi </s> \\")]}
    turns = [(c, n, *turn) for c, own in talks.items() for n, turn in enumerate(own)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    loss = {c: "".join(t or "" for role, t in own if role == "assistant") for c, own in talks.items()}
    expected = [(c, len(own), sha("".join(f"{role}\n{t or ''}\n" for role, t in own)), len(loss[c]), sha(loss[c])) for c, own in talks.items()]
    same(queries.formatted_conversations(table), expected, "bigint bigint string bigint string")
    nodes = queries.shared_beginnings(conversation_turns(table)).where("depth = 1 and conv_id = 1").collect()
    assert [(n["n_convs"], n["n_children"], n["n_leaves"], n["saved_tokens"], n["ends_sha256"]) for n in nodes] == [(2, 1, 1, len("hi </s> \\"), sha("3"))]


def test_vectors(spark, tables):
    folder, *_ = tables
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    whole = {r["vec_id"]: [math.floor(1024 * x) for x in r["embedding"]] for r in rows if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    full = {i: np.array(v) for i, v in whole.items() if len(v) == 64}
    got = defaultdict(list)
    for r in queries.similar_vectors(spark, folder).collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    for q in (0, 100, 200):
        scores = sorted(((-int(v @ full[q]), i) for i, v in full.items() if i != q))[:10]
        assert sorted(got.pop(q)) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert not got
    centroids = [full[i] for i in sorted(full, key=lambda i: sha(f"3:{i}"))[:8]]
    nearest = lambda: {i: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids)) for i, v in full.items()}
    for _ in range(10):
        own = nearest()
        for n in range(8):
            members = [full[i] for i, (_, m) in own.items() if m == n]
            centroids[n] = sum(members) // len(members) if members else centroids[n]
    own = nearest()
    inertia = Counter()
    for d, n in own.values():
        inertia[n] += d
    digest = [sha(",".join(map(str, c.tolist()))) for c in centroids]
    expected = [(i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, (d, n) in own.items()]
    same(queries.vector_clusters(spark, folder), expected, "bigint int bigint bigint bigint string")


def test_pipeline_on_odd_rows(spark, tables):
    folder, docs, *_ = tables
    mix = corpus_pipeline.run(spark, folder)
    rows = mix.collect()
    assert {"doc_id", "text", "lang", "source", "n_chars", "taken"} <= set(mix.columns)
    assert rows and len({r["doc_id"] for r in rows}) == len(rows)
    assert all(r["n_chars"] == len(r["text"]) and r["taken"] > 0 for r in rows)
    none = os.path.join(folder, "none")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{none}/{name}.parquet")
    assert corpus_pipeline.run(spark, none).count() == 0
