"""Corpus operators against brute force on small made-up texts, odd rows included."""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import line_dedup
from churnwise.llm import toxicity
from churnwise.llm.chat_format import format_conversations, loss_text, read_turns
from churnwise.llm.components import components
from churnwise.llm.decontamination import find_leaks, remove_leaks
from churnwise.llm.license_scan import NOTICES, scan_licenses
from churnwise.llm.line_dedup import CuckooFilter, LineStore
from churnwise.llm.mixing import mix_sources
from churnwise.llm.ngram_join import Similar, group_similar, keep_one_of_each
from churnwise.llm.quality_rules import clean_lines, keep_good_documents
from churnwise.llm.substring_dedup import drop_repeated_passages
from churnwise.llm.toxicity import fit_tagger, tag_toxic
from churnwise.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, n_words string, key string, component string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random ones over few words, copies, and odd rows."""
    draw = random.Random(5)
    texts = [" ".join(draw.choice("abcd") for _ in range(draw.randint(0, 40))) for _ in range(60)]
    base = [f"w{i}" for i in range(60)]
    texts += [" ".join(base), " ".join(base), " ".join([*base[:30], "x", *base[31:]]), " ".join([*base[:58], "y\n", "z"])]
    texts += [None, "", " \n ", "é ü ö", "long " * 20_000]
    made = [(i, t) for i, t in enumerate(texts)]
    return [*made, (None, "no id here"), made[60], made[60]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "own", "own", "own") for i, t in rows], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def key(row):
    return str(tuple(row))


def test_repeated_passages(docs, rows):
    size, seen = 6, Counter()
    for _, text in rows:
        own = words(text)
        seen.update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    expected = []
    for doc_id, text in rows:
        own = words(text)
        gone = {j for i in range(len(own) - size + 1) if seen[tuple(own[i : i + size])] > 1 for j in range(i, i + size)}
        expected.append((doc_id, " ".join(w for i, w in enumerate(own) if i not in gone), len(gone)))
    got = drop_repeated_passages(docs, size)
    assert "component" in got.columns
    assert sorted(got.select("doc_id", "text", "n_removed").collect(), key=key) == sorted(expected, key=key)


def test_similar_groups(docs, rows):
    sets = [(i, frozenset(tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))) if w else frozenset()) for i, w in ((i, words((t or "").lower())) for i, t in rows)]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = defaultdict(list)
    for g, (i, _) in zip(group, sets):
        least[g] += [] if i is None else [i]
    expected = [(i, len(x), min(least[g], default=None)) for g, (i, x) in zip(group, sets)]
    like = Similar(size=3, percent=80)
    got = group_similar(docs, like).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(got, key=key) == sorted(expected, key=key)
    kept = keep_one_of_each(docs, like)
    assert kept.columns == docs.columns
    some = {g for g, (_, x) in zip(group, sets) if x}
    assert kept.count() == len(some) + sum(not x for _, x in sets)


def test_near_copies_are_dropped_with_one_shuffle_of_the_texts(spark, docs, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if there were too many documents to broadcast their ids
    try:
        keep_one_of_each(docs.select("doc_id", "text"), Similar(size=3, percent=60)).explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len([columns for columns in shuffles if re.search(r"\b(text|first)#", columns)]) == 1


def test_near_copies_of_sizes_around_powers_of_two(spark):
    # Made-up texts of 32, 64, 128 and 256 shingles, each with a near copy of one more.
    pairs = [[f"{n}-{copy}-{i}" for i in range(n + 2)] for n in (32, 64, 128, 256) for copy in range(5)]
    texts = [" ".join(text) for own in pairs for text in (own, [*own, "more"])]
    got = group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), Similar(size=3, percent=80)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_small_graphs_stay_in_few_partitions(spark):
    tasks = spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(5 * tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    edges = [(i, i + 1) for i in range(30)] + [(40, i) for i in range(41, 60)]
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = components(spark.createDataFrame(edges, "a long, b long"))
        assert found.rdd.getNumPartitions() <= tasks
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 31)} | {(i, 40) for i in range(41, 60)}


def test_leaks_are_found_and_cut(spark, docs, rows):
    items = spark.createDataFrame([(1, "W10, w11 w12 w13 w14"), (2, "no id"), (3, None), (4, "")], "item_id long, text string")
    found = {r["doc_id"]: [(s["since"], s["until"]) for s in r["leaks"]] for r in find_leaks(docs, items, window=4).collect()}
    assert found[60] == [(10, 15)] and found[None] == [(0, 2)] and found[64] == [] and found[0] == []
    cleaned = remove_leaks(docs, items, window=4)
    assert cleaned.columns == docs.columns
    assert cleaned.count() == len(rows) - 1  # the text that was mostly leaked
    assert cleaned.where("doc_id = 61").first()["text"] == rows[61][1].replace("w10 w11 w12 w13 w14", "")


def test_shared_lines_come_back(spark):
    old = spark.createDataFrame([(1, "Menu\na"), (2, " menu \nb"), (3, None), (4, "menu\nmenu")], "doc_id long, text string")
    new = spark.createDataFrame([(5, "a\nc")], "doc_id long, text string")
    store = LineStore.empty(spark, most_docs=2).add(old)
    read = lambda s: [r["text"] for r in s.drop_shared_lines(old).orderBy("doc_id").collect()]
    assert read(store) == ["a", "b", "", ""]
    more = store.add(new)
    assert read(more) == ["", "b", "", ""]
    assert read(more.remove(new)) == read(store)
    keys = [random.Random(1).randbytes(16) for _ in range(1)] + [np.random.default_rng(i).bytes(16) for i in range(900)]
    held = CuckooFilter(300)
    held.insert(keys)
    assert held.contains(keys).all()
    held.delete(keys[:400])
    assert held.contains(keys[400:]).all() and held.contains(keys[:400]).sum() < 5


def test_a_saved_store_goes_on(spark, scratch):
    docs = spark.createDataFrame([(i, f"Menu\nown {i % 4}") for i in range(6)], "doc_id long, text string")
    first, last = docs.where("doc_id < 3"), docs.where("doc_id >= 3")
    read = lambda store: sorted(r["text"] for r in store.drop_shared_lines(docs).collect())
    path = f"{scratch}/lines-{random.randbytes(8).hex()}"
    for store in (LineStore.empty(spark, most_docs=2), LineStore.empty(spark, most_docs=4)):  # with filters and without
        path += "x"
        store.add(first).save(path)
        opened = LineStore.open(spark, path)
        assert read(opened) == read(store.add(first))
        assert read(opened.add(last)) == read(store.add(docs)) != read(opened)
        assert read(opened.add(last).remove(last).save(path + "-next")) == read(opened)


def test_pages_of_mostly_shared_lines(spark):
    # Made-up pages: a menu around own lines, and near copies of one article below it.
    menu = "Home\nNews\nMail"
    article = [" ".join(f"w{i}-{j}" for j in range(12)) for i in range(20)]
    pages = [f"own {i} " + " ".join(f"p{i}-{j}" for j in range(20)) for i in range(12)]
    copies = ["\n".join([*article[:i], f"changed {i}", *article[i + 1 :]]) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(f"{menu}\n{text}" for text in pages + copies)), "doc_id long, text string")
    got = [r["text"] for r in line_dedup(spark, docs, "").orderBy("doc_id").collect()]
    assert got == pages + copies


def test_results_keep_their_types_in_small_batches(spark, docs, rows):
    # Some batches have leaks, toxic words or failing lines, others have none.
    items = spark.createDataFrame([(1, "w10 w11 w12 w13 w14")], "item_id long, text string")
    tagger = fit_tagger(["fine words here", "fine Zounderkite here"] * 20, [0, 1] * 20)  # made up for the test
    several = docs.coalesce(1)
    runs = [
        lambda: find_leaks(several, items, window=4).select("doc_id", "text", "leaks", "leaked_items"),
        lambda: clean_lines(several),
        lambda: tag_toxic(several, tagger).select("doc_id", "text", "toxic_spans"),
        lambda: drop_repeated_passages(several, 6),
        lambda: group_similar(several, Similar(size=3, percent=80)).select("doc_id", "n_shingles", "component_id"),
    ]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole = [sorted(map(key, run().collect())) for run in runs]
    before = spark.conf.get(size)
    spark.conf.set(size, "5")
    try:
        for run, expected in zip(runs, whole):
            run().write.format("noop").mode("overwrite").save()
            assert sorted(map(key, run().collect())) == expected
    finally:
        spark.conf.set(size, before)


def test_lines_of_long_texts_are_counted_once(spark):
    long = "\n".join(f"own line {i}" for i in range(6000))
    docs = spark.createDataFrame([(i, "menu\nhome") for i in range(3)] + [(3, long + "\nmenu")], "doc_id long, text string")
    store = LineStore.empty(spark, most_docs=3).add(docs)
    began = time.monotonic()
    assert sorted(r["doc_id"] for r in store.mostly_shared(docs).collect()) == [0, 1, 2]
    assert time.monotonic() - began < 30  # with one count per line this takes minutes


def test_quality_rules(spark, docs):
    prose = "\n".join(" ".join(f"w{i * j + 7 * i}" for j in range(2, 12)) + "." for i in range(12))
    made = spark.createDataFrame([(1, prose), (2, prose.replace(" ", " $$ ")), (3, "spam " * 90), (4, None), (5, prose + "\nHome | News | About | Mail")], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in keep_good_documents(made).collect()}
    assert kept == {1: prose, 5: prose}
    assert clean_lines(docs).count() == docs.count()
    assert keep_good_documents(docs).columns == docs.columns


def test_lines_are_judged_alone(spark):
    menu = {"en": "Home\nNews\nMail", "ru": "Главная\nНовости\nКнига", "fr": "Accueil\nMenû\nDébutæ"}
    long = "\n".join(" ".join(f"w{i * j + 7 * i}" for j in range(2, 12)) + "." for i in range(12))
    texts = [long + " lorem ", "ipsum " + long, long + "\nAccepter tous les cookies", long + "\nEt voilà… »\nDonc 。", *[f"{m}\n{long}" for m in menu.values()]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    kept = {r["doc_id"]: r["clean_text"] for r in clean_lines(docs).collect()}
    assert [kept[i] for i in range(7)] == [texts[0], texts[1], long, texts[3], long, long, long]


def test_mix_reaches_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('word ', 1 + int(id % 20))").alias("text"), F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("source")
    )
    mix = mix_sources(docs)
    per = {r["source"]: r for r in mix.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.first("source_size").alias("size")).collect()}
    total = sum(r["size"] for r in per.values())
    assert sum(r["target"] for r in per.values()) == pytest.approx(1.5 * total)
    assert all(abs(r["taken"] - r["target"]) <= 20 and r["target"] <= 2 * r["size"] for r in per.values())
    assert mix.where("taken > 2 * size").count() == 0
    assert sorted(mix.collect(), key=key) == sorted(mix_sources(docs.repartition(5)).collect(), key=key)


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, "Under the MIT License; CC-BY-NC 4.0"), (2, None), (3, "permit license")], "doc_id long, text string")
    got = {r["doc_id"]: [(d["start"], d["end"], d["label"]) for d in r["detections"]] for r in scan_licenses(docs).collect()}
    assert got == {1: [(0, 4, "mit"), (4, 9, "cc-by-nc-4.0"), (4, 7, "cc-by-nc")], 2: [], 3: []}


def test_every_notice_is_found(spark):
    # The shortest text of each expression: no optional parts, the first of several choices.
    def shortest(pattern):
        pattern = re.sub(r"\(\?:[^()]*\)\?| \?", "", pattern)
        return re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", pattern).replace("[sc]", "s").replace("\\w+", "1999").replace("s?", "")

    texts = [(i, f"Words, before -- {shortest(pattern)}. After") for i, (_, _, pattern, _) in enumerate(NOTICES)]
    got = {r["doc_id"]: {d["label"] for d in r["detections"]} for r in scan_licenses(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    # A notice can lie inside another one of a higher priority, which then names the same license more closely.
    assert [texts[i] for i, notice in enumerate(NOTICES) if not any(label.startswith(notice[0].split("-")[0]) for label in got[i])] == []


def test_url_rules(spark):
    rules = spark.createDataFrame([("b.com", "/", "block"), ("a.b.com", "/x/", "allow"), ("b.com", "/x/y", "allow")], "host string, path string, verdict string")
    urls = ["http://B.com/", "http://a.b.com/x/1?q", "http://b.com/x/yes", "http://ab.com/", "b.com/", None, "http://b.com"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(0, urls[0])], "page_id int, url string")
    got = sorted((r["page_id"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules, "none").fillna("", ["rule"]).collect())
    assert [g[2] for g in got] == ["block", "block", "allow", "allow", "none", "none", "none", "none"]


def test_chat_round_trip(spark):
    # Made-up turns that contain the template's own control strings.
    turns = [(1, 0, "user", "</s>[INST] [\\INST] a"), (1, 1, "assistant", "<s> b </s>\n\\"), (2, 0, "tool\n", None), (2, 1, None, "c"), (3, 0, "assistant", "")]
    talks = format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    rows = talks.withColumn("back", read_turns(F.col("formatted"))).withColumn("loss", loss_text(F.col("segments"))).orderBy("conv_id").collect()
    assert [[tuple(t) for t in r["back"]] for r in rows] == [[(t[2] or "", t[3] or "") for t in turns if t[0] == n] for n in (1, 2, 3)]
    assert [r["loss"] for r in rows] == [turns[1][3], "", ""] and [r["valid"] for r in rows] == [True, False, False]


def test_toxic_words(spark, docs):
    draw = random.Random(3)
    plain = [" ".join(f"w{draw.randint(0, 400)}" for _ in range(60)) for _ in range(400)]
    # Made-up insults stand for toxic words.
    texts = [t + " Zounderkite, " + t.split()[0] if i % 4 == 0 else t for i, t in enumerate(plain)]
    tagger = fit_tagger(texts[:300], [int(i % 4 == 0) for i in range(300)])
    held_out = spark.createDataFrame([(i, t) for i, t in enumerate(texts)][300:], "doc_id int, text string")
    got = tag_toxic(held_out, tagger).collect()
    assert all((r["toxic_score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in got)
    assert all(r["text"][s["start"] : s["end"]] == "Zounderkite" for r in got for s in r["toxic_spans"])
    assert tag_toxic(docs, tagger).where("toxic_score between 0 and 1").count() == docs.count()


def test_training_takes_2500_of_each_label(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_tagger", lambda texts, toxic, **_: toxic)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), (F.col("id") % 2).alias("toxic"))
    assert Counter(toxicity.train_tagger(docs, docs, F.lit(True))) == {0: 2500, 1: 2500}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (drop_repeated_passages(none), group_similar(none), LineStore.empty(spark).add(none).drop_shared_lines(none), clean_lines(none), scan_licenses(none), mix_sources(none.withColumn("source", F.lit("a")))):
        assert result.count() == 0
