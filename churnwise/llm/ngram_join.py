"""Group documents whose sets of word shingles are similar.

A size-aware similarity join.  Shingles are ordered rarest first, so two similar
sets must share some of their first shingles.  Light sets are told apart by
pairs of these, which few other sets share; heavy sets, which would have too
many pairs, go into inverted lists of single shingles.  The size that divides
them is the one for which both together cost least.

Equal sets are joined once, as a class.  In each list, every set is first
compared with one of them only.  After that, only sets that are still in
different components are compared, so a large group of near copies does not
grow into all its pairs, and no link between groups is missed.  A parity bitmap
per set rules most pairs out before their texts are read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.llm.components import components
from churnwise.llm.rows import TEXT_KEY, broadcast_if_small, join_by_row, with_columns_from_text, with_text_key
from churnwise.llm.tokens import CELLS, common_spans, mix, rare_first, split_words, text_groups
from churnwise.session import materialize

#: Shingles per 64-bit word of a set's parity bitmap.
PER_WORD = 32

#: Entries of an inverted list that a set meets on average, for the costs.
MET = 3


@dataclass(frozen=True)
class Similar:
    """Sets of ``size``-word shingles are similar from ``percent`` Jaccard on."""

    size: int = 5
    percent: int = 80

    def shared(self, n):
        """How many shingles a set of ``n`` shares with any similar one at least."""
        return -(-self.percent * n // 100)


def _shingle_sets(texts: pa.Array, size: int, classes: np.ndarray):
    """Distinct shingles of a group of texts: order key and text of each, sorted
    by both, and per text their number."""
    words = split_words(texts, lower=True)
    digests, inside = words.windows(size)
    digests, doc = [digests[inside]], [words.doc[inside]]
    counts = words.counts()
    for few in range(1, size):  # a short text is one shingle
        at = np.flatnonzero(counts == few)
        digests.append(words.windows(few)[0][words.first[at]] if len(at) else np.zeros(0, np.uint64))
        doc.append(at)
    keys, doc = rare_first(np.concatenate(digests), classes), np.concatenate(doc)
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    keys, doc = keys[new], doc[new]
    return keys, doc, np.bincount(doc, minlength=len(texts))


def _set_ids(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A digest of each text's set; 0 for empty sets."""
    ids = np.zeros(len(counts), np.uint64)
    some = counts > 0
    if some.any():
        ids[some] = mix(np.add.reduceat(mix(keys), (np.cumsum(counts) - counts)[some]) + counts[some].astype(np.uint64))
    return ids.view(np.int64)


def _parities(keys: np.ndarray, doc: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap per text in which every shingle flips one bit, and the number of
    its words, a power of two that grows with the set.  Two sets differ in at
    least as many shingles as their bitmaps in bits.  A shingle's place within a
    word is the same in all sizes, so the halves of a bitmap fold into the bitmap
    of half the size."""
    sizes = 1 << np.ceil(np.log2(np.maximum(1, counts / PER_WORD))).astype(np.int64)
    digests = mix(keys)
    word = (digests // np.uint64(64) % sizes[doc].astype(np.uint64)).astype(np.int64)
    bits = np.zeros(int(sizes.sum()), np.uint64)
    np.bitwise_xor.at(bits, (np.cumsum(sizes) - sizes)[doc] + word, np.uint64(1) << digests % np.uint64(64))
    return bits.view(np.int64), sizes


def _differing_bits(one: Column, other: Column) -> Column:
    """In how many bits bitmaps differ at least; the longer is folded to the
    other's size.  0 if that takes more than one fold, as only sets of very
    different sizes need."""
    exclusive = lambda a, b: a.bitwiseXOR(b)

    def folded(bits: Column, size: Column) -> Column:
        half = F.greatest(F.lit(1), F.floor(F.size(bits) / 2).cast("int"))
        return F.when(F.size(bits) > size, F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), exclusive)).otherwise(bits)

    differ = F.aggregate(F.zip_with(folded(one, F.size(other)), folded(other, F.size(one)), exclusive), F.lit(0), lambda n, x: n + F.bit_count(x))
    far = F.greatest(F.size(one), F.size(other)) > 2 * F.least(F.size(one), F.size(other))
    return F.when(far, F.lit(0)).otherwise(differ)


def _with_sets(docs: DataFrame, like: Similar, classes: np.ndarray) -> DataFrame:
    def measure(texts: pa.Array) -> list:
        counts, ids, bits, sizes = ([np.zeros(0, np.int64)] for _ in range(4))
        for _, group in text_groups(texts):
            keys, doc, n = _shingle_sets(group, like.size, classes)
            counts.append(n)
            ids.append(_set_ids(keys, n))
            for held, made in zip((bits, sizes), _parities(keys, doc, n)):
                held.append(made)
        bits = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int32), np.concatenate(bits))
        return [np.concatenate(counts), np.concatenate(ids), bits]

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()), T.StructField("bits", T.ArrayType(T.LongType()))]
    return with_columns_from_text(with_text_key(docs.select("doc_id", "text")), fields, measure).drop("text")


def heavy_from(sizes: dict[int, int], like: Similar) -> int:
    """The set size from which inverted lists cost less than pairs, for ``sizes``
    with the number of sets of each size."""
    n = np.array(sorted(sizes), np.int64)
    if not len(n):
        return 1
    number = np.array([sizes[i] for i in n.tolist()], np.float64)
    first = n - like.shared(n) + 1
    pairs = np.append(0, np.cumsum(number * (first + 1) * first / 2))
    lists = np.append(np.cumsum((number * first * (1 + MET))[::-1])[::-1], 0)
    # Light sets near the boundary are in the lists too, to meet heavy ones.
    bounds = np.append(n, n[-1] + 1)
    costs = pairs + lists[np.searchsorted(n, like.shared(bounds))]
    return int(bounds[np.argmin(costs)])


def _entries(docs: DataFrame, like: Similar, classes: np.ndarray, heavy: int) -> DataFrame:
    """What sets are found by: ``key``, ``set_id``, size ``n`` and the position
    ``at`` of the key's (first) shingle.  Each task has equal sets once."""

    def emit(batches):
        known = np.zeros(0, np.int64)
        for batch in batches:
            for _, group in text_groups(batch.column(0)):
                keys, doc, counts = _shingle_sets(group, like.size, classes)
                ids = _set_ids(keys, counts)
                fresh = np.zeros(len(ids), bool)
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= ~np.isin(ids, known) & (counts > 0)
                known = np.union1d(known, ids)
                begin = np.cumsum(counts) - counts
                at = np.arange(len(keys)) - begin[doc]
                first = counts - like.shared(counts) + 1
                single = fresh[doc] & (at < first[doc]) & (counts[doc] >= like.shared(heavy))
                found = [(keys[single], doc[single], at[single])]
                light = np.flatnonzero(fresh & (counts < heavy))
                for i in range(int(first[light].max(initial=0))):
                    for j in range(i + 1, int(first[light].max(initial=0)) + 1):
                        some = light[(j <= first[light]) & (j < counts[light])]
                        found.append((mix(keys[begin[some] + i] + mix(keys[begin[some] + j])), some, np.full(len(some), i)))
                key, doc, at = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[doc]), pa.array(counts[doc].astype(np.int32)), pa.array(at.astype(np.int32))],
                    names=["key", "set_id", "n", "at"],
                )

    return docs.select("text").mapInArrow(emit, "key long, set_id long, n int, at int")


def _may_link(like: Similar, n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Whether sets whose first common shingle has these positions can be similar."""
    return F.least(n - at, other_n - other_at) * (100 + like.percent) >= like.percent * (n + other_n)


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, like: Similar) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets really are similar.  ``sets``
    has the size, bitmap and one row of ``docs`` of each."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))
    differ = _differing_bits(F.col("bits_a"), F.col("bits_b"))
    total = F.col("n_a") + F.col("n_b")
    possible = pairs.join(side("a"), "a").join(side("b"), "b").where((total - differ) * (100 + like.percent) >= 2 * like.percent * total)
    pairs = materialize(possible.select("a", "b"))
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    rows = broadcast_if_small(materialize(needed.join(sets, "set_id").select("set_id", "row.*")))
    texts = join_by_row(with_text_key(docs.select("doc_id", "text")), rows, how="inner").select("set_id", "text")
    texts = texts.dropDuplicates(["set_id"])
    named = lambda side: texts.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}"))
    both = pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "text_a", "text_b")
    flat = np.zeros(CELLS, np.uint8)

    def compare(batches):
        for batch in batches:
            passed = []
            for since in range(0, len(batch), 64):
                part = batch.slice(since, 64)
                keys, row, n = [], [], 0
                for side in (2, 3):
                    for begin, group in text_groups(part.column(side)):
                        found, doc, counts = _shingle_sets(group, like.size, flat)
                        keys.append(found)
                        row.append(begin + doc)
                keys, row = np.concatenate(keys), np.concatenate(row)
                order = np.lexsort((keys, row))
                twice = (keys[order][1:] == keys[order][:-1]) & (row[order][1:] == row[order][:-1])
                shared = np.bincount(row[order][1:][twice], minlength=len(part))
                union = np.bincount(row, minlength=len(part)) - shared
                passed.append(100 * shared >= like.percent * union)
            if passed:
                yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(passed)))

    return both.mapInArrow(compare, "a long, b long")


def group_similar(docs: DataFrame, like: Similar = Similar()) -> DataFrame:
    """For each row of ``docs`` its ``doc_id``, text key, ``n_shingles``, ``component``
    (the same for all members of a group; NULL without shingles) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links
    between similar documents, itself included.

    Words stand between spaces, A to Z lower-cased.  A text of fewer words than a
    shingle is one shingle; NULL texts and texts without words have none and are
    linked with nothing.  Rows with equal texts are linked; missing ids count as
    larger than all others.
    """
    classes = common_spans(docs, like.size, lower=True)
    sets = materialize(_with_sets(docs, like, classes))
    sizes = {r["n_shingles"]: r["count"] for r in sets.where("n_shingles > 0").groupBy("n_shingles").count().toLocalIterator()}
    heavy = heavy_from(sizes, like)

    lists = _entries(docs, like, classes, heavy)
    every = "over (partition by key)"
    lists = lists.withColumns({"least": F.expr(f"min(set_id) {every}"), "most": F.expr(f"max(set_id) {every}")})
    lists = materialize(lists.where("least <> most").select("key", "set_id", "n", "at").distinct())
    one = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"), F.min(F.struct("doc_id", TEXT_KEY)).alias("row")
    )
    one = materialize(one)

    hub = lists.groupBy("key").agg(F.min(F.struct("at", "set_id", "n")).alias("hub"))
    near = lists.join(hub, "key").where(F.col("set_id") != F.col("hub.set_id"))
    near = near.where(_may_link(like, F.col("n"), F.col("at"), F.col("hub.n"), F.col("hub.at")))
    near = _pairs(near.select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")))
    links = materialize(_similar(near, one, docs, like))
    known = components(links)

    placed = lists.join(known, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id")).drop("node")
    main = placed.groupBy("key").agg(F.min(F.struct("at", "set_id", "component")).alias("hub"), F.min("component").alias("least"), F.max("component").alias("most"))
    main = main.where("least <> most").select("key", F.col("hub.component").alias("main"))
    open_lists = placed.join(main, "key")
    others = open_lists.where("component <> main").select("key", *[F.col(c).alias(f"own_{c}") for c in ("set_id", "n", "at", "component")])
    rest = open_lists.join(others, "key").where(F.col("component") != F.col("own_component"))
    rest = rest.where(_may_link(like, F.col("n"), F.col("at"), F.col("own_n"), F.col("own_at")))
    rest = _pairs(rest.select(F.col("set_id").alias("a"), F.col("own_set_id").alias("b")))
    known = components(links.unionByName(_similar(rest, one, docs, like)))

    joined = sets.join(known, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    least = joined.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = joined.drop("node", "set_id", "bits").join(least, "component", "left")
    some = F.col("n_shingles") > 0
    return grouped.withColumns({"component_id": F.when(some, F.col("component_id")).otherwise(F.col("doc_id")), "component": F.when(some, F.col("component"))})


def keep_one_of_each(docs: DataFrame, like: Similar = Similar()) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the
    smallest id.  Documents without words stay; rows equal in id and text count
    as one document."""
    groups = group_similar(docs, like)
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", TEXT_KEY)
    first = groups.where("component is not null").groupBy("component").agg(F.min(row).alias("row")).select("row.doc_id", f"row.{TEXT_KEY}")
    alone = groups.where("component is null").select("doc_id", TEXT_KEY).distinct()
    # Rows are found and made unique by the same columns, none NULL, so texts are shuffled only once.
    row = {"__id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "__missing": F.col("doc_id").isNull()}
    by = [*row, TEXT_KEY]
    found = with_text_key(docs).withColumns(row).join(first.unionByName(alone).withColumns(row).select(by), by, "left_semi")
    return found.dropDuplicates(by).select(*[f"`{c}`" for c in docs.columns])


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
