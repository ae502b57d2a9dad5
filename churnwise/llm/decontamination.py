"""Find and remove benchmark passages in training documents.

The benchmark's normalised items make a generalised suffix automaton over
words.  Documents stream through it: after each word the automaton knows the
longest run of words up to there that occurs in any item.  Where that reaches
the window length, the window's words are leaked.  The benchmark is read in
blocks of bounded size, each with an automaton of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.llm.rows import with_columns_from_text
from churnwise.llm.tokens import ALPHANUMERIC, split_words, text_groups
from churnwise.session import materialize

#: Words of benchmark items per automaton; a longer item makes one of its own.
BLOCK_WORDS = 200_000


class Automaton:
    """Suffix automaton of several word sequences, which tells for each place in
    a text which items have the window that ends there.

    An item's windows are ``window`` consecutive words, or all its words if it
    has fewer.
    """

    def __init__(self, items: list[list[int]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._items: list[list[int]] = [[] for _ in self.next]
        self._whole: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for item, words in enumerate(items):
            state = 0
            for word in words:
                state = self.next[state][word]
                above = state
                while above > 0 and self._items[above][-1:] != [item]:
                    self._items[above].append(item)
                    above = self.link[above]
            if 0 < len(words) < window:
                self._whole[state].append((len(words), item))
        self.shortest = min((min(len(w), window) for w in items if w), default=window)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter suffixes of ``known`` a state of their own."""
        short = self._state(self.length[at] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = short
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, list[int]]]:
        """Start, end and items of every window that occurs in ``words``."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            above, reach = state, length
            while above > 0:
                if reach >= self.window > self.length[self.link[above]]:
                    yield end - self.window, end, self._items[above]
                for size, item in self._whole[above]:
                    if size <= reach:
                        yield end - size, end, [item]
                above = self.link[above]
                reach = self.length[above]


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[list[int]]]]:
    """Ids and word digests of the benchmark's items, block by block."""
    ids, held, n = [], [], 0
    for row in items.select("item_id", F.col("text").cast("string").alias("text")).toLocalIterator():
        words = split_words(pa.array([row.text or ""], pa.large_string()), lower=True, kind=ALPHANUMERIC).digest.tolist()
        if held and n + len(words) > BLOCK_WORDS:
            yield ids, held
            ids, held, n = [], [], 0
        ids.append(row.item_id)
        held.append(words)
        n += len(words)
    yield ids, held


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``leaks`` and ``leaked_items``.

    Words are runs of digits, letters and non-ASCII characters, A to Z
    lower-cased.  ``leaks`` has the disjoint word ranges (first, after the last,
    and both as byte offsets) that any window of ``items`` (``item_id``,
    ``text``) covers; ``leaked_items`` the distinct ids of items with such
    windows.  Texts and items that are NULL or without words match nothing.
    """
    id_type = items.schema["item_id"].dataType
    span = T.StructType([T.StructField(n, T.IntegerType()) for n in ("since", "until", "first_byte", "last_byte")])
    fields = [T.StructField("n_words", T.LongType()), T.StructField("leaks", T.ArrayType(span)), T.StructField("leaked_items", T.ArrayType(id_type))]
    found = docs
    for number, (ids, words) in enumerate(_blocks(items)):
        shared = docs.sparkSession.sparkContext.broadcast((ids, Automaton(words, window), np.unique(np.array([w for i in words for w in i], np.uint64))))
        if number:  # keep what the blocks before have found
            before = materialize(found.withColumnsRenamed({"leaks": "__leaks", "leaked_items": "__items"}))
            found = with_columns_from_text(before, fields, lambda texts, shared=shared: _leaks(texts, *shared.value))
            found = found.withColumn("leaked_items", F.array_distinct(F.concat("__items", "leaked_items")))
            found = found.withColumn("leaks", _joined(F.concat("__leaks", "leaks"))).drop("__leaks", "__items")
        else:
            found = with_columns_from_text(docs, fields, lambda texts, shared=shared: _leaks(texts, *shared.value))
    return found


def _joined(spans):
    """Sorted spans with those that overlap or touch made one."""
    first = lambda done: F.slice(done, 1, F.size(done) - 1)
    last = lambda done: F.element_at(done, -1)
    union = lambda a, b: F.struct(a["since"].alias("since"), F.greatest(a["until"], b["until"]).alias("until"), a["first_byte"].alias("first_byte"), F.greatest(a["last_byte"], b["last_byte"]).alias("last_byte"))
    join = lambda done, s: F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["until"] >= s["since"]), F.array_append(first(done), union(last(done), s))).otherwise(F.array_append(done, s))
    none = F.expr("cast(array() as array<struct<since:int,until:int,first_byte:int,last_byte:int>>)")
    return F.aggregate(F.array_sort(spans), none, join)


def _leaks(texts: pa.Array, ids: list, automaton: Automaton, vocabulary: np.ndarray) -> list:
    counts, leaks, leaked = [], [], []
    for _, group in text_groups(texts):
        words = split_words(group, lower=True, kind=ALPHANUMERIC)
        counts.append(words.counts())
        found: dict[int, tuple[list, set]] = {}
        for doc, since, until in _known_runs(words, vocabulary, automaton.shortest):
            spans, items = found.setdefault(doc, ([], set()))
            for start, end, owners in automaton.matches(words.digest[since:until].tolist()):
                items.update(owners)
                start, end = start + since, end + since
                while spans and spans[-1][1] >= start:  # windows come by their end, so a long one can cover several
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        byte = np.zeros(len(group) + 1, np.int64)
        byte[1:] = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in group]) if found else 0
        for doc in range(len(group)):
            spans, items = found.get(doc, ((), ()))
            base = words.first[doc]
            leaks.append(
                [
                    {"since": int(a - base), "until": int(b - base), "first_byte": int(words.start[a] - byte[doc]), "last_byte": int(words.end[b - 1] - byte[doc])}
                    for a, b in spans
                ]
            )
            leaked.append(list(dict.fromkeys(ids[i] for i in sorted(items))))
    span = pa.struct([(n, pa.int32()) for n in ("since", "until", "first_byte", "last_byte")])
    return [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(leaks, pa.list_(span)), leaked]


def _known_runs(words, vocabulary: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Text, first word and end of each run of words that all occur in the
    benchmark and that is long enough for a window."""
    if not len(words.digest) or not len(vocabulary):
        return
    at = np.minimum(np.searchsorted(vocabulary, words.digest), len(vocabulary) - 1)
    known = vocabulary[at] == words.digest
    edge = np.ones(len(known) + 1, bool)
    edge[1:-1] = (known[1:] != known[:-1]) | (words.doc[1:] != words.doc[:-1])
    bounds = np.flatnonzero(edge)
    long = known[bounds[:-1]] & (np.diff(bounds) >= shortest)
    yield from zip(words.doc[bounds[:-1][long]].tolist(), bounds[:-1][long].tolist(), bounds[1:][long].tolist())


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, most_leaked: float = 0.5) -> DataFrame:
    """``docs`` with leaked passages cut from their texts, without the documents
    of which more than ``most_leaked`` of all words are leaked.

    What stands around a passage stays as it is.  Columns stay those of ``docs``.
    """
    found = find_leaks(docs.withColumn("__row", F.struct("*")), items, window)
    n_leaked = F.aggregate("leaks", F.lit(0), lambda n, s: n + s["until"] - s["since"])
    kept = found.where(n_leaked <= most_leaked * F.col("n_words"))
    raw = F.encode("text", "UTF-8")
    ends = F.concat(F.array(F.lit(0)), F.transform("leaks", lambda s: s["last_byte"]))
    starts = F.concat(F.transform("leaks", lambda s: s["first_byte"]), F.array(F.octet_length("text")))
    pieces = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda p: F.decode(F.substring(raw, p["a"] + 1, p["b"] - p["a"]), "UTF-8"))
    text = F.when(F.size("leaks") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return kept.withColumn("text", text).select(*[F.col("text") if c == "text" else F.col("__row")[c].alias(c) for c in docs.columns])
