"""Remove passages of words that occur more than once in a corpus.

Every window of ``window`` consecutive words has a minimiser: the rarest-first
smallest digest among its short spans.  Consecutive windows that share their
minimiser form a run.  A run travels as one packed string of its windows'
digests to the bucket of its minimiser, where sorting counts the windows: equal
windows always have equal minimisers, so each is counted completely in one
bucket.  A window is identified by the 128 bits of its own and its minimiser's
digest.

Runs that many texts share are combined before the shuffle, and spans that are
common in the corpus are the last choice as minimisers, so neither a copied
passage nor a common phrase gathers its texts in one bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.llm.rows import TEXT_KEY, join_by_row, with_text_key
from churnwise.llm.tokens import common_spans, mix, rare_first, span_digests, split_words, strided_min, text_groups

#: Words of the spans that minimisers are chosen from.
SPAN = 5

#: Packed runs per Arrow batch.
PACKED_ROWS = 20_000

#: Windows that a counting task sorts at a time, rounded up to whole buckets.
SORTED_WINDOWS = 1 << 20


def _run_digests(windows: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A digest of each run's windows in their order."""
    within = (np.arange(len(windows)) - np.repeat(first, size)).astype(np.uint64)
    return mix(np.add.reduceat(mix(windows + mix(within)), first))


def _runs(texts: pa.Array, window: int, classes: np.ndarray):
    """Per group of texts: minimiser, digest, first word, text, and the slice of
    window digests of every run."""
    span = min(SPAN, window)
    for begin, group in text_groups(texts):
        words = split_words(group)
        windows, inside = words.windows(window)
        at = np.flatnonzero(inside)
        if not len(at):
            continue
        minimiser = strided_min(rare_first(span_digests(words.digest, span), classes), window - span + 1)[at]
        windows, doc = windows[at], words.doc[at]
        new = np.ones(len(at), bool)
        new[1:] = (minimiser[1:] != minimiser[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(at)))
        digest = _run_digests(windows, first, size)
        yield minimiser[first].view(np.int64), digest.view(np.int64), at[first] - words.first[doc[first]], begin + doc[first], windows, first, size


def _counted_runs(docs: DataFrame, window: int, classes: np.ndarray) -> DataFrame:
    """Distinct runs of each batch with the number of places they stand for."""

    def pack(batches):
        for batch in batches:
            parts = [(m, d, f, s, w) for m, d, _, _, w, f, s in _runs(batch.column(0), window, classes)]
            if not parts:
                continue
            minimiser, run, _, size, windows = [np.concatenate(c) for c in zip(*parts)]
            _, one, times = np.unique(np.stack([minimiser, run]), axis=1, return_index=True, return_counts=True)
            begin, size = (np.cumsum(size) - size)[one], size[one]
            ends = np.cumsum(size)
            windows = windows[np.repeat(begin - ends + size, size) + np.arange(ends[-1])]
            for since in range(0, len(one), PACKED_ROWS):
                some = slice(since, since + PACKED_ROWS)
                bounds = np.append(ends[since] - size[since], ends[some])
                packed = pa.Array.from_buffers(
                    pa.binary(), len(one[some]), [None, pa.py_buffer(((bounds - bounds[0]) * 8).astype(np.int32)), pa.py_buffer(windows[bounds[0] : bounds[-1]])]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(minimiser[one[some]]), pa.array(times[some].astype(np.int32)), packed], names=["minimiser", "times", "windows"]
                )

    return docs.select("text").mapInArrow(pack, "minimiser long, times int, windows binary")


def _repeated_in_runs(runs: DataFrame, window: int) -> DataFrame:
    """Word ranges of each run that repeated windows cover, from sorted windows."""

    def ranges(minimiser, times, packed):
        windows = np.frombuffer(b"".join(packed), np.uint64)
        size = np.array([len(p) // 8 for p in packed])
        run = _run_digests(windows, np.cumsum(size) - size, size).view(np.int64)
        row = np.repeat(np.arange(len(packed)), size)
        key = minimiser[row]
        order = np.argsort(windows, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = (windows[order][1:] != windows[order][:-1]) | (key[order][1:] != key[order][:-1])
        group = np.cumsum(new) - 1
        total = np.bincount(group, weights=times[row][order])
        repeated = np.zeros(len(order), bool)
        repeated[order] = total[group] > 1
        # A run that came from several batches is reported once.
        one = np.zeros(len(packed), bool)
        one[np.unique(np.stack([minimiser, run]), axis=1, return_index=True)[1]] = True
        at = np.flatnonzero(repeated & one[row])
        within = at - (np.cumsum(size) - size)[row[at]]
        opens = np.ones(len(at), bool)
        opens[1:] = (row[at][1:] != row[at][:-1]) | (np.diff(within) > window)
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(at)) - 1 if len(at) else first
        owner = row[at[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(minimiser[owner]), pa.array(run[owner]), pa.array(within[first].astype(np.int32)), pa.array((within[last] + window).astype(np.int32))],
            names=["minimiser", "run", "since", "until"],
        )

    def count(batches):
        held, n = [], 0
        for batch in batches:
            part = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held.append(part)
            n += int(batch.column(2).nbytes) // 8
            if n < SORTED_WINDOWS:
                continue
            columns = [np.concatenate(c) for c in zip(*held)]
            whole = int(np.searchsorted(columns[0], columns[0][-1]))  # the last bucket may go on
            if whole:
                yield ranges(*[c[:whole] for c in columns])
            held = [[c[whole:] for c in columns]]
            n = sum(map(len, held[0][2])) // 8
        if held and len(held[0][0]) + len(held) > 1:
            yield ranges(*[np.concatenate(c) for c in zip(*held)])

    buckets = runs.repartition("minimiser").sortWithinPartitions("minimiser")
    return buckets.mapInArrow(count, "minimiser long, run long, since int, until int")


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id``, text key and ``spans`` (first word, word after the last) of
    every text with windows that also start elsewhere in ``docs``.

    Spans of one text may touch or overlap.  Texts without repeated windows,
    with fewer than ``window`` words, and NULL texts have no row.
    """
    classes = common_spans(docs, min(SPAN, window))
    ranges = _repeated_in_runs(_counted_runs(docs, window, classes), window)

    def places(batches):
        for batch in batches:
            ids, keys = batch.column(0), batch.column(1)
            for minimiser, digest, start, text, *_ in _runs(batch.column(2), window, classes):
                text = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(text), keys.take(text), pa.array(minimiser), pa.array(digest), pa.array(start.astype(np.int32))],
                    names=["doc_id", TEXT_KEY, "minimiser", "run", "start"],
                )

    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType(
        [T.StructField("doc_id", id_type), T.StructField(TEXT_KEY, T.LongType()), T.StructField("minimiser", T.LongType()), T.StructField("run", T.LongType()), T.StructField("start", T.IntegerType())]
    )
    where = with_text_key(docs.select("doc_id", "text")).select("doc_id", TEXT_KEY, "text").mapInArrow(places, schema)
    return (
        where.join(ranges, ["minimiser", "run"])
        .groupBy("doc_id", TEXT_KEY)
        .agg(F.collect_set(F.struct((F.col("start") + F.col("since")).alias("since"), (F.col("start") + F.col("until")).alias("until"))).alias("spans"))
    )


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` without the words that a repeated window of ``window`` words covers.

    Adds ``n_words`` and ``n_removed`` and replaces ``text`` by the kept words,
    joined by single spaces.  Every copy of a passage goes, the first included.
    A NULL or empty text has no words and becomes an empty text; rows with equal
    ids or texts are texts of their own, so they repeat each other.
    """
    spans = repeated_spans(docs, window).withColumnRenamed("spans", "__spans")
    joined = join_by_row(with_text_key(docs), spans)
    kept = [f for f in docs.schema.fields if f.name not in ("text", "n_words", "n_removed")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches):
        for batch in batches:
            *columns, texts, spans = batch.columns
            out, counts, removed = [], [], []
            for text, found in zip(texts, spans):
                words = (text.as_py() or "").encode().split()  # bytes split at the characters of SPACES only
                keep, at = [], 0
                for span in sorted((s["since"], s["until"]) for s in found.as_py() or ()):
                    keep += words[at : span[0]] if span[0] > at else []
                    at = max(at, span[1])
                keep += words[at:]
                out.append(b" ".join(keep).decode())
                counts.append(len(words))
                removed.append(len(words) - len(keep))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(out, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=schema.names)

    return joined.select(*[F.col(f"`{f.name}`") for f in kept], F.col("text").cast("string"), "__spans").mapInArrow(cut, schema)
