"""Tag toxic words with a linear-chain conditional random field.

The labels say which documents are toxic, not which words.  Training words are
therefore labelled first: a word of a toxic document counts as toxic if it, or a
beginning it shares with other words, is found almost only in toxic documents.
A two-state chain is then fitted to these labelled words.  Forward-backward
marginals give each word's probability of being toxic; together they
give the document's score, and likely words are its offending offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.llm.rows import with_columns_from_text
from churnwise.llm.tokens import ALPHANUMERIC, Words, mix, range_digests, split_words, text_groups

#: Hashed features; a word's are itself and its beginnings of these many bytes.
FEATURES = 1 << 18
BEGINNINGS = (5, 6, 7, 8, 10)

#: At most this many documents of each label, and none longer than this many
#: characters, are used for training.
SAMPLE = 2_500
LONGEST = 100_000

#: Likelihood ratio (twice its logarithm) from which a feature tells toxic texts.
TELLING = 25.0


def _features(words: Words) -> np.ndarray:
    """One row per feature kind and one column per word."""
    if not len(words.digest):
        return np.zeros((len(BEGINNINGS) + 1, 0), np.int32)
    rows = [words.digest]
    for size in BEGINNINGS:
        begin = range_digests(words.data, words.start, np.minimum(words.end, words.start + size))
        rows.append(np.where(words.end - words.start > size, begin, words.digest))
    kinds = np.arange(len(rows), dtype=np.uint64)[:, None]
    return (mix(np.stack(rows) + kinds) % np.uint64(FEATURES)).astype(np.int32)


def chain_ratios(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + d[t])`` from ``x[-1] = 1``.

    Steps compose like 2x2 matrices, so equal blocks of the chain are composed
    side by side, then linked, then filled in.
    """
    n = len(a)
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    fill = lambda v, with_: np.append(v, np.full(rows * width - n, with_)).reshape(rows, width)
    a, b, c, d = fill(a, 1.0), fill(b, 0.0), fill(c, 0.0), fill(d, 1.0)
    pa_, pb, pc, pd = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for j in range(width):
        pa_, pb, pc, pd = a[:, j] * pa_ + b[:, j] * pc, a[:, j] * pb + b[:, j] * pd, c[:, j] * pa_ + d[:, j] * pc, c[:, j] * pb + d[:, j] * pd
        scale = pa_ + pb + pc + pd
        pa_, pb, pc, pd = pa_ / scale, pb / scale, pc / scale, pd / scale
    x, start = 1.0, np.empty(rows)
    for i, (p, q, r, s) in enumerate(zip(pa_.tolist(), pb.tolist(), pc.tolist(), pd.tolist())):
        start[i] = x
        x = (p * x + q) / (r * x + s)
    out, x = np.empty((rows, width)), start
    for j in range(width):
        x = (a[:, j] * x + b[:, j]) / (c[:, j] * x + d[:, j])
        out[:, j] = x
    return out.reshape(-1)[:n]


@dataclass
class ToxicTagger:
    """``weights`` per feature, ``steps`` log potentials from state to state
    (0 clean, 1 toxic), and the line that turns summed marginals into a score."""

    weights: np.ndarray
    steps: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, features: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic, and the expected number of moves
        between states."""
        n = features.shape[1]
        if not n:
            return np.zeros(0), np.zeros((2, 2))
        emit = np.exp(np.clip(self.weights[features].sum(axis=0), -30, 30))
        t = np.exp(self.steps)
        first = np.ones(n, bool)
        first[1:] = doc[1:] != doc[:-1]
        last = np.append(first[1:], True)
        # Texts start in the clean state.
        forward = chain_ratios(np.where(first, 0, emit * t[1, 1]), emit * t[0, 1], np.where(first, 0, t[1, 0]), np.full(n, t[0, 0]))
        coming = np.append(emit[1:], 1.0)
        backward = chain_ratios(
            *(np.where(last, end, step)[::-1] for step, end in ((t[1, 1] * coming, 0), (np.full(n, t[1, 0]), 1), (t[0, 1] * coming, 0), (np.full(n, t[0, 0]), 1)))
        )[::-1]
        odds = forward * backward
        before = np.where(first, 0, np.append(0, forward[:-1]))
        moves = np.stack([np.full(n, t[0, 0]), t[0, 1] * emit * backward, before * t[1, 0], before * t[1, 1] * emit * backward])
        return odds / (1 + odds), (moves / moves.sum(axis=0)).sum(axis=1).reshape(2, 2)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log(evidence + 0.05) + self.offset)))


def _evidence(marginals: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Minus the logarithm of the chance that no word of a text is toxic, so one
    sure word outweighs several doubtful ones."""
    return np.bincount(doc, weights=-np.log(np.maximum(1 - marginals, 1e-6)), minlength=n)


def _copy_keys(words: Words, begin: int, n: int) -> np.ndarray:
    """A key per text that near copies mostly share: its smallest window digest."""
    windows, inside = words.windows(3)
    keys = np.full(n, np.iinfo(np.uint64).max)
    np.minimum.at(keys, words.doc[inside], windows[inside])
    return np.where(keys == np.iinfo(np.uint64).max, mix(np.arange(begin, begin + n).astype(np.uint64)), keys)


def _word_labels(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Toxic words of toxic documents, by how their features are spread."""
    counts = np.zeros((2, FEATURES))
    for row in features:
        pair = np.unique(doc * FEATURES + row)
        label = toxic[pair // FEATURES]
        for value in (0, 1):
            counts[value] += np.bincount((pair % FEATURES)[label == value], minlength=FEATURES)
    # Likelihood ratio against a feature that ignores the labels; TELLING leaves
    # hardly any of the many features by chance.
    share = np.array([[(toxic == 0).mean()], [(toxic == 1).mean()]])
    expected = counts.sum(axis=0) * share
    ratio = 2 * (counts * np.log(np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9))).sum(axis=0)
    telling = (ratio > TELLING) & (counts[1] / share[1] > 5 * counts[0] / share[0])
    return telling[features].any(axis=0) & (toxic[doc] == 1)


def fit_tagger(texts: list[str | None], toxic: list[int], rounds: int = 40, clean_weight: float = 1.0) -> ToxicTagger:
    """Fit to labelled texts; runs where it is called.  Each clean text stands for
    ``clean_weight`` times as many texts as a toxic one."""
    toxic = np.asarray(toxic, np.int64)
    parts, doc, copies = [], [], [np.zeros(0, np.uint64)]
    for begin, group in text_groups(pa.array(texts, pa.string())):
        words = split_words(group, lower=True, kind=ALPHANUMERIC)
        parts.append(_features(words))
        doc.append(begin + words.doc)
        copies.append(_copy_keys(words, begin, len(group)))
    tagger = ToxicTagger(np.zeros(FEATURES), np.log(np.array([[0.95, 0.05], [0.5, 0.5]])))
    if not parts or not len(np.unique(toxic)) == 2:
        return ToxicTagger(tagger.weights, tagger.steps, 0.0, 3.0 if toxic.any() else -3.0)
    features, doc = np.concatenate(parts, axis=1), np.concatenate(doc)
    # One text of each group of copies, or all words of a copied text would look telling.
    one = np.zeros(len(toxic), bool)
    one[np.unique(np.concatenate(copies), return_index=True)[1]] = True
    features, doc, toxic = features[:, one[doc]], (np.cumsum(one) - 1)[doc[one[doc]]], toxic[one]
    labels = _word_labels(features, doc, toxic)
    # All toxic documents and as many others; the rest only helps to label words.
    chosen = toxic == 1
    chosen[np.flatnonzero(toxic == 0)[: int(chosen.sum())]] = True
    some = chosen[doc]
    seen, at, wanted = features[:, some], doc[some], labels[some]
    same = at[1:] == at[:-1]
    moved = np.bincount(2 * np.append(0, wanted[:-1] * same) + wanted, minlength=4).reshape(2, 2)
    rate = np.zeros(FEATURES)
    for _ in range(rounds):
        marginals, moves = tagger.marginals(seen, at)
        error = wanted - marginals
        slope = sum(np.bincount(row, weights=error, minlength=FEATURES) for row in seen) - 0.01 * tagger.weights
        rate += slope**2
        tagger.weights += 0.5 * slope / np.sqrt(rate + 1e-6)
        tagger.steps += 2.0 * (moved - moves) / moved.sum() - 1e-3 * tagger.steps
    marginals, _ = tagger.marginals(features, doc)
    _fit_score(tagger, _evidence(marginals, doc, len(toxic)), toxic, clean_weight)
    tagger.weights = tagger.weights.astype(np.float32)
    return tagger


def _fit_score(tagger: ToxicTagger, evidence: np.ndarray, toxic: np.ndarray, clean_weight: float) -> None:
    """Logistic regression of the label on the logarithm of the evidence."""
    x = np.stack([np.log(evidence + 0.05), np.ones(len(toxic))])
    weight = np.where(toxic == 0, clean_weight, 1.0)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-line @ x))
        curve = (x * (weight * p * (1 - p))) @ x.T + 0.1 * np.eye(2)
        line = line + np.clip(np.linalg.solve(curve, x @ (weight * (toxic - p)) - 0.1 * line), -2, 2)
    tagger.slope, tagger.offset = max(0.0, float(line[0])), float(line[1])


def train_tagger(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicTagger:
    """Fit to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of rows that are ``usable``.

    Takes a fixed random sample of at most ``SAMPLE`` documents of each label,
    none longer than ``LONGEST`` characters.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull())
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    some = lambda toxic: known.where(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text") <= LONGEST)
    rows = texts.join(F.broadcast(some(0).unionByName(some(1))), "doc_id").select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"])
    share = lambda toxic: min(1.0, SAMPLE / max(1, totals.get(toxic, 0)))
    return fit_tagger(rows["text"].tolist(), rows["toxic"].tolist(), clean_weight=share(1) / share(0))


def tag_toxic(docs: DataFrame, tagger: ToxicTagger, likely: float = 0.5) -> DataFrame:
    """``docs`` with ``toxic_score`` from 0 to 1 and ``toxic_spans``, the character
    offsets (start, end) of words that are ``likely`` toxic; runs of them are one
    span.  NULL and empty texts have the lowest score and no spans."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    fields = [T.StructField("toxic_score", T.DoubleType()), T.StructField("toxic_spans", span)]

    def score(texts: pa.Array) -> list:
        scores, spans = [np.zeros(0)], []
        for _, group in text_groups(texts):
            words = split_words(group, lower=True, kind=ALPHANUMERIC)
            marginals, _ = shared.value.marginals(_features(words), words.doc)
            scores.append(shared.value.score(_evidence(marginals, words.doc, len(group))))
            spans.extend(_spans(group, words, marginals >= likely))
        return [np.concatenate(scores), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]

    return with_columns_from_text(docs, fields, score)


def _spans(texts: pa.Array, words: Words, toxic: np.ndarray) -> list[list[dict]]:
    at = np.flatnonzero(toxic)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    if len(at):
        chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
        sizes = np.append(0, np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts]))
        opens = np.ones(len(at), bool)
        opens[1:] = (np.diff(at) > 1) | (words.doc[at][1:] != words.doc[at][:-1])
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(at)) - 1
        for a, b in zip(at[first], at[last]):
            base = chars[sizes[words.doc[a]]]
            found[words.doc[a]].append({"start": int(chars[words.start[a]] - base), "end": int(chars[words.end[b]] - base)})
    return found
