"""Words, word windows and their digests for whole Arrow batches at once.

Everything here works on flat arrays over all words of a group of texts, so no
Python code runs per word.  A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that separate words: the space and the control characters 9 to 13.
SPACES = bytes([0x20, *range(0x09, 0x0E)])

#: Texts are processed in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 1 << 18

#: For each byte whether it belongs to a word: words between ``SPACES``, and
#: words of digits, letters and all non-ASCII characters.
SPACED = ~np.isin(np.arange(256), list(SPACES))
ALPHANUMERIC = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (splitmix64): every input bit affects every output bit."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64))


@dataclass
class Words:
    """All words of a group of texts, in order.

    ``digest`` identifies each word, ``start`` and ``end`` are byte offsets
    into ``data``, ``doc`` is the index of the word's text and ``first`` has,
    for each text, the index of its first word (and the total at the end).
    """

    data: np.ndarray
    digest: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Digests of ``size`` consecutive words from each word on, and which
        of them lie inside one text.  Both arrays have one entry per word."""
        n = len(self.digest)
        inside = np.arange(n) + size <= self.first[1:][self.doc]
        return span_digests(self.digest, size), inside


def span_digests(digest: np.ndarray, size: int) -> np.ndarray:
    """For each position the digest of ``size`` consecutive entries from it on,
    built from spans of doubling length.  Positions past the end are padded."""
    n, done, out, power, width = len(digest), 0, np.zeros(len(digest), np.uint64), digest, 1
    while size:
        if size & 1:
            out = mix(out * np.uint64(0xD1342543DE82EF95) + _shifted(power, done, n))
            done += width
        size >>= 1
        if size:
            power = mix(power * np.uint64(0xAF251AF3B0F025B5) + _shifted(power, width, n))
            width *= 2
    return out


def _shifted(values: np.ndarray, by: int, n: int) -> np.ndarray:
    if by == 0:
        return values
    out = np.zeros(n, values.dtype)
    if by < n:
        out[: n - by] = values[by:]
    return out


def text_groups(texts: pa.Array | pa.ChunkedArray, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of whole texts with about ``group_bytes`` each (a longer text
    makes a slice of its own), with the index of their first text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    begin, n = 0, len(texts)
    while begin < n:
        used = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, used + group_bytes, side="right")))
        yield begin, texts.slice(begin, stop - begin)
        begin = stop


def split_words(texts: pa.Array, lower: bool = False, kind: np.ndarray = SPACED) -> Words:
    """Words of every text, of a ``kind`` given by its bytes; ``lower``
    lower-cases A to Z only, which leaves byte offsets as they are."""
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[bounds] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | starts_text[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | starts_text[1:])) + 1
    first = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, range_digests(data, start, end), start, end, doc, first)


def range_digests(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A digest of the bytes in each range; no range may be empty."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    before = np.cumsum(length) - length
    within = np.arange(int(length.sum())) - np.repeat(before, length)
    letters = data[within + np.repeat(start, length)]
    factors = mix(np.arange(int(length.max()), dtype=np.uint64)) | np.uint64(1)
    sums = np.add.reduceat(_BYTE_CODES[letters] * factors[within], before)
    return mix(sums + length.astype(np.uint64))


def strided_min(values: np.ndarray, size: int) -> np.ndarray:
    """For each position the minimum of ``size`` entries from it on; entries
    past the end count as the largest value."""
    n, width, out = len(values), 1, values
    while width * 2 <= size:
        out = np.minimum(out, _after(out, width, n))
        width *= 2
    return np.minimum(out, _after(out, size - width, n)) if size > width else out


def _after(values: np.ndarray, by: int, n: int) -> np.ndarray:
    out = np.full(n, np.iinfo(values.dtype).max, values.dtype)
    if by < n:
        out[: n - by] = values[by:]
    return out


#: Cells of the frequency table; its size does not depend on the corpus.
CELLS = 1 << 20


def common_spans(docs: DataFrame, size: int, lower: bool = False) -> np.ndarray:
    """How common spans of ``size`` words are, as a class from 0 (ordinary) up
    by powers of two, for each of ``CELLS`` cells of span digests.

    Every text is counted.  A task reports only the cells that stand out in its
    share, as spans that are common in the corpus do.  Spans share cells, so the
    classes only serve to put common spans last in an order; no result depends
    on them.
    """

    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, texts in text_groups(batch.column(0)):
                digests, inside = split_words(texts, lower).windows(size)
                np.add.at(total, (digests[inside] % np.uint64(CELLS)).astype(np.int64), 1)
        usual = total.mean()
        cells = np.flatnonzero(total > usual + 4 * np.sqrt(usual) + 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(cells, -1)), pa.array(np.append(total[cells], total.sum()))], names=["cell", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()  # at most CELLS + 1 rows
    cells, n = rows["cell"].to_numpy(np.int64), rows["n"].to_numpy(np.float64)
    usual = max(1.0, float(n[cells < 0].sum()) / CELLS)
    classes = np.zeros(CELLS, np.uint8)
    classes[cells[cells >= 0]] = np.clip(np.floor(np.log2(np.maximum(n[cells >= 0] / usual, 1))), 0, 15)
    return classes


def rare_first(digests: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Order keys that put ordinary spans first and common ones last."""
    common = classes[(digests % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64)
    return (common << np.uint64(60)) | (digests >> np.uint64(4))
