"""Clean documents line by line, then reject those that lost too much.

Every line is judged first: by its punctuation, as navigation and as
boilerplate.  Lines that fail are removed, and a document that keeps too small
a part of its text is rejected.  Statistics of the whole text reject documents
that are too short or repeat themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnwise.llm.rows import with_columns_from_text
from churnwise.llm.tokens import Words, mix, range_digests, split_words, text_groups

#: Symbols that running text has few of.
SYMBOLS = b"#*$%&|<>"

#: Characters that end a sentence.
SENTENCE_ENDS = ".!?:;\"')…”»。"

#: Lower-case phrases of consent banners, page furniture and error pages, in
#: English, German, French and Spanish.
BOILERPLATE = (
    "lorem ipsum",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "accept all cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "click here to",
    "share on facebook",
    "share on twitter",
    "skip to content",
    "skip to main content",
    "back to top",
    "404 not found",
    "page not found",
    "diese website verwendet cookies",
    "alle cookies akzeptieren",
    "bitte aktivieren sie javascript",
    "newsletter abonnieren",
    "auf facebook teilen",
    "zum inhalt springen",
    "zurück nach oben",
    "seite nicht gefunden",
    "ce site utilise des cookies",
    "accepter tous les cookies",
    "veuillez activer javascript",
    "abonnez-vous à notre newsletter",
    "partager sur facebook",
    "aller au contenu",
    "haut de page",
    "page introuvable",
    "este sitio utiliza cookies",
    "aceptar todas las cookies",
    "por favor active javascript",
    "suscríbete a nuestro boletín",
    "compartir en facebook",
    "saltar al contenido",
    "volver arriba",
    "página no encontrada",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document rules behind them.

    A line fails if symbols make more than ``most_symbols`` of its characters;
    if separators stand between most of its words, or it is a menu entry of up
    to ``menu_words`` words without a sentence end and next to others like it;
    if it has a phrase of ``BOILERPLATE``; or if it shouts, with more than
    ``most_exclaimed`` of its words ending in an exclamation mark.
    """

    most_symbols: float = 0.08
    menu_words: int = 3
    most_exclaimed: float = 0.5
    least_kept: float = 0.6
    least_words: int = 50
    most_repeated: float = 0.5


_FIELDS = [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
_FIELDS += [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()), T.StructField("clean_text", T.StringType())]


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``kept`` and ``clean_text``.

    ``word_chars`` counts characters in words, ``n_symbols`` those of
    ``SYMBOLS``, ``n_dup_lines`` lines with a word that equal an earlier line,
    and ``n_repeat_words`` words inside three-word windows that the text has
    twice or more.  ``clean_text`` has the lines that pass.  NULL and empty texts
    have no words, so they are rejected as too short.
    """
    return with_columns_from_text(docs, _FIELDS, lambda texts: _judge(texts, rules))


def keep_good_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, without their failed lines; columns as in ``docs``."""
    names = [f.name for f in _FIELDS]
    own = {c: f"__own_{c}" for c in docs.columns if c in names}
    judged = clean_lines(docs.withColumnsRenamed(own), rules).where("kept").drop("text").withColumnRenamed("clean_text", "text")
    return judged.drop(*[n for n in names if n != "clean_text"]).withColumnsRenamed({v: k for k, v in own.items()}).select(*[f"`{c}`" for c in docs.columns])


def _judge(texts: pa.Array, rules: LineRules) -> list:
    parts = [_judge_group(group, rules) for _, group in text_groups(texts)]
    if not parts:
        return [pa.array([], f) for f in [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]]
    *columns, cleaned = zip(*parts)
    return [pa.array(np.concatenate(c)) for c in columns] + [pa.array([t for part in cleaned for t in part], pa.string())]


def _sums(flags: np.ndarray, since: np.ndarray, until: np.ndarray) -> np.ndarray:
    """How many flags are set in each range."""
    total = np.append(0, np.cumsum(flags))
    return total[until] - total[since]


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text inside a three-word window that it has more than once."""
    windows, inside = words.windows(3)
    at = np.flatnonzero(inside)
    key = mix(windows[at] ^ mix(words.doc[at].astype(np.uint64)))
    _, group, times = np.unique(key, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.digest) + 2, bool)
    for shift in range(3):
        covered[at[times[group] > 1] + shift] = True
    return _sums(covered[: len(words.digest)], words.first[:-1], words.first[1:])


def _ends_sentence(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether a character of ``SENTENCE_ENDS`` stands just before each place."""
    found = np.zeros(len(end), bool)
    for mark in map(str.encode, SENTENCE_ENDS):
        before = [data[np.maximum(end - i, 0)] == byte for i, byte in enumerate(reversed(mark), 1)]
        found |= np.logical_and.reduce(before)
    return found


def _judge_group(texts: pa.Array, rules: LineRules) -> tuple:
    words = split_words(texts)
    data, n = words.data, len(texts)
    sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], np.int64)
    bounds = np.append(0, np.cumsum(sizes))
    n_words = words.counts()
    starts_char = (data & 0xC0) != 0x80
    in_word = np.zeros(len(data) + 1, np.int8)
    np.add.at(in_word, words.start, 1)
    np.add.at(in_word, words.end, -1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    word_chars = _sums(starts_char & in_word, bounds[:-1], bounds[1:])
    n_symbols = _sums(symbol, bounds[:-1], bounds[1:])

    # Lines: each text starts one and so does each byte behind a line feed.
    feeds = np.flatnonzero(data == 10)
    line = np.sort(np.concatenate([bounds[:-1], feeds + 1]))
    doc = np.sort(np.concatenate([np.arange(n), np.searchsorted(bounds[1:], feeds, side="right")]))
    end = np.append(line[1:], len(data))
    end -= np.append(doc[1:] == doc[:-1], False)  # without the line feed
    first, last = np.searchsorted(words.start, line), np.searchsorted(words.start, end)
    worded = np.flatnonzero(last > first)
    key = mix(range_digests(data, line[worded], end[worded]) ^ mix(doc[worded].astype(np.uint64)))
    seen = np.ones(len(worded), bool)
    seen[np.unique(key, return_index=True)[1]] = False
    n_dup_lines = np.bincount(doc[worded[seen]], minlength=n)

    n_line_words = last - first
    chars = np.maximum(_sums(starts_char & in_word, line, end), 1)
    final = data[words.end - 1] if len(words.end) else np.zeros(0, np.uint8)
    exclaimed = _sums(final == ord("!"), first, last)
    separator = (words.end - words.start == 1) & np.isin(final, np.frombuffer(b"|>/*-", np.uint8))
    separators = _sums(separator, first, last)
    has_end = np.zeros(len(line), bool)
    has_end[worded] = _ends_sentence(data, words.end[last[worded] - 1])
    menu = (n_line_words > 0) & (n_line_words <= rules.menu_words) & ~has_end
    beside = np.zeros(len(line), bool)
    beside[1:] |= menu[:-1] & (doc[1:] == doc[:-1])
    beside[:-1] |= menu[1:] & (doc[1:] == doc[:-1])
    failed = (_sums(symbol, line, end) > rules.most_symbols * chars) | (menu & beside)
    failed |= (separators >= 3) & (separators * 3 >= n_line_words)
    failed |= (n_line_words > 3) & (exclaimed > rules.most_exclaimed * n_line_words)
    lower = data.tobytes().lower()
    for phrase in map(str.encode, BOILERPLATE):
        at = lower.find(phrase)
        while at >= 0:
            own = np.searchsorted(line, at, side="right") - 1
            failed[own] |= at + len(phrase) <= end[own]  # texts stand side by side here
            at = lower.find(phrase, at + 1)

    n_repeat_words = _repeated_words(words)
    base_failed = (n_words < rules.least_words) | (n_repeat_words > rules.most_repeated * n_words)
    left = np.bincount(doc, weights=np.where(failed, 0, chars * (n_line_words > 0)), minlength=n)
    kept = ~base_failed & (left >= rules.least_kept * word_chars)
    raw, cleaned = data.tobytes(), []
    of = np.searchsorted(doc, np.arange(n + 1))
    any_failed = np.bincount(doc[failed], minlength=n) > 0
    for i in range(n):
        if any_failed[i]:
            lines = [raw[line[j] : end[j]] for j in range(of[i], of[i + 1]) if not failed[j]]
            cleaned.append(b"\n".join(lines).decode())
        else:
            cleaned.append(raw[bounds[i] : bounds[i + 1]].decode())
    return n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, cleaned
