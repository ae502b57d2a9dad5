"""Format conversations as training text with a loss mask.

A template declares, per role, the strings around a turn and whether the model
learns from the turn's text, and which role may follow which.  A finite-state
machine over the roles checks the order of the turns.  Control strings of the
template that occur inside a text are escaped: a backslash goes behind their
first character, before any that is there already, so ``read_turns`` can undo it
exactly and all other text stays as it is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The state before the first turn.
START = ""


@dataclass(frozen=True)
class Turn:
    """Strings before and after the text of a role's turns; ``loss`` marks text
    that the model learns to write."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """``turns`` by role, and for each role (``START`` first) which may follow.

    ``other`` marks turns of roles that ``turns`` doesn't have; their name
    stands URL-encoded in a line before the text.  A control string is a marker
    without its spaces; it must be unique and have its first character only once.
    """

    turns: dict[str, Turn]
    follows: dict[str, tuple[str, ...]]
    last: tuple[str, ...]
    other: Turn = field(default_factory=lambda: Turn("[TURN] ", " [/TURN]"))

    def markers(self) -> list[str]:
        return sorted({m.strip() for t in (*self.turns.values(), self.other) for m in (t.before, t.after)})


INSTRUCT = Template(
    turns={
        "system": Turn("[SYS] ", " [/SYS]"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn("<s> ", " </s>", loss=True),
    },
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    last=("assistant",),
)


def _inside_markers(template: Template, escaped: bool) -> str:
    """Matches the place behind the first character of each control string, and
    the backslash there if it is ``escaped``."""
    backslash = r"\\" if escaped else ""
    return "|".join(rf"(?<={re.escape(m[0])}){backslash}(?=\\*{re.escape(m[1:])})" for m in template.markers())


def escape(text: Column, template: Template = INSTRUCT) -> Column:
    return F.regexp_replace(text, _inside_markers(template, escaped=False), r"\\")


def unescape(text: Column, template: Template = INSTRUCT) -> Column:
    return F.regexp_replace(text, _inside_markers(template, escaped=True), "")


def _by_role(role: Column, template: Template, value, other) -> Column:
    chosen = F
    for name, turn in template.turns.items():
        chosen = chosen.when(role == name, value(turn))
    return chosen.otherwise(other)


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss), their ``formatted``
    text, ``n_turns`` and ``valid``, whether the roles follow the template.

    ``turns`` has one row per turn with ``conv_id``, ``turn``, ``role`` and
    ``text``.  Turns stand in the order of ``turn``; equal numbers, which no
    order tells apart, by role and text.  NULL text and NULL roles are empty.
    An invalid conversation is formatted all the same.  A conversation is one
    row of the result and must fit in memory.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def segments(turn: Column) -> Column:
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        role = turn["role"]
        header = F.concat(F.lit(template.other.before), F.url_encode(role), F.lit("\n"))
        return F.array(
            segment(_by_role(role, template, lambda t: F.lit(t.before), header), F.lit(False)),
            segment(escape(turn["text"], template), _by_role(role, template, lambda t: F.lit(t.loss), F.lit(template.other.loss))),
            segment(_by_role(role, template, lambda t: F.lit(t.after), F.lit(template.other.after)), F.lit(False)),
        )

    steps = [f"{a}>{b}" for a, following in template.follows.items() for b in following]
    move = lambda state, turn: F.when(F.concat(state, F.lit(">"), turn["role"]).isin(steps), turn["role"]).otherwise(F.lit("!"))
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.aggregate("turns", F.lit(START), move).isin(*template.last).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """The turns (role, text) that a formatted conversation holds, as they were."""
    every = [*template.turns.values(), template.other]
    pattern = "(?s)" + "|".join(f"{re.escape(t.before)}.*?{re.escape(t.after)}" for t in every)

    def turn(found: Column) -> Column:
        read = F
        for name, t in template.turns.items():
            text = F.substring(found, F.lit(len(t.before) + 1), F.length(found) - len(t.before) - len(t.after))
            read = read.when(F.startswith(found, F.lit(t.before)), F.struct(F.lit(name).alias("role"), unescape(text, template).alias("text")))
        t = template.other
        body = F.substring(found, F.lit(len(t.before) + 1), F.length(found) - len(t.before) - len(t.after))
        name = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(name) + 2, F.length(body))
        return read.otherwise(F.struct(F.url_decode(name).alias("role"), unescape(text, template).alias("text")))

    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), F.lit(0)), turn)


def loss_text(segments: Column, template: Template = INSTRUCT) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")
