"""Mix sources of text to target weights, preferring better documents.

Each source gets a share of a total budget in words.  Whole passes over the
source come first; the rest of its budget is a weighted random sample without
replacement: document ``i`` draws the key ``-ln(u) / quality`` and the smallest
keys are taken until their sizes fill the budget (Efraimidis and Spirakis).

The sample needs no sort of a whole source.  Sizes are summed per source and
key range, a running sum over the ranges finds the one in which the budget
ends, and only that range is sorted, which gives one limiting key per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.rows import broadcast_if_small
from churnwise.session import materialize

#: Key ranges per source; their number bounds the running sums, not the sample.
RANGES = 1 << 14

_RESULTS = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Words separated by spaces or the control characters 9 to 13; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plain_text_share(text: Column) -> Column:
    """A quality weight in (0, 1]: the cube of the share of characters that are
    not symbols, so text full of markup or separators is drawn less often."""
    plain = F.length(text) - F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]\\^~=]"))
    return F.greatest(F.lit(0.05), F.coalesce(F.pow(F.try_divide(plain, F.length(text)), 3), F.lit(1.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``target`` words for each ``source`` with ``source_size`` words.

    Sources in code point order (NULL last) take the ``weights`` in turn and
    split ``share`` times all words.  A target stops at ``most`` times its
    source; what is over goes to the others by weight until none is above.
    Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    # Sources fill up in the order of their limit per weight; `level` is what a
    # unit of weight gets when all sources before this one are full.
    filled = weighted.withColumn("limit", most * F.col("source_size")).withColumn("fills_at", F.col("limit") / F.col("weight"))
    in_order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, everything = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = filled.withColumn("level", words_left / weight_left)
    level = F.first(F.when(F.col("level") < F.col("fills_at"), F.col("level")), ignorenulls=True).over(everything)
    return levels.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), "limit"))).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, the
    words that the mix takes from the document, repeated passes counted.

    ``quality`` is a positive weight per document, by default
    ``plain_text_share`` of its text.  The same rows give the same mix again.
    NULL sources form a source of their own; rows without words are never
    taken.  Equal rows draw equal keys and are taken or left together, so a
    source may miss its target by half the size of such a group, or of its last
    document.
    """
    text = F.col("text").cast("string")
    quality = plain_text_share(text) if quality is None else quality
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", text), 11) + 0.5) / float(1 << 53)
    docs = docs.drop(*_RESULTS)
    sized = docs.withColumn("size", word_count(text)).withColumn("__key", -F.log(unit) / quality)
    own_range = F.floor(RANGES * (1 - F.exp(-F.col("__key"))))
    drawn = materialize(sized.where("size > 0").select("source", "size", "__key", own_range.alias("range")))

    ranges = materialize(drawn.groupBy("source", "range").agg(F.sum("size").alias("words")))
    sources = docs.select("source").distinct().join(
        ranges.groupBy(F.col("source").alias("name")).agg(F.sum("words").alias("words")), F.col("source").eqNullSafe(F.col("name")), "left"
    )
    targets = source_targets(sources.select("source", F.coalesce("words", F.lit(0)).alias("source_size")), weights, share, most)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    budgets = materialize(budgets)

    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    named = budgets.select(F.col("source").alias("name"), "rest")
    last = (
        ranges.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .join(named, F.col("source").eqNullSafe(F.col("name")))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
        .select("name", F.col("range").alias("last_range"), (F.col("rest") - F.col("before")).alias("left"))
    )
    last = broadcast_if_small(materialize(last))
    ending = drawn.join(last, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("last_range")))
    ending = ending.groupBy("source", "__key", "last_range", "left").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("__key"))
    taken_last = ending.withColumn("middle", so_far - F.col("size") / 2).where(F.col("middle") <= F.col("left"))
    keys = taken_last.groupBy(F.col("source").alias("name")).agg(F.max("__key").alias("last_key"))

    ends = last.join(keys.withColumnRenamed("name", "of"), F.col("name").eqNullSafe(F.col("of")), "left").drop("of", "left")
    plan = budgets.join(ends, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").withColumnRenamed("source", "__source")
    plan = broadcast_if_small(materialize(plan))
    sampled = (own_range < F.col("last_range")) | ((own_range == F.col("last_range")) & (F.col("__key") <= F.col("last_key")))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("taken", (F.col("size") * (F.col("passes") + F.when(F.coalesce(sampled, F.lit(False)), 1).otherwise(0))).cast("long"))
        .drop("__key", "__source", "passes", "rest", "last_range", "last_key")
    )

