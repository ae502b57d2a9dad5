"""Exact, repeatable train/test splits that do not depend on partitioning.

Rows are ordered by the MD5 digest of ``'<seed>:<key>'`` (then by key), and
the first rows up to a quota are the test set.  A stratified split gives each
class the floor of its proportional share of the test rows and hands the
rest out by largest remainder (ties to the lower label).

Ranking a whole class with one window would pull it into a single task.
Instead rows are bucketed by the first hex digits of the digest; bucket sizes
(a table of at most ``classes * 16**digits`` rows, broadcast by that bound)
give each bucket its starting offset, and rows are ranked only within their
bucket.  Every bucket is ranked in its own task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX_DIGITS = 3


def test_size(n: int, test_fraction=0.2) -> int:
    """``ceil(test_fraction * n)``, computed exactly."""
    frac = Fraction(str(test_fraction))
    return -((-n * frac.numerator) // frac.denominator)


def class_quotas(class_counts: dict, test_fraction=0.2) -> dict:
    """Test rows per class: floor of the proportional share, then largest
    remainder, ties to the lower label."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    total = test_size(n, test_fraction)
    labels = sorted(class_counts)
    quota = {c: (total * class_counts[c]) // n for c in labels}
    remainder = {c: (total * class_counts[c]) % n for c in labels}
    leftover = total - sum(quota.values())
    for c in sorted(labels, key=lambda c: (-remainder[c], c))[:leftover]:
        quota[c] += 1
    return quota


def _ranked(df: DataFrame, key: str, stratum: F.Column, seed: int) -> DataFrame:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    df = df.withColumn("_stratum", stratum).withColumn("_h", digest).withColumn(
        "_b", F.substring("_h", 1, PREFIX_DIGITS)
    )
    buckets = df.groupBy("_stratum", "_b").count()
    before = Window.partitionBy("_stratum").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "_stratum", "_b", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy("_stratum", "_b").orderBy("_h", key)
    return (
        df.join(F.broadcast(offsets), ["_stratum", "_b"])
        .withColumn("_rank", F.col("_off") + F.row_number().over(within))
        .drop("_h", "_b", "_off")
    )


def _assign(ranked: DataFrame, quotas: dict) -> DataFrame:
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col("_stratum") == F.lit(c), F.lit(q)).otherwise(quota)
    split = F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_stratum", "_rank")


def stratified_split(
    df: DataFrame, label: str, key: str, test_fraction=0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train'/'test') keeping the class proportions of ``label``."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    return _assign(_ranked(df, key, F.col(label), seed), class_quotas(counts, test_fraction))


def random_split(df: DataFrame, key: str, test_fraction=0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` without strata: the first ``ceil(fraction * n)`` rows of
    the digest order are 'test'."""
    n = df.count()
    return _assign(_ranked(df, key, F.lit(0), seed), {0: test_size(n, test_fraction)})


def split_sql(eligible_sql: str, stratified: bool, test_fraction=0.2, seed: int = 42) -> str:
    """Reference SQL (DuckDB dialect) of a split over the rows of
    ``eligible_sql`` (columns customer_id, is_churned), used by the tests."""
    frac = Fraction(str(test_fraction))
    stratum = "is_churned" if stratified else "0"
    return f"""
WITH e AS ({eligible_sql}),
n AS (SELECT count(*) AS n, (count(*) * {frac.numerator} + {frac.denominator - 1}) // {frac.denominator} AS t FROM e),
c AS (SELECT {stratum} AS s, count(*) AS k FROM e GROUP BY 1),
q0 AS (SELECT c.s, (n.t * c.k) // n.n AS base, (n.t * c.k) % n.n AS rem, n.t FROM c, n),
q AS (SELECT s, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, s) <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota
      FROM q0),
r AS (SELECT e.customer_id, e.is_churned, {stratum} AS s,
             row_number() OVER (PARTITION BY {stratum} ORDER BY md5('{seed}:' || CAST(e.customer_id AS VARCHAR)), e.customer_id) AS rk
      FROM e)
SELECT r.customer_id, r.is_churned, CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q ON r.s = q.s
"""
