"""Exact ratios and rounding.

Churn percentages are ratios of integer counts.  Dividing them as doubles
rounds 23/160 = 14.375 to 14.37; the business reports 14.38, so counts are
divided as decimals and rounded half away from zero.  A zero denominator
yields NULL instead of an error.

Chi-square probabilities are finite sums, which SQL functions can build.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_percentage(numerator, denominator, places: int = 2) -> Column:
    """``100 * numerator / denominator`` exactly, rounded half away from zero.

    Returns ``decimal(38, places)``; NULL when either side is NULL or the
    denominator is zero.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    ratio = F.try_divide(num.cast("decimal(20,0)") * F.lit(100), den.cast("decimal(20,0)"))
    return F.round(ratio, places).cast(f"decimal(38,{places})")


def ratio_pct(numerator, denominator) -> Column:
    """Unrounded ``100 * numerator / denominator`` as a double; NULL on zero."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def money_sum(c) -> Column:
    """Exact decimal sum of a ``decimal(18,2)`` amount as ``decimal(28,2)``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("decimal(28,2)")


# Polynomial in t = 1 / (1 + z / 2) whose exponential, times t * exp(-z^2), is
# the complementary error function of z >= 0 within 1.2e-7 of its value.
ERFC_POLYNOMIAL = [
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
]


def erfc(z: Column) -> Column:
    """Complementary error function of a non-negative ``z``."""
    t = 1 / (1 + z / 2)
    power = F.lit(0.0)
    for factor in reversed(ERFC_POLYNOMIAL):
        power = power * t + F.lit(factor)
    return t * F.exp(power - z * z)


def chi_square_p_value(statistic: Column, degrees: Column) -> Column:
    """The chance of a chi-square ``statistic`` at least as large with so many
    ``degrees`` of freedom (1 or more), within 1e-6.

    With ``h`` half the statistic, it is a sum over ``h**i / gamma(i + 1)``, from
    ``i = 0`` for even degrees and from ``i = 1/2``, after ``erfc(sqrt(h))``, for odd
    ones.  Terms are built as logarithms, so large statistics don't underflow.
    """
    half = statistic / 2
    odd = degrees % 2 == 1
    first = F.when(odd, 0.5 * F.log(half) - F.lit(math.log(math.sqrt(math.pi) / 2))).otherwise(F.lit(0.0)) - half
    shift = F.when(odd, 0.5).otherwise(0.0)
    more = F.when(degrees > 1, F.sequence(F.lit(0), (F.floor(degrees / 2) - 1).cast("int"))).otherwise(F.array().cast("array<int>"))
    start = F.struct(F.when(odd, erfc(F.sqrt(half))).otherwise(0.0).alias("total"), first.alias("term"))

    def add(done: Column, i: Column) -> Column:
        following = done["term"] + F.log(half) - F.log(i + 1 + shift)
        return F.struct((done["total"] + F.exp(done["term"])).alias("total"), following.alias("term"))

    return F.when(statistic <= 0, 1.0).otherwise(F.least(F.lit(1.0), F.aggregate(more, start, add, lambda done: done["total"])))
