"""Calendar-month arithmetic on revenue months, dates and UTC timestamps.

A month is carried as an integer index ``12 * year + month`` so that
differences count calendar months (a 31 January signup with a February event
is one month apart) and so that month spines are plain integer ranges.

Revenue months arrive as ``yyyy-MM`` text; anything that is not exactly four
digits, a hyphen and a month 01 to 12 is invalid and maps to NULL instead of
raising, so one malformed row never fails a job under ANSI mode.

Timestamps are bucketed by their UTC calendar day, computed from the epoch
offset, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, a hyphen and a month 01 to 12; nothing around it.
VALID_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_month(c) -> Column:
    """True for a well-formed ``yyyy-MM`` month, false otherwise (never NULL)."""
    c = _col(c)
    return F.coalesce(
        (F.length(c) == 7) & c.rlike(VALID_MONTH_PATTERN), F.lit(False)
    )


def month_index(c) -> Column:
    """``12 * year + month`` of a ``yyyy-MM`` string; NULL when invalid."""
    c = _col(c)
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 6, 2).try_cast("int")
    return F.when(is_valid_month(c), year * 12 + month)


def valid_month(c) -> Column:
    """The month string itself when valid, else NULL."""
    c = _col(c)
    return F.when(is_valid_month(c), c)


def date_month_index(c) -> Column:
    """``12 * year + month`` of a DATE column."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c)


def utc_date(c) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = _col(c)
    days = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_index(c) -> Column:
    """``12 * year + month`` of a timestamp's UTC calendar day."""
    return date_month_index(utc_date(c))


def utc_month(c) -> Column:
    """``yyyy-MM`` of a timestamp in UTC."""
    return F.date_format(utc_date(c), "yyyy-MM")


def month_string(idx) -> Column:
    """Inverse of ``month_index``: render an index as ``yyyy-MM``."""
    idx = _col(idx)
    zero_based = idx - 1
    return F.format_string(
        "%04d-%02d",
        F.floor(zero_based / 12).cast("int"),
        (F.pmod(zero_based, F.lit(12)) + 1).cast("int"),
    )


def index_of(year: int, month: int) -> int:
    """Python-side month index, for parameters such as an analysis period."""
    return 12 * year + month
