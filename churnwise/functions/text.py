"""Text normalisation for free-typed categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalised(c) -> Column:
    """Trim surrounding spaces and lower-case, so 'Billing', ' billing' and
    'BILLING' fall in one group; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))
