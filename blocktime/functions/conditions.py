"""Filter predicates for flight records.

A null flag satisfies no predicate, so records with an unknown outcome are excluded from every mean.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

DEPARTED = "cancelled = 0"
COMPLETED = "cancelled = 0 AND diverted = 0"

# Minimum delay, in minutes, for a flight to count as late.
LATE_MINUTES = 15


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true where all `columns` are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def matches_codes(column: str, codes: Collection[str] | None) -> Column:
    """Return a predicate that is true where `column` exactly matches one of `codes`. `None` matches all rows."""
    return F.lit(True) if codes is None else F.col(column).isin(list(codes))
