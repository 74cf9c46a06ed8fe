"""Helpers for sorting efficiently on composite keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_prefix(key_cols: Sequence[str]) -> Column:
    """Return a numeric sort prefix to place before `key_cols` when sorting only to group equal keys.

    Spark sorts faster when the leading column has high cardinality, which a date or a code alone does not.
    Keys that include the flight date stay in date order, so the output files can be pruned by date.
    """
    if "flightdate" in key_cols:
        return F.shiftleft(F.unix_date("flightdate").cast("long"), 32) + F.hash(
            *key_cols
        )
    return F.xxhash64(*key_cols)
