"""Deduplicate flight records by keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.functions.keys import sort_prefix
from blocktime.schema import FLIGHT_KEY

VERSION_ORDER = ("received_at", "record_id")


def get_latest_versions(
    records: DataFrame, keys: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Return the latest record per key by `received_at`, breaking ties by the highest `record_id`.

    Uses an aggregate rather than a window so that each task deduplicates its records before the shuffle.
    """
    value_cols = [
        name for name in records.columns if name not in (*keys, *VERSION_ORDER)
    ]
    latest = records.groupBy(sort_prefix(keys), *keys).agg(
        F.max(F.struct(*VERSION_ORDER, *value_cols)).alias("newest")
    )
    return latest.select(
        *(name if name in keys else f"newest.{name}" for name in records.columns)
    )
