"""Band join: match rows with equal join keys whose time difference falls within a range of minutes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.functions.keys import sort_prefix
from blocktime.operators.skew import (
    HOT_KEY_ROWS,
    hot_key_condition,
    join_lookup,
    two_sided_salted_join,
)


def band_join(
    earlier: DataFrame,
    later: DataFrame,
    join_keys: Sequence[str],
    earlier_minute_col: str,
    later_minute_col: str,
    band: tuple[int, int],
    hot_key_threshold: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join on `join_keys`, keeping the pairs whose difference in minutes is within `band` (inclusive).

    For a hot key, comparing all pairs would cost far more than the output size warrants. Instead, its `earlier` rows
    first look up the matching distinct minutes in `later` (at most 1440 per day), and then equi-join on the minute,
    with salting for any remaining skew. The `later` minutes of each key must fall within one day.
    """
    join_keys = list(join_keys)
    in_band = F.expr(
        f"{later_minute_col} - {earlier_minute_col} BETWEEN {band[0]:d} AND {band[1]:d}"
    )

    def join_and_filter(*sides: DataFrame) -> DataFrame:
        left, right = (
            side.withColumn("prefix", sort_prefix(join_keys)) for side in sides
        )
        return left.join(right, ["prefix", *join_keys]).filter(in_band).drop("prefix")

    is_hot_key = hot_key_condition(
        earlier.select(join_keys).unionByName(later.select(join_keys)),
        join_keys,
        hot_key_threshold,
    )
    if is_hot_key is None:
        return join_and_filter(earlier, later)
    distinct_minutes = (
        later.filter(is_hot_key).select(*join_keys, later_minute_col).distinct()
    )
    matched_earlier = join_lookup(
        earlier.filter(is_hot_key), distinct_minutes, join_keys
    ).filter(in_band)
    hot_key_pairs = two_sided_salted_join(
        matched_earlier,
        later.filter(is_hot_key),
        [*join_keys, later_minute_col],
        hot_key_threshold,
    )
    return join_and_filter(
        earlier.filter(~is_hot_key), later.filter(~is_hot_key)
    ).unionByName(hot_key_pairs)
