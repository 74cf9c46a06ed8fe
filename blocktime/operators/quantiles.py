"""Exact quantiles computed from histograms, without sorting or buffering the rows of a group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return `n_flights` and each named percentile of `value_col` per group, using the nearest-rank method.

    Rows are pre-aggregated into counts per value. Delays are whole minutes, so even the largest group is reduced to
    a few thousand counts before the shuffle.
    """
    group_window = Window.partitionBy(*group_keys)
    histogram = df.groupBy(*group_keys, value_col).count()
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(group_window.orderBy(value_col)),
            "n_flights": F.sum("count").over(group_window),
        }
    )
    return cumulative.groupBy(*group_keys).agg(
        F.max("n_flights").alias("n_flights"),
        *(
            F.expr(
                f"min({value_col}) FILTER (WHERE at_or_below * 100 >= n_flights * {percentile:d}) AS {output_col}"
            )
            for output_col, percentile in percentiles.items()
        ),
    )
