"""Aggregate counts and averages per code and rank the results.

Every ranking aggregates before sorting. With map-side aggregation, even a hub with a third of
all flights shuffles only one row per task, and only one row per code is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_keys: Sequence[str] = (),
    top_n: int | None = None,
) -> DataFrame:
    """Add a 1-based row number `rk` per group to aggregated rows, keeping only the first `top_n` if given."""
    ranked = df.withColumn(
        "rk", F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    )
    if top_n is not None:
        ranked = ranked.filter(f"rk <= {top_n:d}")
    return ranked.withColumn("rk", F.expr("CAST(rk AS BIGINT)"))


def mean_delay(
    flights: DataFrame, keys: Sequence[str | Column], delay_col: str
) -> DataFrame:
    """Return the count (`n_flights`) and mean (`avgdelay`) of non-null delays per key."""
    return flights.groupBy(*keys).agg(
        F.count(delay_col).alias("n_flights"), F.avg(delay_col).alias("avgdelay")
    )


def aggregate_delays(
    flights: DataFrame, keys: Sequence[str | Column], delay_col: str
) -> DataFrame:
    """Return the count (`n`) and sum (`total`) of non-null delays per key. Unlike means, these can be rolled up."""
    return flights.groupBy(*keys).agg(
        F.count(delay_col).alias("n"), F.sum(delay_col).alias("total")
    )


def rank_by_mean(
    flights: DataFrame,
    code_col: str,
    delay_col: str,
    group_keys: Sequence[str] = (),
    top_n: int | None = None,
) -> DataFrame:
    """Rank the values of `code_col` by ascending mean delay, nulls first. Ties are broken by code."""
    return with_rank(
        mean_delay(flights, [*group_keys, code_col], delay_col),
        ["avgdelay", code_col],
        group_keys,
        top_n,
    )


def endpoint_traffic(flights: DataFrame) -> DataFrame:
    """Count departures, arrivals and total traffic per airport in a single scan. Supports streaming DataFrames.

    Null airport codes are not counted. If present, they produce one null-airport row with zero counts.
    """
    endpoints = flights.select("origin", "dest").unpivot(
        [], ["origin", "dest"], "side", "airport"
    )
    return endpoints.groupBy("airport").agg(
        F.expr("count_if(side = 'origin' AND airport IS NOT NULL) AS departures"),
        F.expr("count_if(side = 'dest' AND airport IS NOT NULL) AS arrivals"),
        F.count("airport").alias("total"),
    )


def rank_by_traffic(traffic: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank the output of `endpoint_traffic` by descending total traffic. Ties are broken by airport code."""
    return with_rank(traffic, [F.desc("total"), "airport"], top_n=top_n)
