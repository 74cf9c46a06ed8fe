"""Top-ten rankings over all airports. Null codes and delays are excluded, and ties are broken by code."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.functions.conditions import all_not_null
from blocktime.operators.ranking import endpoint_traffic, rank_by_traffic
from blocktime.plans.rankings.definitions import (
    CARRIERS,
    ORIGIN_CARRIERS,
    ORIGIN_DESTS,
    ROUTE_CARRIERS,
)
from blocktime.sources.tables import read_flights


def rank_busiest_airports(flights: DataFrame, n: int | None = None) -> DataFrame:
    return rank_by_traffic(endpoint_traffic(flights).filter(all_not_null("airport")), n)


def top_ten_airports_by_traffic(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the airports with the most flights, with separate departure and arrival counts."""
    return rank_busiest_airports(read_flights(spark, data_dir), n)


def top_ten_carriers_by_arrival_delay(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the carriers with the lowest mean arrival delay."""
    return CARRIERS.without_unknowns().rank(read_flights(spark, data_dir), n)


def top_ten_carriers_per_origin(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the carriers with the lowest mean departure delay for each origin."""
    return ORIGIN_CARRIERS.without_unknowns().rank(read_flights(spark, data_dir), n)


def top_ten_dests_per_origin(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the destinations with the lowest mean departure delay for each origin."""
    return ORIGIN_DESTS.without_unknowns().rank(read_flights(spark, data_dir), n)


def top_ten_carriers_per_route(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the carriers with the lowest mean arrival delay for each route."""
    return ROUTE_CARRIERS.without_unknowns().rank(read_flights(spark, data_dir), n)
