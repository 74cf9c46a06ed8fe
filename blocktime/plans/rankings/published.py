"""Compute the three per-airport and per-route rankings from flight CSV files and publish them to serving tables."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.plans.rankings.definitions import (
    ORIGIN_CARRIERS,
    ORIGIN_DESTS,
    ROUTE_CARRIERS,
    DelayRanking,
)
from blocktime.sinks.serving import LoadReport, OnTie, ServingTable
from blocktime.sources.flight_csv import read_flights_csv
from blocktime.sources.restore import restore_csv_folder
from blocktime.workspace import fresh_folder, materialize


def publish_ranking(
    flights: DataFrame,
    ranking: DelayRanking,
    serving_dir: str,
    on_tie: OnTie = OnTie.KEEP,
    top_n: int | None = None,
) -> tuple[DataFrame, LoadReport]:
    """Overwrite the ranking's serving table. Return the ranking, including rejected entries, and the load report."""
    ranked = materialize(ranking.rank(flights, top_n).drop("n_flights"))
    report = ServingTable(flights.sparkSession, serving_dir, ranking.table).replace(
        ranked.drop("rk"), on_tie
    )
    return ranked, report


def _publish_from_data_dir(
    spark: SparkSession, data_dir: str, ranking: DelayRanking
) -> DataFrame:
    flights = read_flights_csv(spark, restore_csv_folder(spark, data_dir))
    ranked, _ = publish_ranking(flights, ranking, fresh_folder(spark, "serving"))
    return ranked


def origin_carrier_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by mean departure delay for each served origin, and publish to a serving table."""
    return _publish_from_data_dir(spark, data_dir, ORIGIN_CARRIERS)


def origin_dest_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destinations by mean departure delay for each served origin, and publish to a serving table."""
    return _publish_from_data_dir(spark, data_dir, ORIGIN_DESTS)


def route_carrier_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by mean arrival delay for each served route, and publish to a serving table."""
    return _publish_from_data_dir(spark, data_dir, ROUTE_CARRIERS)
