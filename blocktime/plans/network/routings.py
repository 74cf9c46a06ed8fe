"""Shortest paths between airports by fewest legs, least delay or earliest arrival."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.clock import local_timestamp, with_non_null_times
from blocktime.functions.conditions import COMPLETED, all_not_null
from blocktime.operators.paths import cheapest_paths, earliest_arrivals
from blocktime.plans.rankings.definitions import SERVED_ORIGINS
from blocktime.sources.tables import read_flights
from blocktime.workspace import materialize


def filter_flown_legs(flights: DataFrame) -> DataFrame:
    """Return completed flights with a non-null origin and destination."""
    return flights.filter(COMPLETED).filter(all_not_null("origin", "dest"))


def compute_min_legs(flights: DataFrame) -> DataFrame:
    """Compute the minimum number of legs for each reachable airport pair."""
    routes = (
        filter_flown_legs(flights)
        .select("origin", "dest")
        .distinct()
        .withColumn("cost", F.lit(1))
    )
    return cheapest_paths(routes).selectExpr(
        "origin", "dest", "CAST(cost AS INT) AS legs"
    )


def find_least_delay_paths(flights: DataFrame) -> DataFrame:
    """Find the minimum sum of mean leg delays for each reachable airport pair. Early arrivals count as zero delay."""
    arrivals = filter_flown_legs(flights).filter(all_not_null("arrdelay"))
    routes = materialize(
        arrivals.groupBy("origin", "dest").agg(
            F.expr("avg(greatest(arrdelay, 0)) AS cost")
        )
    )
    paths = cheapest_paths(routes).withColumnRenamed("cost", "least_delay")
    return paths.join(
        routes.withColumnRenamed("cost", "direct_delay"), ["origin", "dest"], "left"
    )


def compute_same_day_reachability(
    flights: DataFrame,
    starts: Collection[str] = SERVED_ORIGINS,
    min_transfer_minutes: int = 30,
) -> DataFrame:
    """Find the earliest arrival at each airport reachable from `starts` on one day's flights, using actual times."""
    legs = with_non_null_times(filter_flown_legs(flights), "actual_dep", "actual_arr")
    legs = legs.selectExpr(
        "flightdate AS day",
        "origin",
        "dest",
        "actual_dep AS leaves",
        "actual_arr AS arrives",
    )
    return earliest_arrivals(legs, starts, min_transfer_minutes).select(
        F.col("start").alias("start_airport"),
        F.col("day").alias("flightdate"),
        "airport",
        local_timestamp("arrives").alias("earliest_arrival"),
    )


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of flights for each reachable airport pair."""
    return compute_min_legs(read_flights(spark, data_dir))


def least_delay_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum expected delay and the direct route's delay for each reachable airport pair."""
    return find_least_delay_paths(read_flights(spark, data_dir))


def same_day_earliest_arrival(
    spark: SparkSession, data_dir: str, starts: Collection[str] = SERVED_ORIGINS
) -> DataFrame:
    """Return the airports reachable from `starts` on each day, with their earliest arrival times."""
    return compute_same_day_reachability(read_flights(spark, data_dir), starts)
