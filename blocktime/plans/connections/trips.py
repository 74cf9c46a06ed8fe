"""Passenger queries: alternatives to cancelled flights and two-leg trip planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.clock import scheduled_hour
from blocktime.functions.conditions import COMPLETED, all_not_null
from blocktime.operators.skew import join_lookup
from blocktime.sources.tables import read_flights, read_table

_ROUTE_DAY_KEY = ["origin", "dest", "flightdate"]
_NOON = 12


def find_next_operating_days(flights: DataFrame) -> DataFrame:
    """For each cancelled flight, find the route's first operating day on or after its date and that day's flight count.

    The window scans one row per route and day in descending date order, so there is no lookahead limit.
    """
    valid_flights = flights.filter(all_not_null(*_ROUTE_DAY_KEY))
    route_window = Window.partitionBy("origin", "dest").orderBy(F.desc("flightdate"))
    lookahead_window = route_window.rowsBetween(Window.unboundedPreceding, 0)
    next_operating_days = (
        valid_flights.groupBy(_ROUTE_DAY_KEY)
        .agg(
            F.expr(f"count_if({COMPLETED}) AS n_flown"),
            F.expr("bool_or(cancelled = 1) AS asked"),
        )
        .withColumns(
            {
                "next_date": F.expr(
                    "last(if(n_flown > 0, flightdate, NULL), true)"
                ).over(lookahead_window),
                "n_alternatives": F.expr(
                    "last(if(n_flown > 0, n_flown, NULL), true)"
                ).over(lookahead_window),
            }
        )
        .filter("asked")
        .select(*_ROUTE_DAY_KEY, "next_date", "n_alternatives")
    )
    return join_lookup(
        valid_flights.filter("cancelled = 1"), next_operating_days, _ROUTE_DAY_KEY
    ).selectExpr(
        "record_id",
        "next_date",
        "datediff(next_date, flightdate) AS wait_days",
        "coalesce(n_alternatives, 0) AS n_alternatives",
    )


def plan_trips(
    flights: DataFrame, requests: DataFrame, stay_days: int = 2
) -> DataFrame:
    """For each request, select the morning flight to the stopover and afternoon onward flight by lowest arrival delay.

    Only requested slots (route, date and half-day) are evaluated, each once regardless of how many requests share it.
    """
    slot_key = [*_ROUTE_DAY_KEY, "morning"]
    requested_legs = requests.distinct().selectExpr(
        "request_id",
        f"""stack(2, origin, stopover, start_date, true, stopover, dest, date_add(start_date, {stay_days:d}), false)
            AS ({", ".join(slot_key)})""",
    )
    candidates = (
        flights.filter(COMPLETED)
        .withColumn("morning", scheduled_hour() < _NOON)
        .filter(all_not_null(*slot_key, "arrdelay"))
        .select(*slot_key, "arrdelay", "record_id")
    )
    best_flights = (
        join_lookup(
            candidates,
            requested_legs.select(slot_key).distinct(),
            slot_key,
            "left_semi",
        )
        .groupBy(slot_key)
        .agg(F.expr("min(struct(arrdelay, record_id)) AS best"))
        .select(*slot_key, "best.*")
    )
    return (
        join_lookup(requested_legs, best_flights, slot_key, "left")
        .groupBy("request_id")
        .agg(
            F.expr("max(record_id) FILTER (WHERE morning) AS first_record_id"),
            F.expr("max(record_id) FILTER (WHERE NOT morning) AS second_record_id"),
            F.expr("if(count(arrdelay) = 2, sum(arrdelay), NULL) AS total_arrdelay"),
        )
    )


def cancelled_flight_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cancelled flight, find the route's first operating day on or after the flight date."""
    return find_next_operating_days(read_flights(spark, data_dir))


def two_leg_trip_planner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the least-delayed outbound and onward flights for each trip request, with a two-day stopover."""
    return plan_trips(
        read_flights(spark, data_dir), read_table(spark, data_dir, "trip_requests")
    )
