"""Measure the impact of late arrivals on connections and onward legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.clock import LOCAL_TIMES, with_non_null_times
from blocktime.functions.conditions import COMPLETED, LATE_MINUTES, all_not_null
from blocktime.operators.range_counts import count_followers
from blocktime.operators.sequences import consecutive_pairs
from blocktime.operators.skew import HOT_KEY_ROWS
from blocktime.sources.tables import read_flights

DAILY_FLIGHT_NUMBER_KEY = ["flightdate", "uniquecarrier", "flightnum"]


def count_missed_connections(
    flights: DataFrame, layover: tuple[int, int] = (45, 180), min_transfer: int = 30
) -> DataFrame:
    """Count scheduled and missed connections per hub and carrier.

    A connection is an arrival and a departure of the same carrier whose scheduled gap in minutes is within `layover`.
    It is missed if the actual gap is under `min_transfer`. A busy hub has far more connections than flights,
    so they are counted without materializing the pairs.
    """
    legs = with_non_null_times(
        flights.filter(COMPLETED).filter(
            all_not_null("uniquecarrier", "origin", "dest")
        ),
        *LOCAL_TIMES,
    )
    arrivals_and_departures = legs.selectExpr(
        "uniquecarrier",
        """stack(2, dest, sched_arr, actual_arr, false,
                    origin, sched_dep, actual_dep, true) AS (hub, planned, actual, follows)""",
    )
    return count_followers(
        arrivals_and_departures, ["hub", "uniquecarrier"], layover, min_transfer
    ).selectExpr(
        "hub",
        "uniquecarrier",
        "n_pairs AS n_connections",
        "n_close AS n_missed",
        "n_close / n_pairs AS missed_share",
    )


def pair_consecutive_legs(
    legs: DataFrame, hot_rows: int | None = HOT_KEY_ROWS, keep_all: bool = False
) -> DataFrame:
    """Pair consecutive legs of the same flight number and date where `later.origin` equals `earlier.dest`.

    With `keep_all`, every leg appears once as `earlier` and once as `later`, and `linked` flags the matching pairs.
    """
    pairs = consecutive_pairs(
        legs,
        DAILY_FLIGHT_NUMBER_KEY,
        "sched_dep",
        "record_id",
        hot_rows,
        keep_first=keep_all,
        keep_last=keep_all,
    )
    is_linked = F.expr("(later.origin = earlier.dest) IS TRUE")
    return (
        pairs.withColumn("linked", is_linked) if keep_all else pairs.filter(is_linked)
    )


def compute_delay_propagation(flights: DataFrame) -> DataFrame:
    """Compute each carrier's mean departure delay on onward legs, split by whether the inbound leg arrived late."""
    legs = (
        with_non_null_times(flights.filter(COMPLETED), "sched_dep")
        .filter(
            all_not_null("uniquecarrier", "flightnum", "origin", "dest", "arrdelay")
        )
        .select(
            *DAILY_FLIGHT_NUMBER_KEY,
            "sched_dep",
            "record_id",
            "origin",
            "dest",
            "depdelay",
            "arrdelay",
        )
    )
    is_inbound_late = f"earlier.arrdelay >= {LATE_MINUTES}"
    return (
        pair_consecutive_legs(legs)
        .groupBy("uniquecarrier")
        .agg(
            F.expr("count(*) AS n_links"),
            F.expr(f"count_if({is_inbound_late}) AS n_late_fed"),
            F.expr(
                f"avg(later.depdelay) FILTER (WHERE {is_inbound_late}) AS avgdelay_late_fed"
            ),
            F.expr(
                f"avg(later.depdelay) FILTER (WHERE NOT {is_inbound_late}) AS avgdelay_other"
            ),
        )
    )


def hub_missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections and those missed due to delays, per airport and carrier."""
    return count_missed_connections(read_flights(spark, data_dir))


def through_flight_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how arrival delays propagate to the next leg of the same flight number, per carrier."""
    return compute_delay_propagation(read_flights(spark, data_dir))
