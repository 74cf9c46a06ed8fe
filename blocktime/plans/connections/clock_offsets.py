"""Infer each airport's UTC offset from the timetable to backfill and validate the airports table.

Times are local, so an eastbound flight appears longer than its return flight by twice the time zone difference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.clock import MINUTES_PER_DAY, with_non_null_times
from blocktime.operators.quantiles import exact_percentiles
from blocktime.plans.network.routings import filter_flown_legs
from blocktime.sources.tables import read_flights, read_table

_ZONE_STEP_MINUTES = 15


def infer_utc_offsets(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each airport's `inferred_offset` from UTC in minutes, with its `listed_offset` for comparison only.

    Each neighbour with a listed offset and flights in both directions gets one vote; `n_agreeing` of `n_neighbours`
    voted for the selected offset. Ties are broken by highest flight count. Neighbours' offsets must differ from
    the airport's by less than six hours.
    """
    listed_offsets = airports.select("airport_code", "utc_offset_minutes").dropna()
    votes = (
        _estimate_pairwise_offsets(flights)
        .join(listed_offsets.toDF("neighbour", "neighbour_offset"), "neighbour")
        .groupBy(
            "airport", F.expr("neighbour_offset + minutes_ahead AS inferred_offset")
        )
        .agg(F.count("*").alias("n_agreeing"), F.sum("n_flights").alias("n_flights"))
    )
    inferred_offsets = votes.groupBy("airport").agg(
        F.expr("max(struct(n_agreeing, n_flights, inferred_offset)) AS won"),
        F.sum("n_agreeing").alias("n_neighbours"),
    )
    return inferred_offsets.join(
        listed_offsets.toDF("airport", "listed_offset"), "airport", "left"
    ).select(
        "airport",
        "listed_offset",
        "won.inferred_offset",
        "n_neighbours",
        "won.n_agreeing",
    )


def _estimate_pairwise_offsets(flights: DataFrame) -> DataFrame:
    """Estimate each airport's offset from its neighbours (`minutes_ahead`) from median scheduled durations each way."""
    legs = with_non_null_times(
        filter_flown_legs(flights).filter("origin != dest"), "sched_arr"
    )
    durations = legs.withColumn("duration", F.expr("sched_arr - sched_dep"))
    routes = exact_percentiles(durations, ["origin", "dest"], "duration", {"usual": 50})
    half_day = MINUTES_PER_DAY // 2
    duration_diff = f"pmod(sum(if(origin < dest, usual, -usual)) + {half_day}, {MINUTES_PER_DAY}) - {half_day}"
    offset_diff = f"CAST(round(({duration_diff}) / 2 / {_ZONE_STEP_MINUTES}) AS INT) * {_ZONE_STEP_MINUTES}"
    return (
        routes.groupBy(
            F.expr("least(origin, dest) AS a"), F.expr("greatest(origin, dest) AS b")
        )
        .agg(
            F.expr(f"{offset_diff} AS shift"),
            F.min("n_flights").alias("n_flights"),
            F.count("*").alias("directions"),
        )
        .filter("directions = 2")
        .selectExpr(
            "stack(2, b, a, shift, a, b, -shift) AS (airport, neighbour, minutes_ahead)",
            "n_flights",
        )
    )


def airport_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each airport's UTC offset from the timetable, including airports with no listed offset."""
    return infer_utc_offsets(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )
