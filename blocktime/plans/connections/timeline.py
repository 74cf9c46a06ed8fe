"""Convert flight dates, local times and delays to UTC timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.clock import utc_timestamp, with_local_times
from blocktime.operators.skew import join_sized_lookup, materialize_sized
from blocktime.sources.tables import read_flights, read_table

_AIRPORT_COLUMN_BY_TIME = {
    "sched_dep": "origin",
    "actual_dep": "origin",
    "sched_arr": "dest",
    "actual_arr": "dest",
}


def utc_timeline(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return scheduled and actual departure and arrival times in UTC, plus the actual elapsed minutes.

    A timestamp is null if a required value is missing from the flight record or the airports table.
    """
    offsets, size_bytes = materialize_sized(
        airports.select("airport_code", "utc_offset_minutes")
    )
    legs = with_local_times(flights)
    for endpoint in ("origin", "dest"):
        legs = join_sized_lookup(
            legs,
            offsets.toDF(endpoint, f"{endpoint}_offset"),
            size_bytes,
            [endpoint],
            "left",
        )
    return legs.select(
        "record_id",
        *(
            utc_timestamp(name, f"{endpoint}_offset").alias(name)
            for name, endpoint in _AIRPORT_COLUMN_BY_TIME.items()
        ),
        F.expr(
            "(actual_arr - dest_offset) - (actual_dep - origin_offset) AS elapsed_minutes"
        ),
    )


def flight_timeline_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's times in UTC, accounting for midnight rollover and time zones."""
    return utc_timeline(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )
