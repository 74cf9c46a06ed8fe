"""Reconstruct the timetable from reported times and delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.functions.clock import MINUTES_PER_DAY, with_non_null_times
from blocktime.functions.conditions import all_not_null
from blocktime.operators.skew import hot_key_condition
from blocktime.operators.versions import get_latest_versions
from blocktime.schema import FLIGHT_KEY
from blocktime.sources.tables import read_flights
from blocktime.tuning import dealt_by_size

MAX_GAP_DAYS = 14
FLIGHTS_PER_TASK = 200_000

_SERVICE_KEY = ["uniquecarrier", "flightnum", "origin", "dest"]
_TIME_COLUMNS = ["deptime", "depdelay", "arrtime", "arrdelay"]


def build_timetable_periods(
    flights: DataFrame,
    max_gap_days: int = MAX_GAP_DAYS,
    task_rows: int = FLIGHTS_PER_TASK,
) -> DataFrame:
    """Return one row per service period with a constant scheduled departure time and no gap over `max_gap_days`.

    The scheduled arrival is the period's mode, with ties broken by earliest time. `weekdays` lists the operating days
    (Monday = 1). Only the latest version of each flight is used, so a service has at most one row per day.
    """

    def to_hhmm(time_col: str, alias: str) -> str:
        return f"int(pmod({time_col}, {MINUTES_PER_DAY}) DIV 60 * 100 + pmod({time_col}, 60)) AS {alias}"

    latest = with_non_null_times(
        _get_latest_by_service(flights, task_rows), "sched_dep"
    )
    window = Window.partitionBy(*_SERVICE_KEY).orderBy("flightdate")
    is_retimed = F.col("sched_deptime") != F.lag("sched_deptime").over(window)
    exceeds_max_gap = (
        F.datediff("flightdate", F.lag("flightdate").over(window)) > max_gap_days
    )
    return (
        latest.selectExpr(
            *FLIGHT_KEY,
            to_hhmm("sched_dep", "sched_deptime"),
            to_hhmm("sched_arr", "lands"),
        )
        .withColumn("opens_period", is_retimed | exceeds_max_gap)
        .withColumn("period", F.count_if("opens_period").over(window))
        .groupBy(*_SERVICE_KEY, "period", "sched_deptime", "lands")
        .agg(
            F.expr("min(flightdate) AS first_day"),
            F.expr("max(flightdate) AS last_day"),
            F.expr("bit_or(shiftleft(1, weekday(flightdate))) AS days"),
            F.expr("count(*) AS n_flights"),
        )
        .groupBy(*_SERVICE_KEY, "period", "sched_deptime")
        .agg(
            F.expr("min(first_day) AS first_day"),
            F.expr("max(last_day) AS last_day"),
            F.expr(
                "min_by(lands, struct(lands IS NULL, -n_flights, lands)) AS sched_arrtime"
            ),
            F.expr("bit_or(days) AS days"),
            F.expr("sum(n_flights) AS n_flights"),
        )
        .withColumn(
            "weekdays",
            F.expr(
                "array_join(filter(sequence(1, 7), day -> getbit(days, day - 1) = 1), '')"
            ),
        )
        .select(
            *_SERVICE_KEY,
            "first_day",
            "last_day",
            "sched_deptime",
            "sched_arrtime",
            "weekdays",
            "n_flights",
        )
    )


def _get_latest_by_service(flights: DataFrame, task_rows: int) -> DataFrame:
    """Return each flight's latest times and delays, partitioned by service into tasks of about `task_rows` rows.

    All versions of a flight share a service key, so one shuffle covers both deduplication and period detection.
    Services that would fill a tenth of a task or more are first deduplicated to one record per day.
    """
    records = flights.filter(all_not_null(*FLIGHT_KEY)).select(
        *_TIME_COLUMNS, "record_id", "received_at", *FLIGHT_KEY
    )
    is_hot = hot_key_condition(records, _SERVICE_KEY, max(1, task_rows // 10))
    if is_hot is not None:
        records = records.filter(~is_hot).unionByName(
            get_latest_versions(records.filter(is_hot))
        )
    return get_latest_versions(dealt_by_size(records, task_rows, *_SERVICE_KEY))


def timetable_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each service's scheduled times, operating days and validity periods from flight records."""
    return build_timetable_periods(read_flights(spark, data_dir))
