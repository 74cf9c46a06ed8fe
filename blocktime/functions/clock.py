"""Derive scheduled and actual times from flight dates, hhmm times and delays.

Records store the actual time and the delay; the scheduled time is the actual time minus the delay.
Times are represented as local epoch minutes (minutes since 1970-01-01 00:00 local time), so they are cheap
to compare and independent of the session time zone. A time is null if any of its inputs is null or invalid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
LOCAL_TIMES = ("sched_dep", "actual_dep", "sched_arr", "actual_arr")

# Timestamps cover about 290,000 years on either side of the epoch. A larger delay could overflow that range.
_MAX_DELAY_MINUTES = 2**63 // 60_000_000 - 10_000 * 366 * MINUTES_PER_DAY


def is_valid_hhmm(hhmm_col: str) -> str:
    """Return a SQL predicate for a valid hhmm time: 0 to 2400 (midnight), with mm below 60."""
    return f"({hhmm_col} BETWEEN 0 AND 2400 AND {hhmm_col} % 100 < 60)"


def _is_valid_delay(delay_col: str) -> str:
    return f"abs({delay_col}) <= {_MAX_DELAY_MINUTES}"


def _scheduled_minute(hhmm_col: str, delay_col: str) -> str:
    minute_of_day = f"pmod({hhmm_col} DIV 100 * 60 + {hhmm_col} % 100 - {delay_col}, {MINUTES_PER_DAY})"
    return f"CASE WHEN {is_valid_hhmm(hhmm_col)} THEN CAST({minute_of_day} AS INT) END"


def _add_delay(scheduled_col: str, delay_col: str) -> Column:
    return F.expr(
        f"CASE WHEN {_is_valid_delay(delay_col)} THEN {scheduled_col} + CAST({delay_col} AS BIGINT) END"
    )


def scheduled_hour() -> Column:
    """Return the scheduled departure hour (0 to 23)."""
    return F.expr(f"CAST({_scheduled_minute('deptime', 'depdelay')} DIV 60 AS INT)")


def with_local_times(flights_df: DataFrame) -> DataFrame:
    """Add `sched_dep`, `sched_arr`, `actual_dep` and `actual_arr` in local epoch minutes.

    The scheduled arrival is the first occurrence of its time of day at or after the scheduled departure.
    """
    dep_minute = _scheduled_minute("deptime", "depdelay")
    arr_minute = _scheduled_minute("arrtime", "arrdelay")
    return (
        flights_df.withColumn(
            "sched_dep",
            F.expr(f"unix_date(flightdate) * {MINUTES_PER_DAY}L + {dep_minute}"),
        )
        .withColumn(
            "sched_arr",
            F.expr(f"sched_dep + pmod({arr_minute} - sched_dep, {MINUTES_PER_DAY})"),
        )
        .withColumns(
            {
                "actual_dep": _add_delay("sched_dep", "depdelay"),
                "actual_arr": _add_delay("sched_arr", "arrdelay"),
            }
        )
    )


def with_non_null_times(flights_df: DataFrame, *time_cols: str) -> DataFrame:
    """Apply `with_local_times`, keeping only flights where all `time_cols` are non-null.

    The filter uses the source columns. Filtering on the derived times would inline each expression during
    predicate pushdown, and the generated code would exceed the JVM's size limit for compilation.
    """
    departure_conditions = [
        "flightdate IS NOT NULL",
        is_valid_hhmm("deptime"),
        "depdelay IS NOT NULL",
    ]
    arrival_conditions = [
        *departure_conditions,
        is_valid_hhmm("arrtime"),
        "arrdelay IS NOT NULL",
    ]
    conditions_by_col = {
        "sched_dep": departure_conditions,
        "actual_dep": [*departure_conditions, _is_valid_delay("depdelay")],
        "sched_arr": arrival_conditions,
        "actual_arr": [*arrival_conditions, _is_valid_delay("arrdelay")],
    }
    conditions = dict.fromkeys(
        condition for time_col in time_cols for condition in conditions_by_col[time_col]
    )
    return with_local_times(flights_df.filter(" AND ".join(conditions)))


def local_timestamp(local_minutes: str) -> Column:
    """Convert local epoch minutes to a timestamp without time zone."""
    return F.expr(
        f"timestampadd(MINUTE, {local_minutes}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def local_month(local_minutes: str) -> Column:
    """Truncate local epoch minutes to the first day of the month."""
    return F.expr(
        f"trunc(date_from_unix_date(CAST(floor(({local_minutes}) / {MINUTES_PER_DAY}) AS INT)), 'month')"
    )


def utc_timestamp(local_minutes: str, utc_offset: str) -> Column:
    """Convert local epoch minutes to a UTC timestamp, given `utc_offset` in minutes ahead of UTC."""
    return F.expr(f"timestamp_seconds(({local_minutes} - {utc_offset}) * 60)")
