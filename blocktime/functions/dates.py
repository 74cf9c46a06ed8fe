"""Date expressions that are independent of the locale and the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
)


def weekday_name(date_col: str = "flightdate") -> Column:
    """Return the English weekday name in uppercase."""
    names_sql = ", ".join(f"'{name}'" for name in WEEKDAYS)
    return F.expr(f"elt(weekday({date_col}) + 1, {names_sql})").alias("weekday")


def month_start(date_col: str = "flightdate") -> Column:
    return F.trunc(date_col, "month").alias("month_start")


def month_number(date_col: str) -> Column:
    """Return a sequential month index that continues across years."""
    return F.expr(f"year({date_col}) * 12 + month({date_col})")


def utc_date(timestamp_col: str) -> Column:
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"
    )


def utc_midnight(day: datetime.date) -> Column:
    """Return a timestamp literal for the start of `day` in UTC."""
    return F.lit(datetime.datetime.combine(day, datetime.time(), datetime.UTC))
