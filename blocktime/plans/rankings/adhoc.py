"""Ad hoc SQL queries over the flight CSV files."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from blocktime import files
from blocktime.sinks.reports import write_csv
from blocktime.sources.flight_csv import read_flights_csv, register_view
from blocktime.sources.restore import restore_csv_folder
from blocktime.workspace import checkpoint_rows, fresh_folder

YEARLY_ORIGIN_PUNCTUALITY = """
SELECT year(flightdate) AS flight_year, origin, count(*) AS n_flights,
       count_if(cancelled = 1) AS n_cancelled,
       avg(depdelay) FILTER (WHERE cancelled = 0) AS avgdelay
FROM ontime
WHERE flightdate IS NOT NULL AND origin IS NOT NULL
GROUP BY ALL
ORDER BY flight_year, n_flights DESC, origin
"""


def run_sql(
    spark: SparkSession,
    csv_dir: str,
    statement: str,
    output_dir: str,
    parameters: Mapping[str, Any] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Execute `statement` once against the typed view `ontime`, and write the result as CSV to a new directory.

    `parameters` are bound to the statement's `:name` markers. The result may be as large as the input, so it is
    not coalesced into one file. For a sorted result, file name order preserves the row order.
    """
    files.require_absent(spark, output_dir)
    register_view(read_flights_csv(spark, csv_dir, multiline))
    result = checkpoint_rows(spark.sql(statement, dict(parameters or {})))
    write_csv(result, output_dir)
    return result


def ontime_adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = YEARLY_ORIGIN_PUNCTUALITY
) -> DataFrame:
    """Query the `ontime` view and save the result as a report. Defaults to punctuality per origin and year."""
    return run_sql(
        spark,
        restore_csv_folder(spark, data_dir),
        statement,
        fresh_folder(spark, "report"),
    )
