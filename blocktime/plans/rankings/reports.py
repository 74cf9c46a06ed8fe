"""Compute the three network-wide rankings from flight CSV files and write each as a single-file CSV report."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blocktime import files
from blocktime.operators.ranking import endpoint_traffic, rank_by_traffic
from blocktime.plans.rankings.definitions import CARRIERS, WEEKDAYS
from blocktime.sinks.reports import write_report
from blocktime.sources.flight_csv import read_flights_csv, register_view
from blocktime.sources.restore import restore_csv_folder
from blocktime.workspace import fresh_folder, materialize


def rank_airports(flights: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank airports by arrivals plus departures. Cancelled and diverted flights count because they were scheduled."""
    return rank_by_traffic(endpoint_traffic(flights), top_n)


@dataclass(frozen=True)
class Report:
    """A ranking function and the CSV headers for its two output columns."""

    ranking: Callable[[DataFrame, int | None], DataFrame]
    headers: Mapping[str, str]
    shown_on_console: bool = False

    def rank(self, flights: DataFrame, top_n: int | None = None) -> DataFrame:
        return self.ranking(flights, top_n).select(*self.headers, "rk")

    def write(self, ranking: DataFrame, output_dir: str) -> None:
        write_report(ranking, output_dir, self.headers)
        if self.shown_on_console:
            ranking.orderBy("rk").show()


# Downstream consumers of the reports depend on these column headers.
AIRPORT_REPORT = Report(rank_airports, {"airport": "airport", "total": "Sum"})
CARRIER_REPORT = Report(
    CARRIERS.rank, {"uniquecarrier": "UniqueCarrier", "avgdelay": "AvgDelay"}
)
WEEKDAY_REPORT = Report(
    WEEKDAYS.rank,
    {"weekday": "FlightDate", "avgdelay": "AvgDelay"},
    shown_on_console=True,
)


def run_report(
    spark: SparkSession,
    report: Report,
    csv_dir: str,
    output_dir: str,
    top_n: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the CSV files once through the `ontime` view and write the report. `output_dir` must not exist."""
    files.require_absent(spark, output_dir)
    ranking = materialize(
        report.rank(register_view(read_flights_csv(spark, csv_dir, multiline)), top_n)
    )
    report.write(ranking, output_dir)
    return ranking


def airport_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airports by arrivals plus departures and write a CSV report."""
    return run_report(
        spark,
        AIRPORT_REPORT,
        restore_csv_folder(spark, data_dir),
        fresh_folder(spark, "report"),
    )


def carrier_arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all carriers by mean arrival delay and write a CSV report."""
    return run_report(
        spark,
        CARRIER_REPORT,
        restore_csv_folder(spark, data_dir),
        fresh_folder(spark, "report"),
    )


def weekday_arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by mean arrival delay, write a CSV report and print the ranking."""
    return run_report(
        spark,
        WEEKDAY_REPORT,
        restore_csv_folder(spark, data_dir),
        fresh_folder(spark, "report"),
    )
