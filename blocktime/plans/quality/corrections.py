"""Maintain a deduplicated flight table in which corrections supersede earlier records."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.conditions import all_not_null
from blocktime.functions.dates import utc_midnight
from blocktime.operators.versions import VERSION_ORDER, get_latest_versions
from blocktime.schema import FLIGHT_COLUMNS, FLIGHT_KEY
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.tables import read_flights
from blocktime.workspace import fresh_folder, run_concurrently

_PARTITIONS = {"flight_year": F.year, "flight_month": F.month}


class CurrentFlights:
    """Stores the latest record per flight key in `current/` and records with incomplete keys in `quarantine/`.

    The table is partitioned by year and month. A merge rewrites only the partitions present in the batch, and
    within those shuffles only the affected dates. The latest record is kept regardless of merge order, so
    merges are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, f"{folder}/current", list(_PARTITIONS))
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def merge(self, batch: DataFrame) -> None:
        records = batch.select(*FLIGHT_COLUMNS, *VERSION_ORDER)
        has_key = all_not_null(*FLIGHT_KEY)
        run_concurrently(
            batch.sparkSession,
            [
                lambda: self._merge_keyed(records.filter(has_key)),
                lambda: self._set_aside(records.filter(~has_key)),
            ],
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*FLIGHT_COLUMNS, "record_id", "received_at")

    def _merge_keyed(self, records: DataFrame) -> None:
        incoming = records.withColumns(
            {name: date_part("flightdate") for name, date_part in _PARTITIONS.items()}
        )
        existing = self.table.read_partitions_of(incoming)
        days = (
            [day for (day,) in records.select("flightdate").distinct().collect()]
            if self.table.exists()
            else []
        )
        is_affected = F.col("flightdate").isin(days)
        merged = get_latest_versions(incoming.unionByName(existing.filter(is_affected)))
        self.table.replace_partitions(merged.unionByName(existing.filter(~is_affected)))

    def _set_aside(self, records: DataFrame) -> None:
        self.quarantine.append(
            records.join(self.quarantine.read(records.schema), "record_id", "left_anti")
        )


def flight_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    initial_load_cutoff: datetime.date = datetime.date(2024, 1, 1),
) -> DataFrame:
    """Load records received before the cutoff into a new table, merge in the rest, and return the table."""
    flights = read_flights(spark, data_dir)
    current = CurrentFlights(spark, fresh_folder(spark, "flights"))
    in_initial_load = F.col("received_at") < utc_midnight(initial_load_cutoff)
    current.merge(flights.filter(in_initial_load))
    current.merge(flights.filter(~in_initial_load))
    return current.read()
