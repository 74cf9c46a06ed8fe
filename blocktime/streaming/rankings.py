"""Streaming versions of the standard rankings. The state store holds the totals; each micro-batch publishes updates."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blocktime.functions.conditions import COMPLETED, all_not_null
from blocktime.functions.dates import weekday_name
from blocktime.operators.ranking import endpoint_traffic, mean_delay, with_rank
from blocktime.plans.rankings.definitions import SERVED_RANKINGS, DelayRanking
from blocktime.plans.rankings.reports import CARRIER_REPORT, WEEKDAY_REPORT
from blocktime.plans.serving.totals import (
    TOTALS_KEY,
    build_complete_entries,
    labelled,
    compute_route_carrier_totals,
)
from blocktime.sinks.reports import replace_report
from blocktime.sinks.serving import DEFAULT_ENTRIES, ServingTable
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.restore import restore_csv_folder
from blocktime.streaming.runner import (
    StreamJob,
    foreach_batch,
    watch_flights_csv,
    watch_flights_table,
)
from blocktime.workspace import fresh_folder, materialize, run_concurrently

_DELAY_REPORTS = {"carrier": CARRIER_REPORT, "weekday": WEEKDAY_REPORT}
_TOTALS_SHARDS = 16


class AirportTraffic(StreamJob):
    """Maintains departure, arrival and total counts per airport in the `traffic` table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/traffic")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts = endpoint_traffic(stream).filter(all_not_null("airport"))
        return {
            "traffic": foreach_batch(
                counts, lambda batch_df, _: self.table.replace(batch_df), "complete"
            )
        }

    def result(self) -> DataFrame:
        return self.table.read(
            "airport string, departures bigint, arrivals bigint, total bigint"
        )


class DelayReports(StreamJob):
    """Maintains the carrier and weekday rankings in the `rankings` table, `carrier.csv` and `weekday.csv`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/rankings")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        arrivals = stream.filter(COMPLETED).select(
            F.col("uniquecarrier").alias("carrier"), weekday_name(), "arrdelay"
        )
        entity_delays = arrivals.unpivot(
            "arrdelay", list(_DELAY_REPORTS), "report", "entity"
        )
        avg_delays = mean_delay(
            entity_delays.filter(all_not_null("entity", "arrdelay")),
            ["report", "entity"],
            "arrdelay",
        )
        return {"rankings": foreach_batch(avg_delays, self._publish, "complete")}

    def result(self) -> DataFrame:
        return self.table.read(
            "report string, entity string, n_flights bigint, avgdelay double, rk bigint"
        )

    def _publish(self, avg_delays: DataFrame, _: int) -> None:
        self.table.replace(with_rank(avg_delays, ["avgdelay", "entity"], ["report"]))
        rankings = self.table.read()
        for name, report in _DELAY_REPORTS.items():
            headers = dict(zip(("entity", "avgdelay"), report.headers.values()))
            replace_report(
                rankings.filter(F.col("report") == name),
                f"{self.folder}/{name}.csv",
                headers,
            )


class ServingTopTen(StreamJob):
    """Maintains the three serving tables, each with the best `top_n` entries per airport or route.

    The state store keeps totals for all entries, so one that drops out of the top N can re-enter with its full history.
    Each micro-batch emits only the updated totals. These are upserted into the `totals` table, and only the affected
    origins are re-ranked. Totals are absolute values rather than deltas, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, top_n: int = DEFAULT_ENTRIES):
        super().__init__(spark, folder)
        self.top_n = top_n
        self.totals = VersionedTable(spark, f"{folder}/totals", ["shard"])

    def table(self, ranking: DelayRanking) -> ServingTable:
        return ServingTable(self.spark, self.folder, ranking.table)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": foreach_batch(
                compute_route_carrier_totals(stream.filter(all_not_null("origin"))),
                self._publish,
                "update",
            )
        }

    def result(self) -> DataFrame:
        ranking_dfs = (
            labelled(self._ranked(self.table(r).read(), r), r, "rk")
            for r in SERVED_RANKINGS
        )
        return reduce(DataFrame.unionByName, ranking_dfs)

    def _ranked(self, entries: DataFrame, ranking: DelayRanking) -> DataFrame:
        return with_rank(
            entries, ["avgdelay", ranking.entity], ranking.within, self.top_n
        )

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        updates = materialize(
            updates.withColumn("shard", F.pmod(F.hash("origin"), _TOTALS_SHARDS))
        )
        self.totals.upsert(updates, TOTALS_KEY, batch_id)
        affected_totals = materialize(
            self.totals.read_partitions_of(updates).join(updates, "origin", "left_semi")
        )

        def sync_serving_table(ranking: DelayRanking) -> None:
            top_entries = self._ranked(
                build_complete_entries(affected_totals, ranking), ranking
            )
            self.table(ranking).synchronize(top_entries.drop("rk"))

        run_concurrently(
            self.spark,
            [partial(sync_serving_table, ranking) for ranking in SERVED_RANKINGS],
        )


def stream_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update airport traffic counts as flight CSV files arrive."""
    flights_stream = watch_flights_csv(spark, restore_csv_folder(spark, data_dir))
    return AirportTraffic(spark, fresh_folder(spark, "stream")).run(flights_stream)


def stream_delay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the carrier and weekday arrival delay reports as flight CSV files arrive."""
    flights_stream = watch_flights_csv(spark, restore_csv_folder(spark, data_dir))
    return DelayReports(spark, fresh_folder(spark, "stream")).run(flights_stream)


def stream_serving_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten entries per airport or route in the three serving tables as flight records arrive."""
    return ServingTopTen(spark, fresh_folder(spark, "stream")).run(
        watch_flights_table(spark, data_dir)
    )
