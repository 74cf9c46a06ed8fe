"""Streaming departure metrics per airport: daily delay statistics and bursts of delayed departures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blocktime.functions.clock import local_month, local_timestamp, with_non_null_times
from blocktime.functions.conditions import DEPARTED, LATE_MINUTES, all_not_null
from blocktime.functions.dates import month_start, utc_date
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.tables import read_deliveries
from blocktime.streaming.runner import StreamJob, foreach_batch, watch_flights_table
from blocktime.workspace import cached, fresh_folder

_SESSION_SCHEMA = "origin string, opens bigint, closes bigint, n bigint, total double"


class DailyOriginDelay(StreamJob):
    """Maintains mean departure delay per origin and day in `daily`, and routes late-arriving records to `late/`.

    A record is late if it was received more than `grace_days` after its flight date. Lateness is derived from
    the record rather than a watermark, so results do not depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 7):
        super().__init__(spark, folder)
        self.grace_days = grace_days
        self.table = VersionedTable(spark, f"{folder}/daily", ["month_start"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        departures = stream.filter(DEPARTED).filter(
            all_not_null("flightdate", "origin", "depdelay")
        )
        is_late = F.datediff(utc_date("received_at"), "flightdate") > self.grace_days
        daily_stats = (
            departures.withColumn("late", is_late)
            .groupBy("origin", "flightdate")
            .agg(
                F.expr("count_if(NOT late) AS n_flights"),
                F.expr("avg(if(late, NULL, depdelay)) AS avgdelay"),
                F.expr("count_if(late) AS n_late"),
            )
        )
        return {
            "daily": foreach_batch(daily_stats, self._upsert, "update"),
            "late": departures.filter(is_late)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/late"),
        }

    def result(self) -> DataFrame:
        schema = "origin string, flightdate date, n_flights bigint, avgdelay double, n_late bigint"
        return self.table.read(schema).drop("month_start")

    def late_records(self) -> DataFrame:
        return read_deliveries(self.spark, f"{self.folder}/late")

    def _upsert(self, updates: DataFrame, _: int) -> None:
        with cached(
            updates.withColumn("month_start", month_start()).repartition("month_start")
        ) as daily_stats:
            self.table.upsert(daily_stats, ["origin", "flightdate"])


class DelayBursts(StreamJob):
    """Detects bursts by sessionizing delayed departures that are less than `gap_minutes` apart.

    The `stretches` table stores each origin's sessions, split at month boundaries and partitioned by month.
    Each micro-batch merges its events into the affected partitions, so a late-arriving record can bridge two
    sessions. Task size stays bounded even with a long history or a busy hub: each window partition covers one
    origin and month, with new events pre-aggregated to one row per `gap_minutes` time bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 60,
        min_flights: int = 2,
    ):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self.min_flights = min_flights
        self.table = VersionedTable(spark, f"{folder}/stretches", ["month_start"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        delayed_departures = stream.filter(
            f"{DEPARTED} AND depdelay >= {LATE_MINUTES}"
        ).filter(all_not_null("origin"))
        events = with_non_null_times(delayed_departures, "actual_dep").select(
            "origin", "actual_dep", "depdelay"
        )
        return {"stretches": foreach_batch(events, self._merge)}

    def result(self) -> DataFrame:
        """Return the bursts detected so far. Only sessions near a month boundary still need to be merged."""
        sessions = self.table.read(_SESSION_SCHEMA).drop("month_start")
        near_boundary = local_month(f"opens - {self.gap_minutes:d}") != local_month(
            f"closes + {self.gap_minutes:d}"
        )
        bursts = sessions.filter(~near_boundary).unionByName(
            self._joined(sessions.filter(near_boundary), ["origin"])
        )
        return bursts.filter(f"n >= {self.min_flights:d}").select(
            "origin",
            local_timestamp("opens").alias("first_departure"),
            local_timestamp("closes").alias("last_departure"),
            F.expr("n AS n_flights"),
            F.expr("total / n AS avgdelay"),
        )

    def _merge(self, events: DataFrame, batch_id: int) -> None:
        time_bucket = F.expr(f"floor(actual_dep / {self.gap_minutes:d}) AS slot")
        new_sessions = (
            events.groupBy(
                "origin", local_month("actual_dep").alias("month_start"), time_bucket
            )
            .agg(
                F.min("actual_dep").alias("opens"),
                F.max("actual_dep").alias("closes"),
                F.count("*").alias("n"),
                F.sum("depdelay").alias("total"),
            )
            .drop("slot")
        )
        sessions = new_sessions.unionByName(self.table.read_partitions_of(new_sessions))
        self.table.replace_partitions(
            self._joined(sessions, ["month_start", "origin"]), batch_id
        )

    def _joined(self, sessions: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Merge sessions that overlap or are less than `gap_minutes` apart."""
        window = Window.partitionBy(partition_cols).orderBy("opens")
        previous_end = F.max("closes").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "after_a_pause", F.col("opens") - previous_end >= self.gap_minutes
            )
            .withColumn("burst", F.count_if("after_a_pause").over(window))
            .groupBy(*partition_cols, "burst")
            .agg(
                F.min("opens").alias("opens"),
                F.max("closes").alias("closes"),
                F.sum("n").alias("n"),
                F.sum("total").alias("total"),
            )
            .drop("burst")
        )


def stream_daily_origin_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily departure delay per airport. Records over a week late are excluded and counted separately."""
    return DailyOriginDelay(spark, fresh_folder(spark, "stream")).run(
        watch_flights_table(spark, data_dir)
    )


def stream_delay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of closely spaced delayed departures at each airport."""
    return DelayBursts(spark, fresh_folder(spark, "stream")).run(
        watch_flights_table(spark, data_dir)
    )
