"""Streaming jobs with unbounded state, because a duplicate, a correction or a matching leg may arrive at any time.

State is stored in an append-only table. If a job also has a result table, that table is committed first.
Both commits record the batch ID, so a replay is idempotent and only completes the missing writes.
Each micro-batch reads state only for the flight dates it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blocktime.functions.clock import LOCAL_TIMES, with_non_null_times
from blocktime.functions.conditions import COMPLETED, all_not_null
from blocktime.functions.dates import month_start
from blocktime.operators.band_join import band_join
from blocktime.operators.skew import null_safe_join_condition
from blocktime.operators.versions import VERSION_ORDER, get_latest_versions
from blocktime.plans.connections.transfers import DAILY_FLIGHT_NUMBER_KEY
from blocktime.schema import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_SCHEMA
from blocktime.sinks.versioned import VersionedTable
from blocktime.streaming.runner import StreamJob, foreach_batch, watch_flights_table
from blocktime.workspace import fresh_folder

_CARRIER_MONTH_KEY = ["month_start", "uniquecarrier"]


class RecordStateStore(VersionedTable):
    """State table partitioned by month and sorted by flight date, so Parquet statistics enable data skipping."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["month_start"], sort_by=["flightdate"])

    def read_days_of(self, batch_df: DataFrame) -> DataFrame:
        """Read stored rows for the flight dates in `batch_df`, including null. Collects only one row per date."""
        state_df = self.read(batch_df.schema)
        if self.exists():
            date_rows = (
                batch_df.select("month_start", "flightdate").distinct().collect()
            )
            for name in ("month_start", "flightdate"):
                values = {row[name] for row in date_rows}
                in_batch = F.col(name).isin(sorted(values - {None}))
                state_df = state_df.filter(
                    in_batch | F.isnull(name) if None in values else in_batch
                )
        return state_df


class FlightDedup(StreamJob):
    """Append the first occurrence of each record to the `flights` table, which is also the deduplication state."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = RecordStateStore(spark, f"{folder}/flights")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "flights": foreach_batch(
                stream.select(*FLIGHT_COLUMNS, month_start()), self._append_unseen
            )
        }

    def result(self) -> DataFrame:
        return self.table.read(FLIGHT_SCHEMA).select(*FLIGHT_COLUMNS)

    def _append_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self.table.read_days_of(batch_df)
        deduped = batch_df.distinct()
        self.table.append(
            deduped.join(
                existing,
                null_safe_join_condition(deduped, existing, FLIGHT_COLUMNS),
                "left_anti",
            ),
            batch_id,
        )


class CorrectedCarrierDelay(StreamJob):
    """Maintain the mean arrival delay per month and carrier in `monthly`, using each flight's latest version.

    `versions` stores every record that was its flight's latest version on arrival. A newer version retracts
    the previous contribution and adds its own, so the aggregates are updated incrementally.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.monthly = VersionedTable(spark, f"{folder}/monthly")
        self.versions = RecordStateStore(spark, f"{folder}/versions")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counted_delay = F.expr(f"if({COMPLETED}, arrdelay, NULL) AS counted_delay")
        versions = stream.filter(all_not_null(*FLIGHT_KEY)).select(
            *FLIGHT_KEY, *VERSION_ORDER, counted_delay, month_start()
        )
        return {"monthly": foreach_batch(versions, self._apply)}

    def result(self) -> DataFrame:
        schema = (
            "month_start date, uniquecarrier string, n_flights bigint, avgdelay double"
        )
        return self.monthly.read(schema).drop("delay_sum")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.versions.has_applied(batch_id):
            return
        version_expr = f"struct({', '.join(VERSION_ORDER)})"
        batch_keys = batch_df.select(*FLIGHT_KEY).distinct()
        matched_state = self.versions.read_days_of(batch_df).join(
            batch_keys, list(FLIGHT_KEY), "left_semi"
        )
        current = get_latest_versions(matched_state).selectExpr(
            *FLIGHT_KEY,
            f"{version_expr} AS held_version",
            "counted_delay AS withdrawn_delay",
        )
        incoming = get_latest_versions(batch_df).join(current, list(FLIGHT_KEY), "left")
        updates = incoming.filter(
            f"held_version IS NULL OR {version_expr} > held_version"
        ).drop("held_version")
        staged = self.versions.stage(updates)
        deltas = self.versions.read_staged(staged).selectExpr(
            *_CARRIER_MONTH_KEY,
            "nvl2(counted_delay, 1L, 0L) - nvl2(withdrawn_delay, 1L, 0L) AS n_flights",
            "coalesce(counted_delay, 0) - coalesce(withdrawn_delay, 0) AS delay_sum",
        )
        totals = (
            deltas.unionByName(self.monthly.read(deltas.schema).select(deltas.columns))
            .groupBy(_CARRIER_MONTH_KEY)
            .agg(
                F.sum("n_flights").alias("n_flights"),
                F.sum("delay_sum").alias("delay_sum"),
            )
            .filter("n_flights > 0")
        )
        self.monthly.replace(
            totals.withColumn("avgdelay", F.expr("delay_sum / n_flights")), batch_id
        )
        self.versions.commit(staged, batch_id)


class ThroughLegMatching(StreamJob):
    """Match inbound and onward legs of the same flight number and append them to `pairs`.

    The onward leg departs from the inbound leg's destination, with a scheduled gap within `ground_minutes`.
    Each pair is emitted exactly once, in the micro-batch that delivers the second of its two records.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ground_minutes: tuple[int, int] = (1, 240),
    ):
        super().__init__(spark, folder)
        self.ground_minutes = ground_minutes
        self.pairs = VersionedTable(spark, f"{folder}/pairs")
        self.legs = RecordStateStore(spark, f"{folder}/legs")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        legs = with_non_null_times(
            stream.filter(COMPLETED).filter(all_not_null(*FLIGHT_KEY)), *LOCAL_TIMES
        )
        return {
            "pairs": foreach_batch(
                legs.select("record_id", *FLIGHT_KEY, *LOCAL_TIMES, month_start()),
                self._match,
            )
        }

    def result(self) -> DataFrame:
        return self.pairs.read(
            "inbound_id bigint, onward_id bigint, airport string, ground_minutes bigint"
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.legs.has_applied(batch_id):
            return
        staged = self.legs.stage(batch_df)
        new_legs = self.legs.read_staged(staged)
        if self.legs.exists():
            prior_legs = self.legs.read_days_of(new_legs)
            pairs = self._pairs(new_legs, new_legs.unionByName(prior_legs)).unionByName(
                self._pairs(prior_legs, new_legs)
            )
        else:
            pairs = self._pairs(new_legs, new_legs)
        self.pairs.append(pairs, batch_id)
        self.legs.commit(staged, batch_id)

    def _pairs(self, inbound: DataFrame, onward: DataFrame) -> DataFrame:
        arrivals = inbound.selectExpr(
            *DAILY_FLIGHT_NUMBER_KEY,
            "dest AS airport",
            "record_id AS inbound_id",
            "sched_arr",
            "actual_arr",
        )
        departures = onward.selectExpr(
            *DAILY_FLIGHT_NUMBER_KEY,
            "origin AS airport",
            "record_id AS onward_id",
            "sched_dep",
            "actual_dep",
        )
        join_keys = [*DAILY_FLIGHT_NUMBER_KEY, "airport"]
        return band_join(
            arrivals,
            departures,
            join_keys,
            "sched_arr",
            "sched_dep",
            self.ground_minutes,
        ).selectExpr(
            "inbound_id",
            "onward_id",
            "airport",
            "actual_dep - actual_arr AS ground_minutes",
        )


def stream_flight_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flight records, regardless of how often or how late they are redelivered."""
    return FlightDedup(spark, fresh_folder(spark, "stream")).run(
        watch_flights_table(spark, data_dir)
    )


def stream_corrected_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly carrier delays, updating them as corrections arrive."""
    return CorrectedCarrierDelay(spark, fresh_folder(spark, "stream")).run(
        watch_flights_table(spark, data_dir)
    )


def stream_through_leg_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match inbound and onward legs of the same flight number as records arrive, and compute their ground time."""
    return ThroughLegMatching(spark, fresh_folder(spark, "stream")).run(
        watch_flights_table(spark, data_dir)
    )
