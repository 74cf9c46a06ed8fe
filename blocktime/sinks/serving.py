"""Keyed serving tables for top-N lookups by airport or route."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.conditions import all_not_null
from blocktime.sinks.versioned import Batch, VersionedTable
from blocktime.workspace import cached

log = logging.getLogger(__name__)

DEFAULT_ENTRIES = 10

_PARTITION_COLUMN = "origin_code"
_VALID_CODE_PATTERN = r"^[A-Z0-9]{1,8}\z"


@dataclass(frozen=True)
class ServingSpec:
    """Definition of a serving table of mean delays by `group` and `entity`. The first `group` column is the origin."""

    name: str
    group: tuple[str, ...]
    entity: str

    @property
    def types(self) -> dict[str, str]:
        return dict.fromkeys((*self.group, self.entity), "string") | {
            "avgdelay": "double"
        }

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The group columns and mean delay. The entity is excluded, so tied entities share a key."""
        return (*self.group, "avgdelay")


# The three serving tables, with their client-facing names.
CARRIERS_FROM_ORIGIN = ServingSpec("top10airlinesfromx", ("origin",), "uniquecarrier")
DESTS_FROM_ORIGIN = ServingSpec("top10airportsfromx", ("origin",), "dest")
CARRIERS_ON_ROUTE = ServingSpec(
    "top10airlinesbyxy", ("origin", "dest"), "uniquecarrier"
)
SERVING_SPECS = {
    spec.name: spec
    for spec in (CARRIERS_FROM_ORIGIN, DESTS_FROM_ORIGIN, CARRIERS_ON_ROUTE)
}


class OnTie(StrEnum):
    """Conflict policy for entries with the same primary key."""

    KEEP = "keep"
    OVERWRITE = "overwrite"


@dataclass(frozen=True)
class LoadReport:
    """Entry counts for one load: stored, rejected for a null key column, or overwritten by a tied entry.

    A load is `skipped` if its batch has already been applied.
    """

    table: str
    stored: int
    refused: int
    overwritten: int
    skipped: bool = False


def deduplicate_by_key(entries: DataFrame, spec: ServingSpec) -> DataFrame:
    """Keep the greatest entity per non-null primary key and count the dropped duplicates in `overwritten`."""
    return (
        entries.filter(all_not_null(*spec.primary_key))
        .groupBy(*spec.primary_key)
        .agg(
            F.max(spec.entity).alias(spec.entity), F.expr("count(*) - 1 AS overwritten")
        )
    )


class ServingTable:
    """A table defined by `spec`, stored under `folder` and sorted by primary key. Every load is atomic.

    It is partitioned by origin, so a lookup reads one partition. Tables that are rewritten every few minutes
    can be `compact` instead: a few sorted, unpartitioned files that use Parquet statistics for data skipping.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: ServingSpec, compact: bool = False
    ):
        self.spec = spec
        self.store = VersionedTable(
            spark, f"{folder}/{spec.name}", [] if compact else [_PARTITION_COLUMN]
        )

    def read(self) -> DataFrame:
        return self._stored().drop(_PARTITION_COLUMN)

    def lookup(
        self, origin: str, dest: str | None = None, max_rows: int = DEFAULT_ENTRIES
    ) -> DataFrame:
        """Return the entries with the lowest mean delay for an origin or route, pruning other partitions."""
        df = self._stored()
        if _PARTITION_COLUMN in df.columns:
            df = df.filter(F.col(_PARTITION_COLUMN) == _origin_partition(F.lit(origin)))
        for name, code in zip(self.spec.group, (origin, dest)):
            df = df.filter(F.col(name) == F.lit(code))
        return (
            df.select(*self.spec.types)
            .orderBy("avgdelay", self.spec.entity)
            .limit(max(max_rows, 0))
        )

    def replace(
        self, entries: DataFrame, on_tie: OnTie = OnTie.KEEP, batch: Batch | None = None
    ) -> LoadReport:
        """Overwrite the table with `entries`. They are evaluated twice, so materialize them if they are expensive."""
        if self.store.has_applied(batch):
            log.info(
                "%s: skipped, as it already holds the load %s", self.spec.name, batch
            )
            return LoadReport(self.spec.name, 0, 0, 0, skipped=True)
        report = self._assess(entries, on_tie)
        self.write(self._admitted(entries, on_tie), batch)
        return report

    def upsert(self, entries: DataFrame) -> LoadReport:
        """Deduplicate `entries` and upsert them by primary key."""
        report = self._assess(entries, OnTie.OVERWRITE)
        updates = self._admitted(entries, OnTie.OVERWRITE)
        self.write(
            updates.unionByName(
                self.read().join(updates, list(self.spec.primary_key), "left_anti")
            )
        )
        return report

    def synchronize(self, entries: DataFrame) -> None:
        """Atomically replace all rows for the origins in `entries`, leaving other origins unchanged.

        Only partitions with inserted, updated or deleted entries are rewritten. If nothing changed, no new version
        is committed.
        """
        if not self.store.exists():
            self.write(entries)
            return
        with cached(self._with_folder(entries)) as incoming:
            existing = self.store.read_partitions_of(incoming)
            merged = incoming.unionByName(
                existing.join(incoming, "origin", "left_anti")
            )
            differences = (
                merged.unionByName(existing)
                .groupBy(merged.columns)
                .count()
                .filter("count = 1")
            )
            partition_col = (
                F.col(_PARTITION_COLUMN) if self.store.partition_by else F.lit("")
            )
            if changed_partitions := [
                value
                for (value,) in differences.select(partition_col).distinct().collect()
            ]:
                self.store.replace_partitions(
                    self._laid_out(
                        merged.filter(partition_col.isin(changed_partitions))
                    )
                )

    def write(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Repartition and sort `df`, then overwrite the table without validation. Extra columns are allowed."""
        self.store.replace(self._laid_out(self._with_folder(df)), batch)

    def export(self, connector: str, options: Mapping[str, str]) -> None:
        """Overwrite the table of the same name in a key-value store, using that store's Spark connector.

        The store keeps one entry per primary key, so deduplicate first to make the result independent of write order.
        """
        if "path" in map(str.lower, options):
            raise ValueError("an export goes to a store's table, not to a path")
        entries = self._admitted(self.store.read(), OnTie.OVERWRITE)
        entries.write.format(connector).options(
            **{"table": self.spec.name, **options}
        ).mode("overwrite").save()

    def _with_folder(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_PARTITION_COLUMN, _origin_partition(F.col("origin")))
            if self.store.partition_by
            else df
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        num_tasks = df.sparkSession.sparkContext.defaultParallelism
        shuffled = (
            df.repartition(num_tasks, _PARTITION_COLUMN)
            if self.store.partition_by
            else df.repartition("origin")
        )
        return shuffled.sortWithinPartitions(
            *self.store.partition_by, *self.spec.primary_key, self.spec.entity
        )

    def _stored(self) -> DataFrame:
        return self.store.read(
            ", ".join(f"{name} {dtype}" for name, dtype in self.spec.types.items())
        )

    def _admitted(self, entries: DataFrame, on_tie: OnTie) -> DataFrame:
        if on_tie == OnTie.OVERWRITE:
            entries = deduplicate_by_key(entries, self.spec)
        return entries.filter(all_not_null(*self.spec.primary_key)).select(
            *self.spec.types
        )

    def _assess(self, entries: DataFrame, on_tie: OnTie) -> LoadReport:
        if sorted(entries.dtypes) != sorted(self.spec.types.items()):
            raise ValueError(
                f"{self.spec.name} takes the columns {self.spec.types}, not {dict(entries.dtypes)}"
            )
        key_columns = self.spec.primary_key
        has_valid_key = all_not_null(*self.spec.primary_key)
        stored_count_expr = (
            F.count_if(has_valid_key)
            if OnTie(on_tie) == OnTie.KEEP
            else F.count_distinct(*key_columns)
        )
        n_total, n_valid, n_stored = entries.agg(
            F.count("*"), F.count_if(has_valid_key), stored_count_expr
        ).first()
        report = LoadReport(
            self.spec.name, n_stored, n_total - n_valid, n_valid - n_stored
        )
        log.info("%s", report)
        return report


def _origin_partition(origin: Column) -> Column:
    """Map an origin to its partition. Malformed codes share one, as they are rare and may be invalid in paths."""
    return F.when(origin.rlike(_VALID_CODE_PATTERN), origin).otherwise("other")
