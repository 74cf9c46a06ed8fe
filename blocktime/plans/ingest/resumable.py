"""Incremental, exactly-once ingestion of a growing download directory across sequential runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.operators.skew import join_lookup
from blocktime.plans.ingest.archive_csv import select_rejects
from blocktime.schema import FLIGHT_COLUMNS, RAW_LAYOUT, RawField
from blocktime.sinks.versioned import StagedWrite, VersionedTable
from blocktime.sources.archives import FILE_ROW, FLIGHT_ROW, unpack
from blocktime.sources.zip_archive import USABLE
from blocktime.workspace import materialize_with_metrics


class ResumableIngest:
    """Incremental ingest that stores records, rejects and a processed-file ledger as three partitions of one table.

    Each run stages all three partitions and then commits them atomically. If it fails before the commit,
    its files are not in the ledger and its records are never visible to readers, so the next run
    reprocesses them. Files are identified by path.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: Sequence[RawField] = RAW_LAYOUT
    ):
        self.table = VersionedTable(spark, folder, ["part"])
        self.layout = layout

    def run(self, archives: DataFrame) -> None:
        """Ingest the archives that are not yet in the ledger. Runs are numbered from 1 in commit order."""
        if staged := self.write_new(archives):
            self.table.commit(staged)

    def write_new(self, archives: DataFrame) -> StagedWrite | None:
        """Unpack and stage new archives without committing. Return `None` if there are none."""
        version = self.table.version()
        pending = self._pending(archives) if version.number else archives
        if pending is None:
            return None
        partition_expr = f"CASE WHEN {FILE_ROW} THEN 'ledger' WHEN {FLIGHT_ROW} THEN 'records' ELSE 'rejects' END"
        run_no = F.lit(version.number + 1)
        return self.table.stage(
            unpack(pending, self.layout).withColumns(
                {"run_no": run_no, "part": F.expr(partition_expr)}
            )
        )

    def ledger(self) -> DataFrame:
        """Return every ingested or skipped file with the run that first processed it."""
        return self._part("ledger").select(
            "file_path", "run_no", "status", "kept", "rejected"
        )

    def records(self) -> DataFrame:
        return self._part("records").select("file_path", "record_no", *FLIGHT_COLUMNS)

    def rejects(self) -> DataFrame:
        return select_rejects(self._part("ledger", "rejects"))

    def reconcile(self) -> DataFrame:
        """Return each file in the ledger with its actual record count in the table."""
        stored_counts = self.records().groupBy("file_path").count()
        return (
            self.ledger()
            .join(stored_counts, "file_path", "left")
            .selectExpr(
                "file_path",
                "run_no",
                f"status != '{USABLE}' AS skipped",
                "coalesce(count, 0) AS stored_records",
            )
        )

    def _part(self, *names: str) -> DataFrame:
        return self.table.read().filter(F.col("part").isin(*names))

    def _pending(self, archives: DataFrame) -> DataFrame | None:
        """Find new archives by path alone, so processed files in a directory tree are never reopened."""
        new_files = archives.drop("content").join(
            self.ledger(), "file_path", "left_anti"
        )
        new_files, metrics = materialize_with_metrics(new_files, n=F.count("*"))
        if not metrics["n"]:
            return None
        if "content" in archives.columns:
            return join_lookup(
                archives, new_files.select("file_path"), ["file_path"], "left_semi"
            )
        return new_files
