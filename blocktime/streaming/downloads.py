"""Poll the download directory and ingest archives as they arrive.

Spark's file source would skip empty files and some file names, so the stream serves only as a trigger. On each trigger
the job lists the directory and records new files in a ledger under the next batch ID before ingesting them. Both output
tables track that ID, so a restart replays the same files without writing duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blocktime.functions.csv_text import cast_flight_columns
from blocktime.functions.dates import month_start
from blocktime.plans.ingest.archive_csv import select_rejects
from blocktime.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.archives import FLIGHT_ROW, read_archive_tree, unpack
from blocktime.sources.restore import restore_archive_tree
from blocktime.streaming.runner import StreamJob, foreach_batch
from blocktime.workspace import cached, fresh_folder, materialize_with_metrics

# Maximum files per batch when processing a backlog, to limit the work lost if the job is interrupted.
BATCH_FILES = 100_000


class ArchiveIngest(StreamJob):
    """Appends typed records from each new archive under `downloads` to the `flights` table, partitioned by year.

    Unusable files and records with too few fields go to the `quarantine` table with a reason and never fail the stream.
    Files must appear atomically, or have a name that matches `ignore` until they are fully written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        downloads: str,
        max_files: int | None = None,
        ignore: str | None = None,
    ):
        super().__init__(spark, folder)
        self.downloads = downloads
        self.max_files = max_files or BATCH_FILES
        self.ignore = ignore
        self.ledger = VersionedTable(spark, f"{folder}/ledger")
        self.flights = VersionedTable(spark, f"{folder}/flights", ["flight_year"])
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def watch(self) -> DataFrame:
        """Return a stream that emits one row per trigger."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"beats": foreach_batch(stream, lambda *_: self._catch_up())}

    def result(self) -> DataFrame:
        """Return the record count and total departure delay per month and carrier."""
        return (
            self.flights.read(FLIGHT_SCHEMA)
            .groupBy(month_start(), "uniquecarrier")
            .agg(
                F.count("*").alias("n_records"), F.sum("depdelay").alias("depdelay_sum")
            )
        )

    def _catch_up(self) -> None:
        batch_id = self.ledger.version().last_stream_batch
        if not self.quarantine.has_applied(batch_id):
            self._ingest(batch_id)
        all_files = read_archive_tree(self.spark, self.downloads, self.ignore)
        file_count = self.max_files
        while file_count == self.max_files:
            new_files = all_files.join(
                self.ledger.read(all_files.schema), "file_path", "left_anti"
            )
            batch_files, metrics = materialize_with_metrics(
                new_files.orderBy("modified_at").limit(self.max_files), n=F.count("*")
            )
            if file_count := metrics["n"]:
                batch_id += 1
                self.ledger.append(
                    batch_files.withColumn("batch", F.lit(batch_id)), batch_id
                )
                self._ingest(batch_id)

    def _ingest(self, batch_id: int) -> None:
        """Ingest the archives that the ledger assigns to `batch_id`, unpacking them once for both output tables."""
        with cached(
            unpack(self.ledger.read().filter(F.col("batch") == batch_id))
        ) as unpacked_df:
            typed_df = cast_flight_columns(
                unpacked_df.filter(FLIGHT_ROW).select(*FLIGHT_COLUMNS, "file_path")
            )
            self.flights.append(
                typed_df.withColumn("flight_year", F.year("flightdate")), batch_id
            )
            self.quarantine.append(select_rejects(unpacked_df), batch_id)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded archives as a stream and aggregate the flights by month and carrier."""
    job = ArchiveIngest(
        spark, fresh_folder(spark, "stream"), restore_archive_tree(spark, data_dir)
    )
    return job.run(job.watch())
