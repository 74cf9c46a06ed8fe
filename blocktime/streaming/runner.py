"""Streaming sources and the base class for streaming jobs."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from blocktime import files
from blocktime.sources.flight_csv import (
    TEXT_OPTIONS,
    read_multiline_markers,
    parse_flights,
)
from blocktime.sources.tables import TABLE_SCHEMAS, table_path
from blocktime.tuning import limit_listing_parallelism
from blocktime.workspace import discarding_steps

# Process a backlog in micro-batches of about this size, so an interruption loses little work.
BATCH_BYTES = 256 * 2**30

# By default, Spark skips files that arrive with a modification time more than a week old.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a reader that limits each micro-batch to `max_files` files if given, otherwise to `BATCH_BYTES`."""
    limit_listing_parallelism(spark)
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **rate_limit)


def watch_flights(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream typed flight records from a directory of Parquet files, or from a single file."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    return (
        create_file_stream_reader(spark, max_files)
        .schema(TABLE_SCHEMAS["flights"])
        .parquet(path)
    )


def watch_flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_flights(spark, table_path(data_dir, "flights"))


def watch_flights_csv(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream typed flight records from headerless CSV files under `folder`. Multiline records are not supported."""
    if read_multiline_markers(spark, folder):
        raise ValueError(
            f"{folder} holds records that span lines, which only the batch jobs can read"
        )
    return parse_flights(
        create_file_stream_reader(spark, max_files).options(**TEXT_OPTIONS).text(folder)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger `interval` such as '1 minute'. If omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.option("checkpointLocation", f"{self.folder}/_checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the job, await termination and return its result. If any query fails, all are stopped."""
        queries = self.start(stream, interval)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], mode: str = "append"
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each micro-batch and its ID, which is stable across replays.

    Intermediate tables are dropped at the end of each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_steps(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)
