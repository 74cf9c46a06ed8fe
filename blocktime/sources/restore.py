"""Restore raw input files from the tables in a data directory.

Storing millions of small downloads as rows avoids the small-files problem. Restoring them lets file-based
batch and streaming jobs reprocess the full history.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blocktime import files
from blocktime.sources.archives import read_archive_tree
from blocktime.sources.storage import Storage
from blocktime.sources.tables import read_archives, read_table
from blocktime.workspace import fresh_folder


def restore_lines(lines: DataFrame, folder: str) -> None:
    """Write stored CSV lines, unchanged, to files in a new directory."""
    lines.select("line_text").write.text(folder)


def restore_archives(archives: DataFrame, folder: str) -> None:
    """Write stored archives to their relative paths under a new directory, rejecting path traversal."""
    spark = archives.sparkSession
    files.require_absent(spark, folder)
    files.make_dirs(spark, folder)
    storage = Storage(spark)
    root = files.qualify_path(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["content"]
            ):
                if {"", ".", ".."} & set(file_path.split("/")):
                    raise ValueError(f"{file_path!r} is not a plain relative path")
                with storage.created(
                    f"{root}/{file_path}", drafts=f"{root}.drafts"
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_path"])

    written_paths = archives.select("file_path", "content").mapInArrow(
        write_files, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()


def restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the `flight_lines` table to CSV files in a new directory and return its path."""
    folder = fresh_folder(spark, "csv")
    restore_lines(read_table(spark, data_dir, "flight_lines"), folder)
    return folder


def restore_archive_tree(spark: SparkSession, data_dir: str) -> str:
    """Restore the `flight_archives` table to a new download directory and return its path."""
    folder = fresh_folder(spark, "downloads")
    restore_archives(read_archives(spark, data_dir), folder)
    return folder


def restore_and_read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the `flight_archives` table to a new download directory and read it back."""
    return read_archive_tree(spark, restore_archive_tree(spark, data_dir))
