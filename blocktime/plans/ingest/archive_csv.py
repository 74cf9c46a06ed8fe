"""Ingest zipped raw files into eleven-column CSV, with a manifest of every input file."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime import files
from blocktime.operators.prefix_sums import with_running_total
from blocktime.operators.skew import join_lookup
from blocktime.schema import FLIGHT_COLUMNS, RAW_LAYOUT, RawField
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.archives import DROPPED_ROW, FILE_ROW, FLIGHT_ROW, unpack
from blocktime.sources.flight_csv import mark_multiline, read_numbered_lines
from blocktime.sources.restore import restore_and_read_archives
from blocktime.sources.tree import list_tree
from blocktime.sources.zip_archive import USABLE
from blocktime.workspace import fresh_folder, materialize_with_metrics, run_concurrently

log = logging.getLogger(__name__)

# Output file name, formatted with the archive's index in a sorted walk of the download directory.
OUTPUT_NAME_FORMAT = "On_Time_Filtered_%04d.csv"


def _add_file_numbers(archives: DataFrame) -> DataFrame:
    """Add each file's index in a sorted directory walk and the corresponding output file name."""
    with_segments = archives.withColumn("segments", F.split("file_path", "/"))
    return with_running_total(
        with_segments, ["segments"], F.lit(1), "place"
    ).selectExpr(
        *archives.columns,
        "place - 1 AS walk_index",
        f"format_string('{OUTPUT_NAME_FORMAT}', place - 1) AS output_name",
    )


def _build_manifest(numbered: DataFrame, unpacked: DataFrame) -> DataFrame:
    """Build one manifest row per file. Skipped files keep their index, leaving gaps in the output numbering."""
    output_name_expr = f"if(status = '{USABLE}', output_name, NULL) AS output_name"
    file_results = numbered.join(unpacked.filter(FILE_ROW), "file_path")
    return file_results.selectExpr(
        "file_path", "walk_index", "status", output_name_expr, "kept", "rejected"
    )


def select_rejects(unpacked: DataFrame, condition: str = DROPPED_ROW) -> DataFrame:
    """Select the files and records matching `condition`, with their location, rejection reason and raw fields."""
    return unpacked.filter(condition).selectExpr(
        "file_path",
        "record_no",
        "status AS bad_reason",
        "field_count",
        "header_fields",
        "fields",
    )


def ingest_archives(
    archives: DataFrame,
    output_dir: str,
    layout: Sequence[RawField] = RAW_LAYOUT,
    by_header: bool = False,
    with_records: bool = False,
) -> DataFrame | None:
    """Extract the eleven flight columns from every record in the usable archives.

    `output_dir` must not exist and is published only when complete. It contains `csv/` with one headerless file per
    archive, `manifest/` with one row per file, and `rejects/` with the skipped files and short records. The task that
    unpacks an archive writes its CSV in record order; a bad archive does not affect the others. Fields are selected
    by position, or by header name if `by_header` is set. `with_records` also materializes and returns the records,
    with their archive path and record number.
    """
    spark = archives.sparkSession
    with files.published(spark, output_dir) as staging_dir:
        manifest, unpacked = _write_files(
            archives, f"{staging_dir}/csv", layout, by_header, with_records
        )
        run_concurrently(
            spark,
            [
                lambda: manifest.write.parquet(f"{staging_dir}/manifest"),
                lambda: select_rejects(unpacked).write.parquet(
                    f"{staging_dir}/rejects"
                ),
                lambda: _log_totals(unpacked),
            ],
        )
    return (
        unpacked.filter(FLIGHT_ROW).select("file_path", "record_no", *FLIGHT_COLUMNS)
        if with_records
        else None
    )


def filter_archives(
    archives: DataFrame, output_dir: str, layout: Sequence[RawField] = RAW_LAYOUT
) -> DataFrame:
    """Write numbered CSV files directly to `output_dir`, overwriting earlier ones, and return the manifest.

    The `_manifest` and `_rejects` tables go in the same directory. If the input has changed so that an earlier file
    is not overwritten, the stale file is left in place and the run fails to avoid double-counting its records.
    """
    spark = archives.sparkSession
    is_rerun = files.exists(spark, output_dir)
    manifest, unpacked = _write_files(archives, output_dir, layout)
    manifest_table, rejects_table = (
        VersionedTable(spark, f"{output_dir}/{name}")
        for name in ("_manifest", "_rejects")
    )
    run_concurrently(
        spark,
        [
            lambda: manifest_table.replace(manifest),
            lambda: rejects_table.replace(select_rejects(unpacked)),
            lambda: _log_totals(unpacked),
        ],
    )
    if is_rerun:
        outputs = list_tree(spark, output_dir).filter(
            F.col("file_path").like(OUTPUT_NAME_FORMAT.replace("%04d", "%"))
        )
        stale = outputs.selectExpr("file_path AS output_name").join(
            manifest_table.read(), "output_name", "left_anti"
        )
        n_stale, first_stale = stale.agg(F.count("*"), F.min("output_name")).first()
        if n_stale:
            raise FileExistsError(
                f"{output_dir} holds {n_stale} older files that its manifest lacks, such as {first_stale}"
            )
    return manifest_table.read()


def write_manifest(
    archives: DataFrame, output_dir: str, layout: Sequence[RawField] = RAW_LAYOUT
) -> DataFrame:
    """Write the manifest of the archives to a new directory without ingesting them."""
    spark = archives.sparkSession
    with files.published(spark, output_dir) as staging_dir:
        manifest = _build_manifest(
            _add_file_numbers(archives), unpack(archives, layout, sound_records=False)
        )
        manifest.write.parquet(staging_dir)
    return spark.read.schema(manifest.schema).parquet(output_dir)


def _write_files(
    archives: DataFrame,
    output_dir: str,
    layout: Sequence[RawField],
    by_header: bool = False,
    with_records: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Number the archives and unpack each to a CSV file. Return the manifest and the rows from `unpack`."""
    spark = archives.sparkSession
    numbered = _add_file_numbers(archives)
    files.make_dirs(spark, output_dir)
    targets = numbered.withColumn(
        "csv_path",
        F.concat(F.lit(f"{files.qualify_path(spark, output_dir)}/"), "output_name"),
    )
    unpacked, metrics = materialize_with_metrics(
        unpack(targets, layout, with_records, by_header),
        multiline=F.expr("count_if(lines_written > kept)"),
    )
    if metrics["multiline"]:
        mark_multiline(
            spark,
            output_dir,
            _build_manifest(numbered, unpacked.filter("lines_written > kept")).select(
                "output_name"
            ),
        )
    failed = unpacked.filter(f"{FILE_ROW} AND status != '{USABLE}'").selectExpr(
        "file_path", "true AS failed"
    )
    valid = (
        join_lookup(unpacked, failed, ["file_path"], "left")
        .filter(f"{FILE_ROW} OR failed IS NULL")
        .drop("failed")
    )
    return _build_manifest(numbered, unpacked), valid


def _log_totals(unpacked: DataFrame) -> None:
    totals = (
        unpacked.filter(FILE_ROW)
        .groupBy("status")
        .agg(F.count("*"), F.sum("kept"), F.sum("rejected"))
    )
    for status, n_files, n_kept, n_rejected in sorted(totals.collect()):
        log.info(
            "%s: %d files, %d records kept, %d short records dropped",
            status,
            n_files,
            n_kept,
            n_rejected,
        )


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the downloaded archives and extract the eleven flight columns from every record."""
    return ingest_archives(
        restore_and_read_archives(spark, data_dir),
        fresh_folder(spark, "ingest"),
        with_records=True,
    )


def archive_ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives, resolving columns by header name to tolerate schema drift."""
    archives = restore_and_read_archives(spark, data_dir)
    return ingest_archives(
        archives, fresh_folder(spark, "ingest"), by_header=True, with_records=True
    )


def archive_filtered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one numbered CSV per usable archive and read back its records. An empty file yields a row at position 0."""
    output_dir = fresh_folder(spark, "filtered")
    outputs = filter_archives(
        restore_and_read_archives(spark, data_dir), output_dir
    ).filter("output_name IS NOT NULL")
    records = read_numbered_lines(spark, output_dir).toDF(
        "output_name", "output_position", "record_text"
    )
    empty_files = outputs.filter("kept = 0").selectExpr(
        "file_path", "output_name", "0L AS output_position"
    )
    records_with_source = join_lookup(
        records, outputs.select("file_path", "output_name"), ["output_name"]
    )
    return empty_files.unionByName(records_with_source, allowMissingColumns=True)


def archive_ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every downloaded file with its walk index, status, output name and record counts."""
    return write_manifest(
        restore_and_read_archives(spark, data_dir), fresh_folder(spark, "manifest")
    )
