"""Data quality checks for raw archives: members, header layout, malformed records and unparsable values."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime import files
from blocktime.functions.csv_text import unparsable_value_exprs
from blocktime.plans.ingest.archive_csv import select_rejects
from blocktime.schema import RAW_LAYOUT, RawField
from blocktime.sources.archives import (
    INVALID_ROW,
    FLIGHT_ROW,
    read_headers,
    read_members,
    unpack,
)
from blocktime.sources.tables import read_archives
from blocktime.tuning import repartition_small_scan
from blocktime.workspace import fresh_folder, materialize

_MAX_FILES_IN_ERROR = 100


class LayoutError(ValueError):
    """Raised when archives do not have the expected columns at the positions the ingest reads.

    All affected archives are listed in the Parquet table at `report`.
    """

    def __init__(self, n_files: int, sample_paths: Sequence[str], report_path: str):
        super().__init__(
            f"{n_files} files, listed in {report_path}: unexpected column layout in {', '.join(sample_paths)}"
        )
        self.report = report_path


def list_archive_members(archives: DataFrame) -> DataFrame:
    """List the members of every intact zip. `unsafe_name` flags names that allow path traversal on extraction."""
    return read_members(archives).withColumn(
        "unsafe_name",
        F.expr(
            "startswith(member_name, '/') OR array_contains(split(member_name, '/'), '..')"
        ),
    )


def check_headers(
    archives: DataFrame, layout: Sequence[RawField] = RAW_LAYOUT, strict: bool = False
) -> DataFrame:
    """Validate each usable archive's header against `layout`, ignoring ASCII case.

    The ingest selects fields by position, so it would not detect shifted columns. With `strict`, any
    mismatch raises a `LayoutError` that names the files.
    """

    def position_if_mismatched(field: RawField) -> Column:
        actual_name = F.translate(
            F.get("header", field.position),
            string.ascii_uppercase,
            string.ascii_lowercase,
        )
        return F.when(~actual_name.eqNullSafe(field.header.lower()), field.position)

    header_checks = (
        read_headers(archives)
        .withColumn(
            "wrong", F.array_compact(F.array(*map(position_if_mismatched, layout)))
        )
        .selectExpr(
            "file_path",
            "size(header) AS header_fields",
            "size(wrong) AS mismatches",
            "array_min(wrong) AS first_bad_position",
            "nullif(get(header, array_min(wrong)), '') AS found_name",
        )
    )
    if strict:
        header_checks = materialize(header_checks)
        _require_no_mismatch(header_checks)
    return header_checks


def _require_no_mismatch(header_checks: DataFrame) -> None:
    mismatched = header_checks.filter("mismatches > 0")
    if n_files := mismatched.count():
        sample_paths = [
            row.file_path
            for row in mismatched.orderBy("file_path").take(_MAX_FILES_IN_ERROR)
        ]
        report_path = fresh_folder(header_checks.sparkSession, "drifted-headers")
        mismatched.write.parquet(report_path)
        raise LayoutError(
            n_files, sample_paths + ["..."] * (n_files > len(sample_paths)), report_path
        )


def quarantine_records(
    archives: DataFrame, output_dir: str, layout: Sequence[RawField] = RAW_LAYOUT
) -> DataFrame:
    """Write unusable files, short records and ragged records, with their raw fields, to a new directory."""
    spark = archives.sparkSession
    rejects = select_rejects(unpack(archives, layout, sound_records=False), INVALID_ROW)
    with files.published(spark, output_dir) as staging_dir:
        rejects.write.parquet(staging_dir)
    return spark.read.schema(rejects.schema).parquet(output_dir)


def count_unparsable_values(
    archives: DataFrame, layout: Sequence[RawField] = RAW_LAYOUT
) -> DataFrame:
    """Count the flight record values that would become null when cast, per archive and column.

    A few suggest data entry errors. A large share means the format or layout has changed.
    """
    unparsable_exprs = unparsable_value_exprs()
    error_positions = (
        unpack(archives, layout)
        .filter(FLIGHT_ROW)
        .selectExpr(
            "file_path",
            *(
                f"nvl2({expr}, record_no, NULL) AS {name}"
                for name, expr in unparsable_exprs.items()
            ),
        )
    )
    column_stats_sql = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS n_unparsable, min({name}) AS first_record_no)"
        for name in unparsable_exprs
    )
    return (
        error_positions.groupBy("file_path")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr(f"array({column_stats_sql}) AS findings"),
        )
        .selectExpr("file_path", "n_records", "inline(findings)")
        .filter("n_unparsable > 0")
        .select(
            "file_path", "column_name", "n_records", "n_unparsable", "first_record_no"
        )
    )


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archive members, flagging those the ingest reads and those with names that are unsafe to extract."""
    return list_archive_members(read_archives(spark, data_dir))


def archive_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between each usable archive's header and the expected layout."""
    return check_headers(read_archives(spark, data_dir))


def archive_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable archives and records with the wrong field count, returning each location and reason."""
    archives = repartition_small_scan(read_archives(spark, data_dir), "file_path")
    return quarantine_records(archives, fresh_folder(spark, "quarantine")).drop(
        "fields"
    )


def archive_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparsable value counts and the first affected record per archive and column."""
    return count_unparsable_values(
        repartition_small_scan(read_archives(spark, data_dir), "file_path")
    )
