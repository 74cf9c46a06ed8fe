"""Compact the small files left by incremental loads into fewer large, sorted files."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from blocktime.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)

FILE_ROWS = 1_000_000
# Cluster by origin so that a ranking filtered to a few origins only needs a few files.
RANKING_ORDER = ("origin", "flightdate")


@dataclass(frozen=True)
class CompactionReport:
    """File and row counts before and after compaction for one partition, identified by its values as JSON."""

    partition: str
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def compact(
    spark: SparkSession,
    table_path: str,
    sort_cols: Sequence[str] = RANKING_ORDER,
    file_rows: int = FILE_ROWS,
) -> list[CompactionReport]:
    """Rewrite the partitions of a versioned table that need compaction, leaving the data unchanged.

    A partition of n rows is compact if it has at most 1 + 2n / `file_rows` files, each holding a contiguous range of
    `sort_cols` and at most `file_rows` rows. Equal keys can be split, so a hot key is written by multiple tasks.
    The new files are committed atomically; an interrupted compaction changes nothing and is safe to retry.
    """
    partition_by = VersionedTable(spark, table_path).version().partition_by
    table = VersionedTable(spark, table_path, partition_by, sort_cols, file_rows)
    df = table.read()
    partition = _partition_name(table)
    tiebreaker = F.xxhash64(*df.columns)
    stats_before = stats_after = _get_partition_stats(table, sort_cols, file_rows)
    repartitioned_dfs = [
        df.filter(partition == name).repartitionByRange(
            math.ceil(stats.rows / file_rows), *sort_cols, tiebreaker
        )
        for name, stats in stats_before.items()
        if not stats.is_compact
    ]
    if repartitioned_dfs:
        table.replace_partitions(reduce(DataFrame.union, repartitioned_dfs))
        stats_after = _get_partition_stats(table, sort_cols, file_rows)
    reports = [
        CompactionReport(
            name,
            stats.files,
            stats.rows,
            stats_after[name].files,
            stats_after[name].rows,
        )
        for name, stats in sorted(stats_before.items())
    ]
    for report in reports:
        log.info("%s", report)
    return reports


def add_data_file_column(table: VersionedTable) -> DataFrame:
    """Read the table and add each row's source file as `data_file`."""
    return table.read().withColumn("data_file", F.input_file_name())


def _partition_name(table: VersionedTable) -> Column:
    return F.to_json(F.struct(*table.partition_by), {"ignoreNullFields": "false"})


def _get_file_stats(table: VersionedTable, sort_cols: Sequence[str]) -> DataFrame:
    """Return each file's row count (`rows`) and its minimum and maximum sort key (`first`, `last`).

    Spark sorts a task's entire input to compute the minimum of a struct, but needs no sort for a date or number. Rows
    are therefore pre-aggregated to the min and max of the last sort column: by default, two dates per file and origin.
    Nulls in that column are grouped separately because they sort first and `min` would ignore them.
    """
    *leading_cols, trailing_col = sort_cols or [F.lit(0)]
    file_cols = [*table.partition_by, "data_file"]

    def build_sort_key(bound_col: str) -> Column:
        return F.struct("leading", F.col(bound_col).alias("trailing"))

    return (
        add_data_file_column(table)
        .groupBy(
            *file_cols, F.struct(*leading_cols).alias("leading"), F.isnull(trailing_col)
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(trailing_col).alias("low"),
            F.max(trailing_col).alias("high"),
        )
        .groupBy(*file_cols)
        .agg(
            F.sum("rows").alias("rows"),
            F.min(build_sort_key("low")).alias("first"),
            F.max(build_sort_key("high")).alias("last"),
        )
    )


def _get_partition_stats(
    table: VersionedTable, sort_cols: Sequence[str], file_rows: int
) -> dict[str, Row]:
    """Return each partition's `files` and `rows` counts and `is_compact` flag. Only the sort columns are read."""
    window = Window.partitionBy("partition").orderBy("first", "last")
    stats = (
        _get_file_stats(table, sort_cols)
        .withColumn("partition", _partition_name(table))
        .withColumn(
            "is_faulty",
            (F.col("rows") > file_rows) | (F.col("first") < F.lag("last").over(window)),
        )
        .groupBy("partition")
        .agg(
            F.count("*").alias("files"),
            F.sum("rows").alias("rows"),
            F.count_if("is_faulty").alias("faulty"),
        )
        .withColumn(
            "is_compact",
            F.expr(f"faulty = 0 AND (files - 1) * {file_rows:d} <= 2 * rows"),
        )
    )
    return {row.partition: row for row in stats.collect()}
