"""Helpers for tuning partitioning and parallelism. None of them affect query results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 16
_MIN_LOOP_TASKS = 4
_LOOP_ROWS_PER_TASK = 500_000


def repartition_small_scan(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Scans with enough partitions are returned unchanged.

    The shuffle is worthwhile before expensive per-row work, such as extracting archives or splitting lines.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism, *keys)
        if 2 * scan_df.rdd.getNumPartitions() < parallelism
        else scan_df
    )


def repartition_without_coalescing(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by `keys` with an explicit partition count, so AQE cannot coalesce the partitions.

    AQE sizes partitions by shuffle bytes, which underestimate the work for replicated rows or paths to large files.
    """
    spark = rows.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(n_partitions, *keys)


def dealt_by_size(rows: DataFrame, task_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, targeting `task_rows` rows per partition so the partition count scales with the input.

    Triggers a count, so it is best used on a scan. Windows and aggregations over the keys need no further shuffle.
    """
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / task_rows),
    )
    return rows.repartition(n_partitions, *keys)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to about one task per core instead of one per directory, unless already configured."""
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(
            _LISTING_TASKS_SETTING,
            max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism),
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_loop_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Create a session for many short stages over a table of known size, where AQE only adds overhead.

    The new session inherits the configuration of `spark`, which is not modified.
    """
    n_partitions = max(_MIN_LOOP_TASKS, math.ceil(n_rows / _LOOP_ROWS_PER_TASK))
    target_conf = spark.conf.getAll | {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(n_partitions),
    }
    session = spark.newSession()
    # A builder can put application-level Spark core configs in a session, and those must be copied too.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for name, value in target_conf.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
