"""Scratch storage for jobs: the cluster's shared directory, and lineage truncation that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from blocktime import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Cap the row group size so one task's output, such as the records of a huge archive, can be read in parallel.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.row.count.limit": 250_000}

# Paths of the intermediate tables that this process has materialized and not yet dropped.
_materialized_paths: dict[DataFrame, str] = {}
# Tables materialized in the innermost `discarding_steps` scope. Jobs in other threads have their own scopes.
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("steps")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which must be configured unless the session is local.

    A local session falls back to a new temporary directory that is removed on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="blocktime-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/blocktime/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back, so they are computed only once.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = files.new_temp_path(f"{get_shared_folder(spark)}/blocktime/step-")
    try:
        rows.write.options(**_SPLITTABLE_WRITE_OPTIONS).parquet(path)
    except Exception:
        files.remove_temp_path(spark, path)
        raise
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _scoped_tables.get([]).append(materialized_df)
    return materialized_df


def reopen_in_session(table: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a table returned by `materialize` in another session."""
    return spark.read.schema(table.schema).parquet(_materialized_paths[table])


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Use instead of `materialize` when row order matters or Parquet may not support the schema."""
    shared_dir = get_shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        files.remove_temp_path(table.sparkSession, _materialized_paths.pop(table))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(column.alias(name) for name, column in metrics.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, drop all tables materialized inside the block. Results must be consumed before it ends."""
    tables: list[DataFrame] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in filter(
            None, (_materialized_paths.pop(table, None) for table in tables)
        ):
            files.remove_temp_path(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent jobs concurrently, so small jobs can use otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
