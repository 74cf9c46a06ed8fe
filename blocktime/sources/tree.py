"""Recursive file listing, distributed across executors.

Spark's built-in file sources skip empty files and names starting with `_` or `.`, and fail on names with colons. This
listing includes every regular file and is built as a DataFrame, so paths are never collected in a single process.
"""

from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blocktime import files
from blocktime.sources.storage import Storage
from blocktime.tuning import repartition_without_coalescing
from blocktime.workspace import materialize

# A single task lists this many directories breadth-first. The remaining ones are distributed across all tasks.
TOP_FOLDERS = 64

_ENTRIES_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("is_file", pa.bool_()),
    ]
)
_BATCH_ROWS = 10_000


def list_tree(
    spark: SparkSession, folder: str, top_folders: int = TOP_FOLDERS
) -> DataFrame:
    """Return a snapshot of all files under `folder`: relative `file_path`, `modified_at` and qualified `location`."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"no folder at {folder}")
    storage, folder = (
        Storage(spark),
        files.qualify_path(spark, folder).rstrip("/") + "/",
    )

    def iter_entries(
        batches: Iterator[pa.RecordBatch], max_dirs: float
    ) -> Iterator[tuple]:
        filesystem, root = storage.locate(folder)
        pending_dirs = deque(
            path for batch in batches for path in batch["file_path"].to_pylist()
        )
        while pending_dirs and max_dirs > 0:
            parent = pending_dirs.popleft()
            max_dirs = max_dirs - 1
            for entry in filesystem.get_file_info(FileSelector(root + parent)):
                if entry.type == FileType.Directory:
                    pending_dirs.append(f"{parent}{entry.base_name}/")
                elif entry.is_file:
                    yield parent + entry.base_name, entry.mtime, True
        yield from ((path, None, False) for path in pending_dirs)

    def walk(
        batches: Iterator[pa.RecordBatch], max_dirs: float = float("inf")
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_entries(batches, max_dirs), _BATCH_ROWS):
            yield pa.record_batch(list(zip(*rows)), schema=_ENTRIES_SCHEMA)

    schema = from_arrow_schema(_ENTRIES_SCHEMA)
    root_df = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    entries = materialize(
        root_df.mapInArrow(partial(walk, max_dirs=top_folders), schema)
    )
    if not (unvisited_dirs := entries.where("NOT is_file")).isEmpty():
        entries = entries.unionByName(
            materialize(
                repartition_without_coalescing(unvisited_dirs, "file_path").mapInArrow(
                    walk, schema
                )
            )
        )
    location = F.concat(F.lit(folder), "file_path").alias("location")
    return entries.where("is_file").select("file_path", "modified_at", location)
