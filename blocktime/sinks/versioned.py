"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Each commit writes its rows to a new folder under `data/`, then publishes a manifest under
`_versions/` listing the folders that make up the table. Readers use the latest manifest.
Files are never overwritten or deleted, and applied batches are tracked to make replays
idempotent. Concurrent writers are not supported.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blocktime import files
from blocktime.operators.skew import null_safe_join_condition
from blocktime.tuning import limit_listing_parallelism

# A delivery name or a monotonically increasing streaming batch ID.
Batch = str | int

# Compact appended folders after this many appends, so that streaming writes do not accumulate small files.
APPENDS_PER_MERGE = 64

_WRITTEN, _MERGED = "write=w", "write=m"


@dataclass(frozen=True)
class Version:
    """The manifest of a table snapshot. Version 0 represents the table before its first write.

    `deliveries` lists only those added by this version. The next commit writes their markers under `_deliveries/`.
    """

    number: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    deliveries: list[str] = field(default_factory=list)
    last_stream_batch: int = -1


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    folder: str
    schema: StructType


class VersionedTable:
    """A versioned table at `path`. Partition columns, sort order and the row limit per file only matter to writers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_rows: int | None = None,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self._options = {"maxRecordsPerFile": file_rows} if file_rows else {}

    def version(self) -> Version:
        """Return the latest version. Version numbers are contiguous, so a binary search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        if is_missing(1):
            # Check again in case a writer made the first commit since the previous check.
            if files.glob(
                self.spark, f"{self.path}/_versions/[0-9]*.json"
            ) and is_missing(1):
                raise FileNotFoundError(
                    f"early files of {self.path}/_versions have been removed"
                )
            return Version()
        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return Version(
            **json.loads(files.read_text(self.spark, self._version_file(latest)))
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def has_applied(self, batch: Batch | None) -> bool:
        if isinstance(batch, int):
            return batch <= self.version().last_stream_batch
        if batch is None:
            return False
        return batch in self.version().deliveries or files.exists(
            self.spark, self._receipt(batch)
        )

    def read(self, fallback_schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later commits. With a schema, a missing table reads as empty."""
        version = self.version()
        if version.number == 0:
            if fallback_schema is None:
                raise FileNotFoundError(f"no table at {self.path}")
            return self._scan([], fallback_schema)
        return self._scan(version.folders, StructType.fromJson(version.schema))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in `df`, pruning all other partitions."""
        existing = self.read(df.schema)
        if not self.partition_by or not self.exists():
            return existing
        partition_key = F.to_json(F.struct(*self.partition_by))
        affected_partitions = (
            df.select(*self.partition_by).distinct().select(partition_key).collect()
        )
        return existing.filter(
            partition_key.isin([row[0] for row in affected_partitions])
        )

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with `df`."""
        if not self.has_applied(batch):
            staged = self.stage(df)
            self._publish(self.version(), staged, [staged.folder], batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df`, leaving existing rows unchanged."""
        if not self.has_applied(batch):
            self.commit(self.stage(df), batch)

    def replace_partitions(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if not self.partition_by:
            self.replace(df, batch)
        elif not self.has_applied(batch):
            staged = self.stage(df)
            base_version = self.version()
            self._require_same_layout(base_version, staged)
            new_folders = self._partition_folders(staged.folder)
            replaced_partitions = {folder.partition("/")[2] for folder in new_folders}
            existing_folders = [
                leaf
                for folder in base_version.folders
                for leaf in self._partition_folders(folder)
            ]
            retained_folders = [
                leaf
                for leaf in existing_folders
                if leaf.partition("/")[2] not in replaced_partitions
            ]
            self._publish(base_version, staged, retained_folders + new_folders, batch)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Upsert `df`, replacing existing rows that match on `keys`. The keys must determine the partition."""
        if self.exists():
            existing = self.read_partitions_of(df)
            df = df.unionByName(
                existing.join(
                    df, null_safe_join_condition(existing, df, keys), "left_anti"
                )
            )
        self.replace_partitions(df, batch)

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write `df` to a new folder that is not visible to readers until committed."""
        return StagedWrite(self._write(df, _WRITTEN), df.schema)

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self._scan([staged.folder], staged.schema)

    def commit(self, staged: StagedWrite, batch: Batch | None = None) -> None:
        """Commit a staged write as an append."""
        base_version = self.version()
        self._require_same_layout(base_version, staged)
        self._publish(
            base_version,
            staged,
            [*self._with_appends_merged(base_version), staged.folder],
            batch,
        )

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference. Delete them only when no reader or writer is active."""
        in_use = {folder.partition("/")[0] for folder in self.version().folders}
        return [
            path
            for path in files.glob(self.spark, f"{self.path}/data/*")
            if path.rpartition("/")[2] not in in_use
        ]

    def _write(self, df: DataFrame, prefix: str) -> str:
        folder = f"{prefix}{uuid.uuid4().hex}"
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.options(**self._options).partitionBy(*self.partition_by).parquet(
            f"{self.path}/data/{folder}"
        )
        return folder

    def _with_appends_merged(self, version: Version) -> list[str]:
        """Return the version's folders, compacting appends once they reach the threshold. No row is compacted twice."""
        appended = [folder for folder in version.folders if folder.startswith(_WRITTEN)]
        if len(appended) < APPENDS_PER_MERGE:
            return version.folders
        df = self._scan(appended, StructType.fromJson(version.schema)).hint(
            "rebalance", *self.partition_by
        )
        return [
            *(folder for folder in version.folders if folder.startswith(_MERGED)),
            self._write(df, _MERGED),
        ]

    def _scan(self, folders: list[str], schema: StructType | str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        limit_listing_parallelism(self.spark)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).select(*schema.names)

    def _partition_folders(self, folder: str) -> list[str]:
        if "/" in folder:
            return [folder]
        pattern = "/".join(
            [self.path, "data", folder, *(f"{name}=*" for name in self.partition_by)]
        )
        return [path[path.rindex(folder) :] for path in files.glob(self.spark, pattern)]

    def _require_same_layout(self, base_version: Version, staged: StagedWrite) -> None:
        if base_version.number == 0:
            return
        existing_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(base_version.schema)
        }
        staged_types = {f.name: f.dataType.simpleString() for f in staged.schema}
        if (existing_types, base_version.partition_by) != (
            staged_types,
            self.partition_by,
        ):
            raise ValueError(
                f"{self.path} holds {existing_types} partitioned by {base_version.partition_by}, "
                f"not {staged_types} partitioned by {self.partition_by}"
            )

    def _publish(
        self,
        base_version: Version,
        staged: StagedWrite,
        folders: list[str],
        batch: Batch | None,
    ) -> None:
        for delivery_name in base_version.deliveries:
            if not files.exists(self.spark, self._receipt(delivery_name)):
                files.write_text(
                    self.spark, self._receipt(delivery_name), delivery_name
                )
        new_version = Version(
            number=base_version.number + 1,
            schema=staged.schema.jsonValue(),
            partition_by=self.partition_by,
            folders=folders,
            deliveries=[batch] if isinstance(batch, str) else [],
            last_stream_batch=(
                batch if isinstance(batch, int) else base_version.last_stream_batch
            ),
        )
        files.write_text(
            self.spark,
            self._version_file(new_version.number),
            json.dumps(asdict(new_version)),
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:012d}.json"

    def _receipt(self, delivery_name: str) -> str:
        return f"{self.path}/_deliveries/{hashlib.sha256(delivery_name.encode()).hexdigest()}"
