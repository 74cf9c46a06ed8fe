"""File system access from executor tasks, using the Spark session's Hadoop configuration."""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_BUFFER_BYTES = 2**20
_HADOOP_PREFIX = "spark.hadoop."
_QUALIFIED_PATH = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
_S3_SCHEMES = ("s3", "s3a", "s3n")
# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


class StorageError(Exception):
    """A file system failure that does not imply the file is corrupt. The task must fail and be retried."""


def locate(
    path: str, hadoop_conf: Mapping[str, str] | None = None
) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it.

    Arrow accesses local files and S3 natively. All other schemes use their Hadoop connector through libhdfs.
    """
    scheme, host, fs_path = _QUALIFIED_PATH.fullmatch(path).groups("")
    hadoop_conf = dict(hadoop_conf or {})
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    if scheme in _S3_SCHEMES:
        options = {
            option: hadoop_conf[key]
            for key, option in _S3_OPTIONS.items()
            if key in hadoop_conf
        }
        return fs.S3FileSystem(**options), host + fs_path
    return (
        fs.HadoopFileSystem(
            "default",
            0,
            extra_conf=hadoop_conf | {"fs.defaultFS": f"{scheme}://{host}"},
        ),
        fs_path,
    )


class Storage:
    """File system client created on the driver and used in tasks. Each task connects once per file system."""

    def __init__(self, spark: SparkSession):
        self._settings = {
            key.removeprefix(_HADOOP_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith((_HADOOP_PREFIX, "fs."))
        }
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        fs_path = _QUALIFIED_PATH.fullmatch(path)[3]
        if (root := path.removesuffix(fs_path)) not in self._roots:
            self._roots[root] = locate(root, self._settings)
        filesystem, prefix = self._roots[root]
        return filesystem, prefix + fs_path

    @contextmanager
    def opened(self, path: str) -> Iterator[BinaryIO]:
        """Open a file as a seekable stream, keeping only a small buffer in memory."""
        filesystem, fs_path = self.locate(path)
        with filesystem.open_input_file(fs_path) as file:
            yield io.BufferedReader(_GuardedReader(file), _BUFFER_BYTES)

    @contextmanager
    def created(self, path: str, drafts: str | None = None) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing, then move it to `path` on success or delete it on failure.

        The temporary file is hidden and is created in `drafts` if given, otherwise next to `path`.
        It is left behind if the executor is lost.
        """
        filesystem, fs_path = self.locate(path)
        temp_path = f"{self.locate(drafts or posixpath.dirname(path))[1]}/.draft-{uuid.uuid4().hex}"
        for folder in {posixpath.dirname(fs_path), posixpath.dirname(temp_path)}:
            filesystem.create_dir(folder)
        stream = filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        )
        try:
            with stream:
                yield stream
        except BaseException:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, fs_path)


class _GuardedReader(io.RawIOBase):
    """Wraps read failures in `StorageError`, since decompressors also raise `OSError` for corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Seek to `offset`, clamping end-relative seeks to the start of the file as `io.BytesIO` does."""
        if whence == io.SEEK_END:
            offset = max(offset, -self._file.seek(0, whence))
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error
