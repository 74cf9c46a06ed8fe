"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_temp_paths: set[str] = set()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_single_file_size(spark: SparkSession, pattern: str) -> int | None:
    """Return the size in bytes if `pattern` has exactly one match and it is a file, otherwise `None`."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return matches[0].getLen() if len(matches) == 1 and matches[0].isFile() else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match `pattern`, in sorted order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    with published(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def new_temp_path(prefix: str) -> str:
    """Register and return a temporary path with a random suffix. `remove_temp_path` accepts only these paths."""
    path = f"{prefix}{uuid.uuid4().hex}"
    _temp_paths.add(path)
    return path


def remove_temp_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path that this process obtained from `new_temp_path`."""
    if path not in _temp_paths:
        raise ValueError(f"{path} was not made by this process")
    _temp_paths.remove(path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def require_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def _hidden_sibling_prefix(spark: SparkSession, path: str) -> str:
    parent, name = posixpath.split(qualify_path(spark, path))
    return f"{parent}/.{name}."


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `path` when the block succeeds.

    A failed or interrupted job leaves nothing at `path`, so any existing output is complete.
    """
    require_absent(spark, path)
    staging_path = _hidden_sibling_prefix(spark, path) + uuid.uuid4().hex
    yield staging_path
    require_absent(spark, path)
    fs, source_path = _get_fs_and_path(spark, staging_path)
    if not fs.rename(source_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"cannot rename {staging_path} to {path}")


@contextmanager
def swapped_in(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory for a single Spark part file, then overwrite `path` with that file."""
    staging_dir = new_temp_path(_hidden_sibling_prefix(spark, path))
    yield staging_dir
    (part_file,) = glob(spark, f"{staging_dir}/part-*")
    fs, source_path = _get_fs_and_path(spark, part_file)
    rename_enum = _get_jvm_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_jvm_class(
        spark, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        source_path, _get_fs_and_path(spark, qualify_path(spark, path))[1], options
    )
    remove_temp_path(spark, staging_dir)
