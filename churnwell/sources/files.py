"""File system operations that Spark has no API for, on any Hadoop-compatible storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

from churnwell.errors import ConfigurationError, SourceError

STAGING = "_staging"

# By default, a file stream ignores files more than a week older than the latest file it has seen.
ANY_AGE = {"maxFileAge": "3650000d"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def require_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching ``pattern``, glob-escaped for a Spark reader. Raise if nothing matches."""
    paths = glob_paths(spark, pattern)
    if not paths:
        raise SourceError(f"no such file or folder: {pattern}")
    return [escape_glob(path) for path in paths]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decode_file_path(uri: Column) -> Column:
    """Decode a percent-encoded path from ``_metadata.file_path``."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise SourceError(f"cannot move {source} to {target}")


def mark_managed_output(spark: SparkSession, path: str) -> None:
    """Create a marker file next to ``path`` identifying it as a churnwell output that may be overwritten.

    Raise if an unmarked path already contains data, so a mistyped argument cannot cause data loss.
    """
    fs, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, path))
    _, marker_path = _get_fs_and_path(
        spark,
        f"{hadoop_path.getParent().toString()}/.{hadoop_path.getName()}.churnwell",
    )
    if not fs.exists(marker_path):
        if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
            raise ConfigurationError(
                f"will not replace {path}, which churnwell did not write"
            )
        fs.create(marker_path).close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging directory under ``parent``.

    The directory and its contents are deleted on success. On error they are kept so a rerun can resume from them.
    """
    staging_dir = f"{parent}/{STAGING}/run-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
