"""Hadoop FileSystem helpers that work with any file system Spark is configured for."""

from __future__ import annotations

import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be written")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualify_path(spark: SparkSession, path: str, escaped: bool = False) -> str:
    """Return the fully qualified ``path``, as a percent-encoded URI if ``escaped`` is set."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    qualified_path = filesystem.makeQualified(hadoop_path)
    return (
        qualified_path.toUri().toASCIIString() if escaped else qualified_path.toString()
    )
