"""File and path utilities for any Hadoop file system available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    return "/".join([str(base_path).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as required by the catalog."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_children(spark: SparkSession, parent: str) -> list[str]:
    """List the paths in ``parent``, sorted by name. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, join(parent, "*"))
    return sorted(
        join(parent, status.getPath().getName())
        for status in fs.globStatus(hadoop_path) or []
    )


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the directories in ``parent`` that have a ``_SUCCESS`` marker, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, join(parent, "*", "_SUCCESS"))
    markers = fs.globStatus(hadoop_path) or []
    return sorted(
        join(parent, marker.getPath().getParent().getName()) for marker in markers
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, raising if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``."""
    return join(parent, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def working_folder(
    spark: SparkSession, parent: str, label: str, *, keep_on_failure: bool = False
) -> Iterator[str]:
    """Yield a temporary directory path under ``parent`` and delete the directory on exit.

    With ``keep_on_failure``, the directory is preserved if the block raises.
    """
    path = make_unique_path(parent, label)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    succeeded = False
    try:
        yield path
        succeeded = True
    finally:
        if succeeded or not keep_on_failure:
            fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
