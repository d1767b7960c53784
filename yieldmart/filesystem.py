"""Hadoop FileSystem helpers for metadata operations on local, HDFS and object store paths."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and host of its file system."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _resolve(spark, source)
    if not fs.rename(source_path, _resolve(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_latest_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the most recently modified path matching a glob, or None if nothing matches."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    matches = [
        (status.getModificationTime(), status.getPath().toString())
        for status in statuses
    ]
    return max(matches)[1] if matches else None


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Load a small JSON document, such as a report."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing one. Dates and times are serialized as strings."""
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())


def commit_document(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON document atomically by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json_document(spark, temp_path, document)
    rename(spark, temp_path, path)


class ManagedDirectory:
    """A uniquely named directory that is owned by this run and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._system.deleteOnExit(self._location)
