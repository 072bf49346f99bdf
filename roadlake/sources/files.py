"""Helpers for small control files (markers, manifests, reports) on any Hadoop-compatible file system."""

import json
from collections.abc import Collection
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def _list_statuses(spark: SparkSession, folder: str):
    """Return a folder's file system, entry statuses and entry names. Names are fetched from the JVM in bulk."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return fs, [], []
    statuses = fs.listStatus(hadoop_path)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return (
        fs,
        statuses,
        [path.rpartition("/")[2] for path in joined_paths.split("\0") if path],
    )


def list_entries(spark: SparkSession, folder: str) -> set[str]:
    """Return the entry names in a folder, or an empty set if it does not exist."""
    *_, names = _list_statuses(spark, folder)
    return set(names)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those Spark treats as hidden."""
    return sorted(
        name for name in list_entries(spark, folder) if not name.startswith(("_", "."))
    )


def _fingerprint(fs, status) -> tuple[int, ...]:
    if status.isFile():
        return status.getModificationTime(), 0, 1, status.getLen()
    summary = fs.getContentSummary(status.getPath())
    return (
        status.getModificationTime(),
        summary.getDirectoryCount(),
        summary.getFileCount(),
        summary.getLength(),
    )


def fingerprint(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Return (modification time, directory count, file count, size), used to detect replaced or added content."""
    fs, hadoop_path = locate(spark, path)
    return _fingerprint(fs, fs.getFileStatus(hadoop_path))


def fingerprints(
    spark: SparkSession, folder: str, names: Collection[str]
) -> dict[str, tuple[int, ...]]:
    """Return the ``fingerprint`` of each named entry that exists in the folder, using a single listing."""
    if not names:
        return {}
    fs, statuses, entry_names = _list_statuses(spark, folder)
    return {
        name: _fingerprint(fs, statuses[i])
        for i, name in enumerate(entry_names)
        if name in names
    }


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Only use this on paths created by the current run."""
    fs, hadoop_path = locate(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"could not remove {path}")


def _temp_path(path: str) -> str:
    folder, separator, _ = path.rstrip("/").rpartition("/")
    return f"{folder}{separator}_draft-{uuid4().hex}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the fully written ``draft`` to ``path``, which must not already exist."""
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(fs.makeQualified(hadoop_path).getParent())
    if not fs.rename(locate(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder to a new path without deleting the source."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *locate(spark, source),
        *locate(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file so that readers never see a partial write."""
    temp_path = _temp_path(path)
    fs, hadoop_path = locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
