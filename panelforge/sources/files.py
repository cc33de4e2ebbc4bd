"""Hadoop FileSystem helpers that work on any storage Spark supports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto a folder. Supports both URIs and local paths."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether the path is the folder or a descendant of it, after qualifying both."""
    return join(qualify_path(spark, path), "").startswith(
        join(qualify_path(spark, folder), "")
    )


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def _list_statuses(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted entry names matching a glob pattern; empty if the folder is missing."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder, pattern)
    )


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries matching a glob pattern without fetching each name from the JVM."""
    return len(_list_statuses(spark, folder, pattern))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path).close()


def write_temporary_table(df: DataFrame, path: str) -> Callable[[], None]:
    """Write a Parquet folder that survives a job failure, and return a callback that deletes it."""
    df.write.parquet(path, mode="overwrite")
    fs, hadoop_path = _resolve_path(df.sparkSession, path)
    return lambda: fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder, which must not already exist, and return a callback that deletes it.

    If the callback is never called, the folder is deleted when the application exits.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup
