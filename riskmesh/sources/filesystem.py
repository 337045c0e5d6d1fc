"""Hadoop file system helpers for operations other than reading and writing tables."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's relative path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, folder: str) -> Iterator[FileInfo]:
    """Recursively list all files under a folder, including hidden and empty files."""
    fs, dir_path = resolve_path(spark, folder)
    stack = [("", dir_path)] if fs.exists(dir_path) else []
    while stack:
        prefix, dir_path = stack.pop()
        for status in fs.listStatus(dir_path):
            child = status.getPath()
            if status.isDirectory():
                stack.append((f"{prefix}{child.getName()}/", child))
            else:
                yield FileInfo(
                    prefix + child.getName(),
                    status.getLen(),
                    status.getModificationTime(),
                )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path, which may be on another file system."""
    copy_args = *resolve_path(spark, source), *resolve_path(spark, target)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*copy_args, False, False, hadoop_conf)


def get_content_summary(spark: SparkSession, path: str) -> list[int] | None:
    """Return the file count and total bytes under a path, or None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    return [summary.getFileCount(), summary.getLength()]


def count_row_groups(spark: SparkSession, file_uri: str) -> int:
    """Return a Parquet file's row group count, which is its maximum read parallelism."""
    jvm = spark._jvm
    parquet = jvm.org.apache.parquet.hadoop
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_uri))
    file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        return reader.getRowGroups().size()


def is_empty_parquet(spark: SparkSession, file_uri: str) -> bool:
    """Return whether the file has a valid Parquet footer with no row groups."""
    try:
        return not count_row_groups(spark, file_uri)
    except Py4JJavaError:
        return False


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a committed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_data_files(
    spark: SparkSession, source: str, target: str, prefix: str = ""
) -> None:
    """Move staged Parquet files into a table, preserving the partition layout.

    `prefix` is prepended to file names to avoid collisions between files that a single write
    placed in different folders.
    """
    make_folder(spark, target)
    for name in list_dir(spark, source):
        if name.endswith(".parquet"):
            fs, source_path = resolve_path(spark, f"{source}/{name}")
            if not fs.rename(
                source_path, resolve_path(spark, f"{target}/{prefix}{name}")[1]
            ):
                raise OSError(f"could not move {name} from {source} to {target}")
        elif "=" in name:
            move_data_files(spark, f"{source}/{name}", f"{target}/{name}", prefix)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small metadata document as a single JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(document).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_json`."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def read_commit_marker(spark: SparkSession, path: str) -> dict:
    """Read a JSON commit marker, returning an empty dict if it is missing or truncated."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, json.JSONDecodeError):
        return {}
