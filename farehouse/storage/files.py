"""File utilities for any Hadoop-compatible file system.

Deletion is restricted to paths created by the current process.
"""

from __future__ import annotations

import re
from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import SparkSession

from farehouse.errors import WriteConflict

_made_in_this_run: set[PurePosixPath] = set()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve(spark: SparkSession, path):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_glob_pattern(path: str) -> str:
    """Return a glob matching only this path, which a stream needs in order to read a single file."""
    parent, slash, name = re.sub(
        r"[][{}*?\\]", r"\\\g<0>", path.rstrip("/")
    ).rpartition("/")
    return parent + slash + "{" + name.replace(",", "\\,") + "}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_folder(
    spark: SparkSession, folder: str, only_folders: bool = False
) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    matching_entries = [
        entry for entry in entries if not only_folders or entry.isDirectory()
    ]
    return sorted(entry.getPath().getName() for entry in matching_entries)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve(spark, _get_jvm_class(spark, "java.net.URI")(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    fs, target_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, allocate_unique_path(path.rpartition("/")[0], ".draft-")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise WriteConflict(f"{path} was written by another job in the meantime")
    _made_in_this_run.add(PurePosixPath(path))


def rename_folder(spark: SparkSession, folder: str, path: str) -> None:
    """Rename a directory. The target path must not already exist."""
    fs, target_path = _resolve(spark, path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_resolve(spark, folder)[1], target_path):
        raise WriteConflict(f"{path} was written by another job in the meantime")


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time."""
    fs, hadoop_path = _resolve(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def allocate_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent`` and register it as owned by this run."""
    path = f"{parent.rstrip('/')}/{prefix}{uuid4().hex}"
    _made_in_this_run.add(PurePosixPath(path))
    return path


def is_owned_path(path: str) -> bool:
    """Return whether this run created the path or one of its parent directories."""
    posix_path = PurePosixPath(path)
    return ".." not in posix_path.parts and not _made_in_this_run.isdisjoint(
        [posix_path, *posix_path.parents]
    )


def delete_if_owned(spark: SparkSession, path: str, at_exit: bool = False) -> None:
    """Delete a path, immediately or on application exit, only if this run created it."""
    if is_owned_path(path):
        fs, hadoop_path = _resolve(spark, path)
        if at_exit:
            fs.deleteOnExit(hadoop_path)
        else:
            fs.delete(hadoop_path, True)
