"""File utilities for table storage, on any file system that Spark can write to.

Each run adds a random run tag to the names of files and directories that it may later delete.
Paths without the current run's tag are never deleted, regardless of the caller.
"""

import secrets
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"
_RUN_TAG = secrets.token_hex(8)


class StoredFile(NamedTuple):
    """A file's path, size in bytes and modification time."""

    path: str
    size: int
    modified: int


def name_of(location: str) -> str:
    """Return the base name of a path."""
    return location.rpartition("/")[2]


def parent_of(location: str) -> str:
    """Return the parent directory of a path."""
    return location.rpartition("/")[0]


def make_run_scoped_name(label: str) -> str:
    """Return a unique file or directory name that includes the current run's tag."""
    return f"{label}-{_RUN_TAG}-{secrets.token_hex(8)}"


def is_own(location: str) -> bool:
    """Return whether a path's base name has this run's tag, added by ``make_run_scoped_name``."""
    return _RUN_TAG in name_of(location)


def remove_own(spark: SparkSession, location: str) -> None:
    """Delete a file or directory created by this run. Raise ``PermissionError`` for any other."""
    if not is_own(location):
        raise PermissionError(f"{location} was not made by this run, so it stays.")
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.delete(path, True) and file_system.exists(path):
        raise OSError(f"Could not remove {location}.")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match a glob pattern, in descending name order."""
    return [status.getPath().toString() for status in _glob_reversed(spark, pattern)]


def glob_files(spark: SparkSession, pattern: str) -> list[StoredFile]:
    """Return file metadata for the paths that match a glob pattern, in descending name order."""
    return [
        StoredFile(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in _glob_reversed(spark, pattern)
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    temp_location = f"{parent_of(location)}/{make_run_scoped_name('_draft')}"
    file_system, path = _resolve_hadoop_path(spark, temp_location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_location, location)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. This is atomic on every storage backend."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write the commit marker that flags a directory as complete."""
    create_marker(spark, f"{folder}/{_COMMIT_MARKER}")


def iter_committed_folders(
    spark: SparkSession, parent: str, prefix: str = ""
) -> Iterator[str]:
    """Lazily check and yield committed directories under ``parent``, in descending name order."""
    for status in _glob_reversed(spark, f"{parent}/{prefix}*"):
        folder = status.getPath().toString()
        if glob_paths(spark, f"{folder}/{_COMMIT_MARKER}"):
            yield folder


def _glob_reversed(spark: SparkSession, pattern: str) -> Iterator:
    """Iterate over glob matches in descending name order, the reverse of Hadoop's order."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return reversed(file_system.globStatus(path) or ())


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
