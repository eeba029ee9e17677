"""File operations built on the Hadoop FileSystem API, so they work on any storage Spark can read.

The library only deletes paths from this process's :func:`unique_folder_path` and :func:`create` calls.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_own_paths: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, resolving a relative path against the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file; fail if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    _own_paths.add(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; fail if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def unique_folder_path(parent: str, label: str) -> str:
    """Generate a unique path under ``parent`` that this process owns and may later delete."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid4().hex[:16]}"
    _own_paths.add(folder)
    return folder


def remove_if_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder only if this process created it."""
    if path in _own_paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        deleted_paths = [p for p in tuple(_own_paths) if f"{p}/".startswith(f"{path}/")]
        _own_paths.difference_update(deleted_paths)


def new_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a new folder under ``parent`` that is deleted when the application exits."""
    folder = unique_folder_path(parent, label)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def unless_finished(spark: SparkSession, folder: str) -> Iterator[None]:
    """Create ``folder`` and delete it on application exit unless the ``with`` block completes.

    The path must come from :func:`unique_folder_path`.
    """
    if folder not in _own_paths:
        raise ValueError(f"{folder} was not made by this process")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    yield
    fs.cancelDeleteOnExit(hadoop_path)
