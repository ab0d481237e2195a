"""Folder operations built on the Hadoop FileSystem API, so they work on any storage Spark can write to.

This module tracks the folders created by the current process, including across renames, and
refuses to delete any others.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname, join
from uuid import uuid4

from pyspark.sql import SparkSession

STAGING_PREFIX = "_staging-"

_made: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    create_folder(spark, dirname(target) or ".")
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
    if is_owned_by_process(source) and not is_owned_by_process(target):
        _made.add(target)
    _untrack_folder(spark, source)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the file and folder names directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, path: str, name: str) -> list[str]:
    """List the values of the ``name=value`` partitions directly under ``path``, which need not exist."""
    return [
        child.partition("=")[2]
        for child in list_children(spark, path)
        if child.startswith(f"{name}=")
    ]


def create_temporary(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    path = _create_owned_folder(spark, parent, "tallyhouse-scratch-")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path under ``parent`` that is hidden from readers of ``parent``.

    The caller writes there and renames completed output into place. Anything left is deleted on exit.
    """
    staging_folder = _create_owned_folder(spark, parent, STAGING_PREFIX)
    try:
        yield join(staging_folder, "rows")
    finally:
        remove_owned_folder(spark, staging_folder)


def is_owned_by_process(path: str) -> bool:
    """Return whether this process created ``path`` or one of its ancestors."""
    while path not in _made and dirname(path) != path:
        path = dirname(path)
    return path in _made


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively, raising ``PermissionError`` if this process did not create it."""
    if not is_owned_by_process(path):
        raise PermissionError(f"{path} was not made by this run")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    _untrack_folder(spark, path)


def _create_owned_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    path = join(parent, prefix + uuid4().hex)
    create_folder(spark, path)
    _made.add(path)
    return path


def _untrack_folder(spark: SparkSession, path: str) -> None:
    for stale_path in [
        tracked
        for tracked in list(_made)
        if tracked == path or tracked.startswith(f"{path}/")
    ]:
        _made.discard(stale_path)
        fs, hadoop_path = _resolve_hadoop_path(spark, stale_path)
        fs.cancelDeleteOnExit(hadoop_path)
