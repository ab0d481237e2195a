"""On-demand cleanup of stale output."""

import logging
from collections.abc import Iterable
from posixpath import join

from pyspark.sql import SparkSession

from tallyhouse.sources import folders
from tallyhouse.sources.sinks import BACKUP_FOLDER

logger = logging.getLogger(__name__)


def find_stale_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the backups and leftover staging folders directly under ``folder``. Assumes no job is writing to it."""
    backups = [
        join(folder, BACKUP_FOLDER, name)
        for name in folders.list_children(spark, join(folder, BACKUP_FOLDER))
    ]
    staged = [
        join(folder, name)
        for name in folders.list_children(spark, folder)
        if name.startswith(folders.STAGING_PREFIX)
    ]
    return backups + staged


def remove_stale_folders(spark: SparkSession, stale_paths: Iterable[str]) -> list[str]:
    """Delete the ``stale_paths`` created by this process and return the paths that were skipped.

    A folder's name does not prove ownership, so folders left by earlier processes are only reported,
    for the storage owner to delete.
    """
    skipped_paths = []
    for path in stale_paths:
        if folders.is_owned_by_process(path):
            folders.remove_owned_folder(spark, path)
        else:
            skipped_paths.append(path)
    if skipped_paths:
        logger.warning(
            "no longer needed, but not written by this run and so left in place: %s",
            ", ".join(skipped_paths),
        )
    return skipped_paths
