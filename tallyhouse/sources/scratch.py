"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from posixpath import join
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import default_setting
from tallyhouse.sources import folders

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session in a single process may leave it unset. It then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if given, otherwise a unique path under the shared checkpoint folder."""
    return output_folder or join(
        shared_folder(spark), f"tallyhouse-output-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them.

    This truncates the lineage and survives executor loss, so upstream shuffle files are cleaned up.
    It also allows column pruning and gives the optimizer accurate size statistics. The files remain until
    ``delete_materialized`` is called or the enclosing ``scratch_scope`` or application ends.
    """
    return _store(rows, _scratch_scope.get())


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables it materialized."""
    outer_scope = _scratch_scope.get()
    with scratch_scope(spark):
        return _store(compute(), outer_scope)


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        folders.remove_owned_folder(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized tables on exit, so long-running applications do not accumulate files."""
    with folders.staging(spark, shared_folder(spark)) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def _store(rows: DataFrame, scope: str | None) -> DataFrame:
    spark = rows.sparkSession
    folder = folders.create_temporary(spark, scope or shared_folder(spark))
    with default_setting(spark, _SHUFFLE_CLEANUP, "true"):
        rows.write.parquet(join(folder, "rows"))
    materialized = spark.read.schema(rows.schema).parquet(join(folder, "rows"))
    _materialized_paths[materialized] = folder
    return materialized


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)
