"""Helpers for running Python functions on executors over size-bounded Arrow batches.

Spark's default batches of text reach 64 MB, and each task holds several copies off-heap. This module
lowers the session's batch size limit on first use, unless one is already configured.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep slices small: arrays derived from a text use tens of times as much memory as the text itself.
_SLICE_BYTES = 1 << 20
_ROWS_PER_BATCH = 512

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Per-worker cache that persists across tasks, and the output schema of the tasks it belongs to.
_kept: dict[tuple, Any] = {}
_cached_schema: list[pa.Schema] = []

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of slices of about ``slice_bytes``.

    ``func`` yields lists of output columns. Rows are never split, so a large row can exceed the slice size.
    """
    schema, arrow_schema = _prepare(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _init_task_cache(arrow_schema)
        for columns in func(
            batch_slice
            for batch in batches
            for batch_slice in _slice_batch(batch, slice_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but ``func`` maps each slice to output columns independently."""
    return map_partitions(df, lambda slices: map(func, slices), schema, slice_bytes)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound the group size."""
    schema, arrow_schema = _prepare(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def kept(loader: Callable, source: str | bytes) -> Any:
    """Return ``loader(source)``, cached on this worker until the arguments or the task's output schema change."""
    if (loader, source) not in _kept:
        _kept.clear()
        _kept[loader, source] = loader(source)
    return _kept[loader, source]


def iter_rows(slices: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``slices`` as tuples of Python values."""
    for batch_slice in slices:
        yield from zip(*(column.to_pylist() for column in batch_slice.columns))


def rows_to_columns(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Batch and transpose ``rows`` into the lists of columns that ``map_partitions`` expects."""
    rows = iter(rows)
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield list(zip(*batch))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _prepare(df: DataFrame, schema: StructType | str) -> tuple[StructType, pa.Schema]:
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    # On a cluster, the package is shipped with --py-files. In local mode, add it to the workers' PYTHONPATH.
    sc = df.sparkSession.sparkContext
    if sc.master.startswith("local"):
        existing_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            filter(None, [*existing_paths, str(Path(__file__).resolve().parents[2])])
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return schema, to_arrow_schema(schema)


def _init_task_cache(schema: pa.Schema) -> None:
    # Share the system allocator so that Arrow and NumPy can reuse each other's freed memory.
    pa.set_memory_pool(pa.system_memory_pool())
    if _cached_schema != [schema]:
        _kept.clear()
        _cached_schema[:] = [schema]


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // slice_bytes, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns or [[]] * len(schema), schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
