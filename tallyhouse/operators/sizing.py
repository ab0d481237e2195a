"""Choosing shuffle partition counts and join strategies from the session configuration."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Roughly 1 MB of rows, below which adaptive query execution also coalesces shuffle partitions.
_MIN_ROWS_PER_TASK = 30_000

_BYTES_PER_FIELD = 8
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of partitions for a shuffle of ``df``."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(df: DataFrame, row_count: int) -> int:
    """Return a shuffle partition count sized for ``row_count`` rows, or the configured count if coalescing is off."""
    if (
        df.sparkSession.conf.get(
            "spark.sql.adaptive.coalescePartitions.enabled"
        ).lower()
        == "false"
    ):
        return get_shuffle_partitions(df)
    return max(1, min(get_shuffle_partitions(df), row_count // _MIN_ROWS_PER_TASK))


def choose_bounded_partition_count(
    df: DataFrame, row_count: int, max_rows_per_task: int
) -> int:
    """Like ``choose_partition_count``, but exceed the configured count if needed to respect ``max_rows_per_task``."""
    return max(
        choose_partition_count(df, row_count), -(-row_count // max_rows_per_task)
    )


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Whether ``rows`` stays within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    The size is the optimizer's, which follows the files of a stored table and is far too high after
    a join. A caller that knows an upper bound on the rows of a fixed-width table passes ``row_count``.
    """
    return _estimate_size_bytes(df, row_count) <= _get_broadcast_threshold(df)


def apply_join_hint(
    df: DataFrame, row_count: int | None = None, like: DataFrame | None = None
) -> DataFrame:
    """Hint the smaller side of a join with the cheapest strategy that is safe for its size.

    If ``df`` fits the broadcast threshold, a broadcast join avoids shuffling the other side. If its average
    shuffle partition fits, a shuffle hash join avoids sorting. Otherwise, Spark uses a sort-merge join.
    ``like`` is a similarly sized table with a more reliable size estimate.
    """
    size_bytes = _estimate_size_bytes(df if like is None else like, row_count)
    threshold = _get_broadcast_threshold(df)
    if size_bytes <= threshold:
        return broadcast(df)
    return (
        df.hint("shuffle_hash")
        if size_bytes // get_shuffle_partitions(df) <= threshold
        else df
    )


def _estimate_size_bytes(df: DataFrame, row_count: int | None) -> int:
    if row_count is not None:
        return row_count * len(df.columns) * _BYTES_PER_FIELD
    # This is the estimate that explain("cost") prints; PySpark has no public API that returns it.
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)
