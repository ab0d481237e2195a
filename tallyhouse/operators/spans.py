"""Expand integer ranges into rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence

from tallyhouse.operators.sizing import get_shuffle_partitions

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 8_000_000


def generate_sequential_ids(
    spark: SparkSession, count: int, output_col: str
) -> DataFrame:
    """Generate IDs from 1 to ``count``, scaling the number of partitions with the row count."""
    if count < 0:
        raise ValueError(f"the number of rows must not be negative, got {count}")
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_TASK
    )
    num_partitions = max(parallelism, count // _MAX_ROWS_PER_TASK + 1)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(output_col)


def explode_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    longest: int | None = None,
    piece: int = 1_000_000,
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, stored in ``output_col``.

    Ranges longer than ``piece`` are split into chunks and repartitioned before being exploded, so a
    single row cannot give one task an unbounded amount of work. Finding these ranges requires a second
    scan of ``df``, which is skipped if ``longest``, a known upper bound on range length, rules them out.
    """
    ranges = df.withColumns(
        {"_first": start.cast("bigint"), "_last": end.cast("bigint")}
    )
    length = col("_last") - col("_first") + 1
    chunks = ranges.filter(length.between(1, piece))
    if longest is None or longest > piece:
        chunks = chunks.unionByName(
            ranges.filter(length > piece)
            .withColumn("_first", explode(sequence("_first", "_last", lit(piece))))
            .withColumn("_last", least("_last", col("_first") + (piece - 1)))
            .repartition(get_shuffle_partitions(df), *ranges.columns)
        )
    return chunks.select(
        *df.columns, explode(sequence("_first", "_last")).alias(output_col)
    )
