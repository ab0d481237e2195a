"""Repartitioning for aggregations on high-cardinality keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from tallyhouse.operators.sizing import choose_bounded_partition_count

# Roughly 100 MB when sorting or hashing rows with a few numeric columns.
_ROWS_PER_TASK = 1_000_000
_SAMPLED_ROWS_PER_TASK = 200


def repartition_by_key(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition ``df`` by ``key`` into bounded-size partitions, for a duplicate-insensitive aggregation.

    By default, Spark partially aggregates each input split before the shuffle, which buffers the whole split
    and saves nothing if keys rarely repeat. Here only rows with hot keys are deduplicated before the shuffle.
    ``df`` is sampled to detect those keys, so it should be materialized.
    """
    num_partitions = choose_bounded_partition_count(df, row_count, _ROWS_PER_TASK)
    if num_partitions > 1:
        is_hot = _is_hot_key(df, key, max(row_count // num_partitions, 1))
        df = df.filter(~is_hot).unionByName(df.filter(is_hot).distinct())
    return df.repartition(num_partitions, key)


def _is_hot_key(df: DataFrame, key: str, rows_per_task: int) -> Column:
    """Return a predicate for keys, including null, that fill half a partition. Sampling error cannot affect results."""
    sample = df.select(key).sample(
        min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task), seed=0
    )
    hot_key_counts = (
        sample.groupBy(key).count().filter(col("count") > _SAMPLED_ROWS_PER_TASK // 2)
    )
    hot_keys = [value for value, _ in hot_key_counts.collect()]
    in_hot_keys = col(key).isin([value for value in hot_keys if value is not None])
    return when(isnull(key), None in hot_keys).otherwise(in_hot_keys)
