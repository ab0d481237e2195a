"""Two-stage sketch aggregation for low-cardinality grouping keys.

Each input task builds one sketch per group, and a plain aggregation sends all of a group's sketches to one
reducer. With a million input tasks, that reducer would read gigabytes, so sketches are merged in two stages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

# Distinct-count sketches use 2 ** 14 buckets, for a standard error of 0.8%.
SKETCH_BITS = 14

_SALT_BUCKETS = 256


def build_partial_sketches(
    df: DataFrame, keys: Sequence[str], *sketches: Column
) -> GroupedData:
    """Pre-aggregate each group into a fixed number of salt buckets, then regroup for the caller's final merge."""
    salted = df.withColumn("_lane", spark_partition_id() % _SALT_BUCKETS)
    return salted.groupBy(*keys, "_lane").agg(*sketches).groupBy(*keys)
