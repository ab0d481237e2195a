"""Top-N queries, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. Only those rows are ranked in a single task."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Each task keeps only its local top ``n`` rows per group before the shuffle, so no task receives
    all of a very large group. Spark does this automatically up to a threshold on ``n``; above that,
    rows are pre-ranked within each input partition.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")

    def keep_top_n(candidates: DataFrame, *keys: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("position", position).filter(col("position") <= n)

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_origin", spark_partition_id())
        df = keep_top_n(with_partition_id, *group_by, "_origin").drop("_origin")
    return keep_top_n(df, *group_by)
