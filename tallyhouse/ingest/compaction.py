"""Compact orders into monthly partitions, each with a few files of bounded row count."""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from math import ceil
from posixpath import join

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    monotonically_increasing_id,
    pmod,
    row_number,
)

from tallyhouse.functions.dates import format_year_month, month_of
from tallyhouse.operators.grouping import repartition_by_key
from tallyhouse.sources import folders
from tallyhouse.sources.schemas import ORDERS
from tallyhouse.sources.sinks import MAX_ROWS_PER_FILE, write_parquet
from tallyhouse.sources.versioned import PartitionOverwriteTable, partition_by_month

# Rows are assigned to files by hash, so leave headroom for uneven distribution.
_ROWS_PER_FILE = MAX_ROWS_PER_FILE * 9 // 10


class MonthlyOrderStore(PartitionOverwriteTable):
    """Orders partitioned by month. Each version commits its data and source delivery names in a single rename."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ORDERS, partition_by_month("order_date"))

    def absorbed(self) -> list[str]:
        """List the deliveries already compacted into the table."""
        names_by_version = (
            folders.list_partition_values(
                self._spark, self._folder(version), "absorbed"
            )
            for version in self.versions()
        )
        return [name for names in names_by_version for name in names]

    def absorb(self, rows: DataFrame, deliveries: list[str]) -> None:
        """Merge ``rows`` from the given deliveries, rewriting only the affected monthly partitions."""
        incoming_counts = self._rows_per_part(rows)
        existing = self.read(incoming_counts.keys())
        merged = existing.unionByName(rows).withColumn("part", self._part)
        repartitioned = _repartition_by_file(
            merged, incoming_counts + self._rows_per_part(existing)
        )
        with folders.staging(self._spark, self._path) as staging_path:
            write_parquet(repartitioned, staging_path, "part")
            for name in deliveries:
                folders.create_folder(
                    self._spark, join(staging_path, f"absorbed={name}")
                )
            folders.rename(
                self._spark,
                staging_path,
                self._folder(max(self.versions(), default=-1) + 1),
            )

    def _rows_per_part(self, rows: DataFrame) -> Counter[str]:
        # Safe to collect: the result has only one row per month.
        return Counter(dict(rows.groupBy(self._part).count().collect()))


def _repartition_by_file(
    rows: DataFrame, rows_per_partition: Mapping[str, int]
) -> DataFrame:
    """Repartition to one task per output file, since each task sorts all the rows it writes."""
    file_counts = [
        ceil(count / _ROWS_PER_FILE) for count in rows_per_partition.values()
    ]
    layout = pa.table(
        {
            "part": list(rows_per_partition),
            "files": file_counts,
            "first_file": [0, *accumulate(file_counts)][:-1],
        }
    )
    layout_df = broadcast(
        rows.sparkSession.createDataFrame(
            layout, "part string, files int, first_file int"
        )
    )
    # Hashing the scan position spreads even duplicate orders across files, and is stable across task retries.
    file_id = col("first_file") + pmod(
        F.hash(monotonically_increasing_id()), col("files")
    )
    with_file_id = rows.join(layout_df, "part").select(
        *rows.columns, file_id.alias("file")
    )
    return with_file_id.repartitionById(max(sum(file_counts), 1), "file").drop("file")


def compute_monthly_stats(
    spark: SparkSession, paths: list[str], ignored: list[str]
) -> DataFrame:
    """Compute monthly row and file statistics recursively under ``paths``, excluding the ``ignored`` folders."""
    orders = spark.read.schema(ORDERS).parquet(
        *_exclude_paths(spark, paths, ignored), recursiveFileLookup=True
    )
    rows = orders.select(
        "*", "_metadata.file_path", month_of("order_date").alias("month")
    )
    totals = rows.groupBy("month").agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("units_sold"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        count_distinct("file_path").alias("data_files"),
    )
    distinct_counts = _count_distinct_orders(rows).withColumnRenamed(
        "month", "of_month"
    )
    return totals.join(
        distinct_counts, col("month").eqNullSafe(col("of_month"))
    ).select(
        format_year_month("month").alias("year_month"),
        "row_count",
        "distinct_orders",
        "units_sold",
        "first_order",
        "last_order",
        "data_files",
    )


def _count_distinct_orders(rows: DataFrame) -> DataFrame:
    """Count distinct order IDs per month. Sorting uses less memory than the hash tables of ``count_distinct``."""
    order_ids = repartition_by_key(
        rows.select("order_id", "month"), "order_id", rows.count()
    )
    numbered = order_ids.withColumn(
        "copy",
        row_number().over(Window.partitionBy("order_id", "month").orderBy("month")),
    )
    return numbered.groupBy("month").agg(
        expr("count_if(copy = 1 AND order_id IS NOT NULL)").alias("distinct_orders")
    )


def _exclude_paths(
    spark: SparkSession, paths: list[str], ignored: list[str]
) -> Iterator[str]:
    for path in paths:
        if any(ignored_path.startswith(f"{path}/") for ignored_path in ignored):
            yield from _exclude_paths(
                spark,
                [join(path, name) for name in folders.list_children(spark, path)],
                ignored,
            )
        elif path not in ignored and folders.exists(spark, path):
            yield path
