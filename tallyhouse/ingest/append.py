"""Append-only datasets with one partition per delivered chunk."""

import logging
from collections.abc import Sequence
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.ingest.chunks import get_accepted_rows, get_rejected_rows
from tallyhouse.ingest.compaction import MonthlyOrderStore, compute_monthly_stats
from tallyhouse.sources import folders, retention
from tallyhouse.sources.schemas import ORDERS, conform_to_schema
from tallyhouse.sources.sinks import publish, write_parquet

logger = logging.getLogger(__name__)


def append_deliveries(
    df: DataFrame, path: str, elsewhere: Sequence[str] = ()
) -> list[int]:
    """Append a partition for each ``delivery`` not already in ``path`` or ``elsewhere``; return their IDs.

    A single Spark job writes all new deliveries to staging. They are then renamed into place one at
    a time in ascending order, so each partition directory doubles as its own commit marker.
    """
    spark = df.sparkSession
    committed_ids = [
        *folders.list_partition_values(spark, path, "delivery"),
        *elsewhere,
    ]
    with folders.staging(spark, path) as staging_path:
        write_parquet(
            df.filter(~col("delivery").cast("string").isin(committed_ids)),
            staging_path,
            "delivery",
        )
        new_ids = sorted(
            map(int, folders.list_partition_values(spark, staging_path, "delivery"))
        )
        for delivery_id in new_ids:
            folders.rename(
                spark,
                join(staging_path, f"delivery={delivery_id}"),
                join(path, f"delivery={delivery_id}"),
            )
    return new_ids


def quarantine_rejects(chunks: DataFrame, folder: str) -> None:
    """Idempotently append each chunk's rejected rows to the ``quarantine`` dataset under ``folder``."""
    path = join(folder, "quarantine")
    affected_chunks = append_deliveries(
        get_rejected_rows(chunks).withColumn("delivery", col("chunk_no")), path
    )
    if affected_chunks:
        logger.warning(
            "chunks %s hold rows that do not fit the order schema; see %s",
            affected_chunks,
            path,
        )


class OrderLog:
    """Append-only log of all ingested order rows, including duplicates, stored under ``folder``.

    Deliveries are appended to the ``orders`` dataset. Compaction merges them into ``months``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._path = join(folder, "orders")
        self._datasets = [self._path, join(folder, "months")]
        self.months = MonthlyOrderStore(spark, join(folder, "months"))

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the log with the existing orders, unless it is already initialized."""
        if "initial" not in [*self._deliveries(), *self.months.absorbed()]:
            publish(conform_to_schema(orders, ORDERS), self._delivery("initial"))

    def append(self, chunks: DataFrame) -> list[int]:
        """Append valid rows from new chunks, quarantine invalid ones, and return the appended chunk numbers."""
        quarantine_rejects(chunks, self._folder)
        accepted_rows = get_accepted_rows(chunks).withColumnRenamed(
            "chunk_no", "delivery"
        )
        return append_deliveries(
            accepted_rows, self._path, elsewhere=self.months.absorbed()
        )

    def read(self) -> DataFrame:
        """Read all stored rows, both compacted and uncompacted."""
        return self._rows_of(self._loose()).unionByName(self.months.read())

    def compact(self) -> None:
        """Merge uncompacted deliveries into monthly partitions, rewriting only the affected months."""
        if uncompacted := self._loose():
            self.months.absorb(self._rows_of(uncompacted), uncompacted)

    def stale(self) -> list[str]:
        """List stale folders: compacted deliveries, superseded monthly partitions and incomplete output."""
        compacted_paths = [
            self._delivery(name)
            for name in set(self._deliveries()).intersection(self.months.absorbed())
        ]
        incomplete_paths = [
            path
            for dataset in self._datasets
            for path in retention.find_stale_folders(self._spark, dataset)
        ]
        return sorted(compacted_paths + self.months.superseded() + incomplete_paths)

    def measure(self, ignored: list[str]) -> DataFrame:
        """Compute monthly row and file statistics, including stale data but excluding the ``ignored`` folders."""
        return compute_monthly_stats(self._spark, self._datasets, ignored)

    def _deliveries(self) -> list[str]:
        return folders.list_partition_values(self._spark, self._path, "delivery")

    def _loose(self) -> list[str]:
        return sorted(set(self._deliveries()).difference(self.months.absorbed()))

    def _delivery(self, name: str) -> str:
        return join(self._path, f"delivery={name}")

    def _rows_of(self, deliveries: list[str]) -> DataFrame:
        return self._spark.read.schema(ORDERS).parquet(*map(self._delivery, deliveries))
