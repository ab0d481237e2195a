"""Upserts into a table that holds the latest version of each order."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc_nulls_last, lit, row_number, stack, struct
from pyspark.sql.types import StructType

from tallyhouse.ingest.append import quarantine_rejects
from tallyhouse.ingest.chunks import get_accepted_rows
from tallyhouse.operators.grouping import repartition_by_key
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.sources.corrected import ChangelogTable, apply_changelog
from tallyhouse.sources.schemas import ORDERS, conform_to_schema
from tallyhouse.sources.scratch import materialize, delete_materialized

# ``source_chunk`` is the chunk that an order version came from, or null for a base order.
ORDER_VERSION_SCHEMA = StructType(list(ORDERS)).add("source_chunk", "integer")

_VALUE_COLUMNS = [name for name in ORDER_VERSION_SCHEMA.names if name != "order_id"]


def to_base_versions(orders: DataFrame) -> DataFrame:
    """Convert existing orders to base versions, which any chunk supersedes."""
    return conform_to_schema(
        orders.withColumn("source_chunk", lit(None)), ORDER_VERSION_SCHEMA
    )


def get_latest_chunk_orders(chunks: DataFrame) -> DataFrame:
    """Return the latest valid version of each order in ``chunks``."""
    return _get_latest_versions(_to_chunk_versions(chunks), "version").select(
        "order_id", "version.*"
    )


def get_latest_orders(orders: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute the latest version of each order from scratch, without a stored table."""
    versions = to_base_versions(orders).unionByName(_to_chunk_versions(chunks))
    return _get_latest_versions(
        repartition_by_key(versions, "order_id", versions.count()), "version"
    ).select("order_id", "version.*")


def compute_order_changes(existing_versions: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute the changelog rows that result from applying ``chunks`` to ``existing_versions``.

    ``existing_versions`` must cover at least the existing orders in ``chunks`` and may contain duplicates.
    For each order with a newer version in the chunks, emit that version with ``sign`` 1 and the
    superseded version, if any, with ``sign`` -1. Previously applied chunks produce no rows.
    """
    incoming = _get_latest_versions(_to_chunk_versions(chunks), "new")
    current = _get_latest_versions(existing_versions, "old")
    return (
        incoming.join(current, "order_id", "left")
        .filter("old.source_chunk IS NULL OR old.source_chunk < new.source_chunk")
        .select(
            "order_id",
            stack(lit(2), lit(1), "new", lit(-1), "old").alias("sign", "version"),
        )
        .filter("version IS NOT NULL")
        .select("order_id", "version.*", "sign")
    )


def _to_chunk_versions(chunks: DataFrame) -> DataFrame:
    return get_accepted_rows(chunks).withColumnRenamed("chunk_no", "source_chunk")


def _get_latest_versions(versions: DataFrame, struct_name: str) -> DataFrame:
    """Return one row per order from its highest-numbered chunk. Ties are duplicates, so need no tiebreaker."""
    newest_first = Window.partitionBy("order_id").orderBy(
        desc_nulls_last("source_chunk")
    )
    ranked = versions.withColumn("rank", row_number().over(newest_first))
    return ranked.filter("rank = 1").select(
        "order_id", struct(*_VALUE_COLUMNS).alias(struct_name)
    )


class OrderTable:
    """A table with one row per order, stored under ``folder``.

    The highest-numbered chunk takes precedence, so chunks may be redelivered or arrive out of order.
    A merge shuffles and writes only the orders that appear in its chunks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.table = ChangelogTable(
            spark, join(folder, "orders"), ORDER_VERSION_SCHEMA, "order_id"
        )

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table with the deduplicated ``orders``, unless it is already initialized."""
        self.table.correct(
            0, to_base_versions(orders).distinct().withColumn("sign", lit(1))
        )

    def merge(
        self, chunks: DataFrame, existing_versions: DataFrame | None = None
    ) -> None:
        """Merge all ``chunks`` at once. Pass their orders' current rows as ``existing_versions`` to skip the lookup."""
        quarantine_rejects(chunks, self._folder)
        if existing_versions is None:
            existing_versions = self.table.read(near=BloomFilter(chunks, "order_id"))
        changes = materialize(compute_order_changes(existing_versions, chunks))
        if not changes.isEmpty():
            self.table.correct(self.table.next_version(), changes)
        delete_materialized(changes)

    def upsert(self, orders: DataFrame, chunks: DataFrame) -> DataFrame:
        """Initialize from ``orders``, merge ``chunks`` and return the latest version of each order.

        The initial load materializes the rows that match the Bloom filter, so its result avoids a second lookup.
        Later runs write only changes and skip this step, as the number of false positives grows with the table.
        """
        if self.table.next_version() > 0:
            self.merge(chunks)
            return self.read()
        self.start_from(orders)
        bloom_filter = BloomFilter(chunks, "order_id")
        unaffected = bloom_filter.others(self.read())
        candidates = materialize(self.table.read(near=bloom_filter))
        self.merge(chunks, candidates)
        return unaffected.unionByName(
            apply_changelog(candidates, self.table.log.read(after=0))
        )

    def read(self) -> DataFrame:
        """Return the latest version of each order."""
        if self.table.next_version() == 1 and self.table.log.has(0):
            # Only the initial load exists, so there are no retractions to apply.
            return self.table.log.read(0).drop("sign")
        return self.table.read()
