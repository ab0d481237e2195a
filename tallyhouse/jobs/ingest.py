"""Jobs that ingest order chunks into tables under ``output`` and maintain those tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ingest import allocation, preview, purge
from tallyhouse.ingest.append import OrderLog
from tallyhouse.ingest.books import LedgerStore
from tallyhouse.ingest.chunks import conform_chunks, write_conformed
from tallyhouse.ingest.refresh import DailySalesReport
from tallyhouse.ingest.upsert import OrderTable
from tallyhouse.sources import retention
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.scratch import resolve_output_folder


def order_chunk_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each chunk's inserts, updates, redeliveries and rejects without writing anything."""
    raw = RawFolder(spark, folder)
    return preview.order_chunk_preview(raw.orders, raw.order_chunks)


def conform_order_chunks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the chunks conformed to the order schema, and return each row with its validation status."""
    chunks = RawFolder(spark, folder).order_chunks
    write_conformed(chunks, resolve_output_folder(spark, output))
    return conform_chunks(chunks)


def append_order_chunks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append each chunk once to a stored copy of the orders, without deduplicating rows."""
    return _append_chunks(RawFolder(spark, folder), output).read()


def compact_order_store(
    spark: SparkSession, folder: str, output: str | None = None, expire: bool = False
) -> DataFrame:
    """Append the chunks, compact the stored orders into a few files per month, and return storage metrics.

    This run's stale files are deleted if ``expire`` is set, or if ``output`` is omitted and there can be
    no other readers. Any remaining stale files are excluded from the metrics.
    """
    order_log = _append_chunks(RawFolder(spark, folder), output)
    order_log.compact()
    return order_log.measure(
        ignored=(
            retention.remove_stale_folders(spark, order_log.stale())
            if expire or output is None
            else order_log.stale()
        )
    )


def upsert_order_chunks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the chunks into a table that holds the latest version of each order."""
    raw = RawFolder(spark, folder)
    table = OrderTable(spark, resolve_output_folder(spark, output))
    return table.upsert(raw.orders, raw.order_chunks)


def daily_sales_incremental_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored daily category report with new, late-arriving and corrected orders."""
    raw = RawFolder(spark, folder)
    report = DailySalesReport(
        raw.orders, raw.products, resolve_output_folder(spark, output)
    )
    report.refresh(raw.order_chunks)
    return report.read()


def net_sales_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the chunks, post sales and refunds to the ledger, and publish validated monthly net sales."""
    ledger = LedgerStore(spark, resolve_output_folder(spark, output))
    ledger.close(RawFolder(spark, folder))
    return ledger.read()


def allocate_stock_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate stock on hand to pending orders and report backordered quantities."""
    raw = RawFolder(spark, folder)
    return allocation.allocate_stock_to_orders(
        raw.order_chunks, raw.orders, raw.products
    )


def purge_dormant_accounts(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Write the customers excluding dormant accounts, and all orders with those accounts' IDs removed."""
    raw = RawFolder(spark, folder)
    return purge.purge(
        raw.customers, raw.orders, resolve_output_folder(spark, output), **options
    )


def _append_chunks(raw: RawFolder, output: str | None) -> OrderLog:
    order_log = OrderLog(raw.spark, resolve_output_folder(raw.spark, output))
    order_log.start_from(raw.orders)
    order_log.append(raw.order_chunks)
    return order_log
