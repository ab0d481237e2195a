"""Data quality jobs that validate and repair the raw tables."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import quality
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.scratch import resolve_output_folder
from tallyhouse.sources.sinks import publish


def validate_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split the orders into clean and quarantined datasets, and return all validation failures.

    A single partitioned write produces ``orders/verdict=clean`` and ``orders/verdict=quarantine``.
    """
    raw = RawFolder(spark, folder)
    checked_orders = quality.check_orders(raw.orders, raw.customers, raw.products)
    return quality.explode_order_faults(
        publish(
            checked_orders,
            join(resolve_output_folder(spark, output), "orders"),
            "verdict",
        )
    )


def repair_order_times(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Assign valid timestamps to orders that predate their customer's registration."""
    raw = RawFolder(spark, folder)
    return quality.repair_order_times(raw.orders, raw.customers, **options)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize, per month, the order rows that the reports omit or double-count."""
    raw = RawFolder(spark, folder)
    return quality.revenue_reconciliation(raw.orders, raw.products)


def dimension_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and invalid values in each column of the customer and product tables."""
    raw = RawFolder(spark, folder)
    return quality.union_findings(
        {
            raw.name("customers"): quality.audit_customers(raw.customers),
            raw.name("products"): quality.audit_products(raw.products),
        }
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report row, null and approximate distinct counts for each column of orders, customers and products."""
    raw = RawFolder(spark, folder)
    tables = {
        "orders": raw.orders,
        "customers": raw.customers,
        "products": raw.products,
    }
    return quality.union_findings(
        {raw.name(name): quality.profile_columns(df) for name, df in tables.items()}
    )
