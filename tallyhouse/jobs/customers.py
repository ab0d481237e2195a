"""Jobs that analyze customers and their orders."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import accounts, customers, orders
from tallyhouse.sources.raw import RawFolder


def top_customers_by_country(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top customers by spend in each country."""
    raw = RawFolder(spark, folder)
    return customers.top_customers_by_country(
        raw.orders, raw.products, raw.customers, **options
    )


def customer_rfm_scores(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    raw = RawFolder(spark, folder)
    return customers.customer_rfm_scores(raw.orders, raw.products, **options)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the buyers from each monthly signup cohort in each subsequent month."""
    raw = RawFolder(spark, folder)
    return customers.cohort_retention(raw.orders, raw.products, raw.customers)


def signup_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of unconverted customers and the time to first order per monthly signup cohort."""
    raw = RawFolder(spark, folder)
    return customers.signup_conversion(raw.orders, raw.customers)


def repurchase_curve(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute the share of buyers who order again within N days of their first order."""
    raw = RawFolder(spark, folder)
    return customers.repurchase_curve(raw.orders, raw.customers, **options)


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its per-customer sequence number and cumulative spend."""
    raw = RawFolder(spark, folder)
    return orders.customer_order_history(raw.orders, raw.products)


def order_registration_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each order with the customer's registration date and the time since registration."""
    raw = RawFolder(spark, folder)
    return orders.order_registration_lookup(raw.orders, raw.customers)


def dense_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Number all orders chronologically from 1 to n."""
    return orders.dense_order_numbers(RawFolder(spark, folder).orders)


def email_from_name(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Derive a first.last email address from each customer's name."""
    return accounts.email_from_name(RawFolder(spark, folder).customers, **options)


def duplicate_account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts that likely belong to the same person."""
    return accounts.duplicate_account_clusters(RawFolder(spark, folder).customers)


def revenue_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend per person across their likely duplicate accounts."""
    raw = RawFolder(spark, folder)
    return accounts.revenue_by_person(raw.orders, raw.products, raw.customers)
