"""Streaming jobs that process all available files and return the current result.

When rerun with the same ``output``, a job processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.scratch import resolve_output_folder
from tallyhouse.streaming.orders import OrderIngest, SignupOrders
from tallyhouse.streaming.reports import DailySales, MonthlyTrend, TopCustomers
from tallyhouse.streaming.trending import TrendingProducts
from tallyhouse.streaming.visits import CustomerVisits


def stream_order_ingest(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Ingest each incoming order into a table exactly once."""
    return OrderIngest(
        RawFolder(spark, folder), resolve_output_folder(spark, output), **options
    ).catch_up()


def stream_daily_sales_by_category(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Update the daily category report as orders arrive."""
    return DailySales(
        RawFolder(spark, folder), resolve_output_folder(spark, output), **options
    ).catch_up()


def stream_top_customers(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Maintain a leaderboard of the top customers by spend."""
    return TopCustomers(
        RawFolder(spark, folder), resolve_output_folder(spark, output), **options
    ).catch_up()


def stream_monthly_revenue_trend(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Maintain the monthly revenue trend, restating it for late-arriving orders."""
    return MonthlyTrend(
        RawFolder(spark, folder), resolve_output_folder(spark, output), **options
    ).catch_up()


def stream_trending_products(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Track the top products by units sold over a four-week sliding window."""
    return TrendingProducts(
        RawFolder(spark, folder), resolve_output_folder(spark, output), **options
    ).catch_up()


def stream_customer_visits(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Sessionize each customer's incoming orders into visits."""
    return CustomerVisits(
        RawFolder(spark, folder), resolve_output_folder(spark, output), **options
    ).catch_up()


def stream_signup_orders(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Return orders placed within a week of the customer's signup."""
    return SignupOrders(
        RawFolder(spark, folder), resolve_output_folder(spark, output), **options
    ).catch_up()
