"""Jobs that compute approximate results from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import estimates, orders
from tallyhouse.sources.raw import RawFolder


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyer counts by month and category, with subtotals."""
    raw = RawFolder(spark, folder)
    return estimates.approx_distinct_buyers(raw.orders, raw.products)


def approx_category_buyer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    raw = RawFolder(spark, folder)
    return estimates.approx_category_buyer_overlap(raw.orders, raw.products)


def approx_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quantiles per category and year."""
    raw = RawFolder(spark, folder)
    return estimates.approx_line_revenue_quantiles(raw.orders, raw.products)


def approx_heavy_hitters(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find the customers and products that account for at least 0.5% of all orders."""
    return estimates.approx_heavy_hitters(RawFolder(spark, folder).orders, **options)


def sampled_monthly_revenue(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Monthly revenue estimated from a repeatable one-in-ten sample."""
    raw = RawFolder(spark, folder)
    return estimates.sampled_monthly_revenue(raw.orders, raw.products, **options)


def revenue_weighted_order_sample(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Sample orders for review, weighted by revenue."""
    raw = RawFolder(spark, folder)
    return orders.revenue_weighted_order_sample(raw.orders, raw.products, **options)
