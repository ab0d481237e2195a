"""Jobs that analyze the product catalogue and product affinity."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import affinity, products, returns
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.scratch import resolve_output_folder
from tallyhouse.sources.sinks import publish


def top_products_by_category_month(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return the top products by revenue in each category and month."""
    raw = RawFolder(spark, folder)
    return products.top_products_by_category_month(raw.orders, raw.products, **options)


def product_abc_classes(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    raw = RawFolder(spark, folder)
    return products.product_abc_classes(raw.orders, raw.products, **options)


def stock_cover_days(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each product's days of stock cover and last sale date."""
    raw = RawFolder(spark, folder)
    return products.stock_cover_days(raw.orders, raw.products, **options)


def reorder_points(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute each product's reorder point and stock shortfall."""
    raw = RawFolder(spark, folder)
    return products.reorder_points(raw.orders, raw.products, **options)


def product_label(spark: SparkSession, folder: str) -> DataFrame:
    """Build a short label for each product."""
    return products.product_label(RawFolder(spark, folder).products)


def products_bought_next(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find the most frequent next purchases after each product."""
    raw = RawFolder(spark, folder)
    return affinity.products_bought_next(raw.orders, raw.products, **options)


def product_pagerank(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Rank products by PageRank over the purchase transition graph."""
    raw = RawFolder(spark, folder)
    return affinity.product_pagerank(raw.orders, raw.products, **options)


def similar_products(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find product pairs with high buyer overlap."""
    raw = RawFolder(spark, folder)
    return affinity.similar_products(raw.orders, raw.products, **options)


def frequent_product_sets(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find frequent itemsets in same-day purchases, with their lift."""
    raw = RawFolder(spark, folder)
    return affinity.frequent_product_sets(raw.orders, raw.products, **options)


def product_communities(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Detect communities of products that tend to be bought by the same customers."""
    raw = RawFolder(spark, folder)
    return affinity.product_communities(raw.orders, raw.products, **options)


def return_rates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Match each return to its purchase, and report the unit return rate per product.

    A single partitioned write produces ``returns/verdict=matched`` and ``returns/verdict=unmatched``.
    """
    raw = RawFolder(spark, folder)
    match_results = returns.match_returns(raw.returns, raw.orders, raw.products)
    published = publish(
        match_results, join(resolve_output_folder(spark, output), "returns"), "verdict"
    )
    return returns.return_rates(published, raw.orders, raw.products)
