"""Jobs that train and apply models."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    catalogue,
    forecast,
    outliers,
    outlook,
    recommendations,
    return_risk,
    segments,
)
from tallyhouse.sources.raw import RawFolder


def customer_segments(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Group customers into five segments by recency, frequency and spend."""
    raw = RawFolder(spark, folder)
    return segments.customer_segments(raw.orders, raw.products, **options)


def repeat_purchase_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Predict each existing buyer's probability of ordering again next quarter."""
    raw = RawFolder(spark, folder)
    return outlook.repeat_purchase_model(raw.orders, raw.products, **options)


def customer_value_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Predict each existing buyer's spend next quarter."""
    raw = RawFolder(spark, folder)
    return outlook.customer_value_model(raw.orders, raw.products, **options)


def category_revenue_forecast(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return a four-week forecast of daily revenue per category, alongside actuals."""
    raw = RawFolder(spark, folder)
    return forecast.category_revenue_forecast(raw.orders, raw.products, **options)


def product_recommendations(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Recommend ten products that each buyer has not yet purchased."""
    raw = RawFolder(spark, folder)
    return recommendations.product_recommendations(raw.orders, raw.products, **options)


def product_category_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Predict each product's category from its name and price."""
    return catalogue.product_category_model(
        RawFolder(spark, folder).products, **options
    )


def product_demand_drivers(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Estimate how demand varies with price and rating in each category."""
    raw = RawFolder(spark, folder)
    return catalogue.product_demand_drivers(raw.orders, raw.products, **options)


def unusual_customer_scores(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Score how anomalous each account's purchases are for an individual consumer, with reasons."""
    raw = RawFolder(spark, folder)
    return outliers.unusual_customer_scores(
        raw.orders, raw.products, raw.customers, **options
    )


def return_risk_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Predict each purchase's probability of being returned within 30 days."""
    raw = RawFolder(spark, folder)
    return return_risk.return_risk_model(
        raw.orders, raw.returns, raw.products, **options
    )
