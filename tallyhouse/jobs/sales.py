"""Jobs that report revenue."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import breakdowns, lines, sales, trends
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.sinks import print_report


def sales_report_run(
    spark: SparkSession, folder: str, prefix: str | None = None, **options
) -> DataFrame:
    """Print the three sales reports and return their union."""
    raw = RawFolder(spark, folder, prefix)
    # No report uses the customers table, but reading it catches an incomplete load.
    _ = raw.customers
    products = raw.products
    orders = raw.orders
    reports = sales.sales_reports(orders, products, **options)
    titles = (
        "Top customers by revenue",
        "Latest daily sales by category",
        "Monthly revenue trend",
    )
    for title, report in zip(titles, reports):
        print_report(title, report)
    return reports.stacked()


def top_customers_by_revenue(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top customers by revenue, ten by default."""
    raw = RawFolder(spark, folder)
    return sales.top_customers_by_revenue(raw.orders, raw.products, **options)


def daily_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and units by day and category, latest day first."""
    raw = RawFolder(spark, folder)
    return sales.daily_sales_by_category(raw.orders, raw.products)


def daily_sales_by_category_top20(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 rows of the daily report."""
    return daily_sales_by_category(spark, folder).limit(20)


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue and month-over-month growth."""
    raw = RawFolder(spark, folder)
    return sales.monthly_revenue_trend(raw.orders, raw.products)


def revenue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each order with its category, price, day, month and revenue."""
    raw = RawFolder(spark, folder)
    return lines.revenue_lines(raw.orders, raw.products)


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's spend and share of total revenue."""
    raw = RawFolder(spark, folder)
    return sales.revenue_by_customer(raw.orders, raw.products)


def category_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's monthly revenue month over month and year over year."""
    raw = RawFolder(spark, folder)
    return trends.category_monthly_growth(raw.orders, raw.products)


def monthly_growth_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's revenue change by new, reactivated, retained and churned customers."""
    raw = RawFolder(spark, folder)
    return trends.monthly_growth_bridge(raw.orders, raw.products)


def monthly_revenue_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's revenue change by volume, category mix and unit price."""
    raw = RawFolder(spark, folder)
    return trends.monthly_revenue_drivers(raw.orders, raw.products)


def rolling_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's daily revenue with rolling 7-day, 28-day and year-to-date totals."""
    raw = RawFolder(spark, folder)
    return trends.rolling_category_revenue(raw.orders, raw.products)


def daily_revenue_anomalies(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find days when a category's revenue deviates sharply from its trailing four-week baseline."""
    raw = RawFolder(spark, folder)
    return trends.daily_revenue_anomalies(raw.orders, raw.products, **options)


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, units and buyers by year, category and country, with all subtotals."""
    raw = RawFolder(spark, folder)
    return breakdowns.revenue_cube(raw.orders, raw.products, raw.customers)


def monthly_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot revenue to one row per month and one column per category."""
    raw = RawFolder(spark, folder)
    return breakdowns.monthly_category_mix(raw.orders, raw.products)


def spend_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend by age band and category."""
    raw = RawFolder(spark, folder)
    return breakdowns.spend_by_age_band(raw.orders, raw.products, raw.customers)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure revenue concentration across customers and across products."""
    raw = RawFolder(spark, folder)
    return breakdowns.revenue_concentration(raw.orders, raw.products)
