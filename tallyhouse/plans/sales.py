"""The three core sales reports: top customers, daily sales by category and the monthly trend.

Duplicate order rows and negative quantities are included as is. Sums ignore nulls and are null if
all inputs are null. Each report has a ``format_`` function that takes aggregated totals, so batch
runs, incremental refreshes and streaming jobs share the same formatting logic.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    grouping,
    lag,
    lit,
    row_number,
    try_divide,
)

from tallyhouse.functions.dates import format_year_month, month_of
from tallyhouse.functions.numbers import from_cents, growth_pct
from tallyhouse.operators.ranking import top
from tallyhouse.plans.lines import (
    aggregate_sales_by_period,
    build_priced_lines,
    aggregate_sales,
)
from tallyhouse.sources.scratch import materialize


def top_customers_by_revenue(
    orders: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` customers by spend, highest first, breaking ties by lowest customer ID."""
    totals = aggregate_sales(build_priced_lines(orders, products), "customer_id")
    return format_top_customers(totals, n).drop("position")


def daily_sales_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue and units per day and category, sorted by day and then revenue, both descending."""
    totals = aggregate_sales_by_period(orders, products, "order_day", "category")
    return format_daily_sales(totals).orderBy(*_get_daily_sales_sort_order())


def monthly_revenue_trend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue, oldest first, with growth over the previous month that had orders."""
    return format_monthly_trend(
        aggregate_sales_by_period(orders, products, "month")
    ).drop("position")


def revenue_by_customer(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each customer's total spend, units bought and share of total revenue."""
    totals = materialize(
        aggregate_sales(build_priced_lines(orders, products), "customer_id")
    )
    return totals.select(
        "customer_id",
        from_cents("cents").alias("total_spend"),
        col("quantity").alias("units_bought"),
        try_divide("cents", totals.agg(F.sum("cents")).scalar()).alias("spend_share"),
    )


def format_top_customers(totals: DataFrame, n: int) -> DataFrame:
    """Build the top ``n`` customers report from ``cents`` per ``customer_id``."""
    top_customers = top(totals, get_customer_sort_order(), n)
    return top_customers.select(
        "position", "customer_id", from_cents("cents").alias("total_spend")
    )


def format_daily_sales(totals: DataFrame) -> DataFrame:
    """Build the daily report from ``cents`` and ``quantity`` per ``order_day`` and ``category``."""
    return totals.select(
        "order_day",
        "category",
        from_cents("cents").alias("daily_revenue"),
        col("quantity").alias("units_sold"),
    )


def format_monthly_trend(totals: DataFrame) -> DataFrame:
    """Build the monthly report from ``cents`` per ``month``. Undated orders sort first, as a null month."""
    # An unpartitioned window is safe here because the input has only one row per month.
    month_window = Window.orderBy("month")
    previous_cents = lag("cents").over(month_window)
    return totals.select(
        row_number().over(month_window).alias("position"),
        format_year_month("month").alias("year_month"),
        from_cents("cents").alias("monthly_revenue"),
        from_cents(previous_cents).alias("previous_month_revenue"),
        growth_pct("cents", previous_cents, decimals=2).alias("mom_growth_pct"),
    ).orderBy("month")


def get_customer_sort_order() -> list[Column]:
    """Return the sort order for customer rankings: ``cents`` descending, then ``customer_id`` ascending."""
    return [desc("cents"), asc("customer_id")]


def _get_daily_sales_sort_order() -> list[Column]:
    return [desc("order_day"), desc("daily_revenue"), asc("category")]


class SalesReports(NamedTuple):
    """The three reports from one run, each with a 1-based row number in ``position``."""

    top_customers: DataFrame
    daily_category: DataFrame
    monthly_trend: DataFrame

    def stacked(self) -> DataFrame:
        """Union all reports, labeled by a ``report`` column, and fill missing columns with null."""
        revenue_renames = dict.fromkeys(
            ["total_spend", "daily_revenue", "monthly_revenue"], "revenue"
        )
        combined, *remaining = (
            report.withColumnsRenamed(revenue_renames).withColumn("report", lit(name))
            for name, report in self._asdict().items()
        )
        for df in remaining:
            combined = combined.unionByName(df, allowMissingColumns=True)
        return combined.select(
            "report",
            "position",
            "customer_id",
            "order_day",
            "category",
            "year_month",
            "revenue",
            "units_sold",
            "previous_month_revenue",
            "mom_growth_pct",
        )


def sales_reports(
    orders: DataFrame,
    products: DataFrame,
    customer_rows: int = 10,
    daily_rows: int = 20,
) -> SalesReports:
    """Build all three reports with a single scan of the orders and a single join."""
    totals = materialize(
        build_priced_lines(orders, products)
        .groupingSets(
            [["customer_id"], ["order_day", "category"]],
            "customer_id",
            "order_day",
            "category",
        )
        .agg(
            (grouping("customer_id") == 0).alias("per_customer"),
            F.sum("cents").alias("cents"),
            F.sum("quantity").alias("quantity"),
        )
    )
    daily = totals.filter("NOT per_customer")
    return SalesReports(
        format_top_customers(totals.filter("per_customer"), customer_rows),
        top(format_daily_sales(daily), _get_daily_sales_sort_order(), daily_rows),
        format_monthly_trend(
            aggregate_sales(daily, month_of("order_day").alias("month"))
        ),
    )
