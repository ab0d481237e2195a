"""Product reports: best sellers, ABC classification, stock levels and labels."""

import math
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    sqrt,
    when,
)

from tallyhouse.domain import PERIOD_END
from tallyhouse.functions.dates import day_of, timestamp_ntz_literal, format_year_month
from tallyhouse.functions.numbers import from_cents, to_cents, to_wide_decimal
from tallyhouse.functions.text import first_word, build_product_label
from tallyhouse.operators.ordering import OrderedRows
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.plans.lines import aggregate_sales_by_period
from tallyhouse.sources.scratch import materialize

_RECENT_DAYS = 90


def top_products_by_category_month(
    orders: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products by revenue for each month and category."""
    dated_orders = orders.filter("order_date IS NOT NULL")
    totals = aggregate_sales_by_period(
        dated_orders, products, "month", "category", "product_id"
    ).filter("cents IS NOT NULL")
    top_products = get_top_n_per_group(
        totals, ["month", "category"], [desc("cents"), asc("product_id")], n
    )
    # Product names can be long, so join them only after the top-N filter.
    return top_products.join(
        products.select("product_id", "product_name"), "product_id"
    ).select(
        format_year_month("month").alias("year_month"),
        "category",
        "position",
        "product_id",
        "product_name",
        from_cents("cents").alias("product_revenue"),
        col("quantity").alias("units_sold"),
    )


def product_abc_classes(
    orders: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class based on the cumulative revenue share of higher-ranked products.

    The class is A if that share is below ``a_percent``, B if it is below ``b_percent``, and C
    otherwise. Products without positive revenue are class C.
    """
    units_sold = orders.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    cents = coalesce(col("units") * to_cents("price"), lit(0))
    totals = products.join(units_sold, "product_id", "left").select(
        "product_id", (-cents).alias("descending")
    )
    ordered = OrderedRows(materialize(totals), ["descending", "product_id"])

    revenue = -col("descending")
    non_negative_revenue = greatest(revenue, lit(0))
    ranked = ordered.scan(
        sums={"so_far": non_negative_revenue}, totals={"total": non_negative_revenue}
    )
    scaled_preceding_revenue = (
        to_wide_decimal(col("so_far") - non_negative_revenue) * 100
    )
    return ranked.select(
        "product_id",
        from_cents(revenue).alias("product_revenue"),
        when(revenue > 0, col("so_far") / col("total")).alias("cumulative_share"),
        when(scaled_preceding_revenue < to_wide_decimal("total") * a_percent, "A")
        .when(scaled_preceding_revenue < to_wide_decimal("total") * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def stock_cover_days(
    orders: DataFrame, products: DataFrame, as_of: date = PERIOD_END
) -> DataFrame:
    """Return each product's days of stock cover at its trailing 90-day sales rate, and its last sale date."""
    is_recent = col("order_date") >= timestamp_ntz_literal(
        as_of - timedelta(_RECENT_DAYS)
    )
    sales = (
        orders.filter(col("order_date") < timestamp_ntz_literal(as_of))
        .groupBy("product_id")
        .agg(
            F.sum(when(is_recent, col("quantity"))).alias("units"),
            F.max(when(col("quantity") > 0, col("order_date"))).alias("last_sold"),
        )
    )
    on_hand = when(col("stock") < 0, 0).otherwise(col("stock")).cast("double")
    return products.join(sales, "product_id", "left").select(
        "product_id",
        "stock",
        coalesce("units", lit(0)).alias("units_90d"),
        when(col("units") > 0, on_hand * _RECENT_DAYS / col("units")).alias(
            "cover_days"
        ),
        "last_sold",
    )


def reorder_points(
    orders: DataFrame,
    products: DataFrame,
    as_of: date = PERIOD_END,
    lead_days: int = 14,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute each product's reorder point and its stock ``shortfall`` relative to that point.

    The reorder point is the expected demand over a lead time of ``lead_days``, plus safety stock to
    cover daily demand variability at the given ``service_level``. Both use the last 90 days, counting
    days without sales as 0. Negative stock represents backorders and increases the shortfall.
    """
    is_recent = (
        col("order_date") >= timestamp_ntz_literal(as_of - timedelta(_RECENT_DAYS))
    ) & (col("order_date") < timestamp_ntz_literal(as_of))
    demand = (
        orders.filter(is_recent & (col("quantity") > 0))
        .groupBy("product_id", day_of("order_date"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("total"),
            F.sum(to_wide_decimal("units") * to_wide_decimal("units")).alias("squares"),
        )
    )
    total_units = coalesce("total", lit(0))
    variance_numerator = coalesce(
        (
            col("squares") * _RECENT_DAYS
            - to_wide_decimal(total_units) * to_wide_decimal(total_units)
        ).cast("double"),
        lit(0),
    )
    daily_stddev = sqrt(variance_numerator / (_RECENT_DAYS * (_RECENT_DAYS - 1)))
    safety_stock = daily_stddev * (
        NormalDist().inv_cdf(service_level) * math.sqrt(lead_days)
    )
    reorder_point = ceil(total_units * lead_days / _RECENT_DAYS + safety_stock)
    return products.join(demand, "product_id", "left").select(
        "product_id",
        "stock",
        (total_units / _RECENT_DAYS).alias("daily_units"),
        daily_stddev.alias("daily_deviation"),
        reorder_point.alias("reorder_point"),
        when(col("stock") > reorder_point, 0)
        .otherwise(reorder_point - col("stock"))
        .alias("shortfall"),
    )


def product_label(products: DataFrame) -> DataFrame:
    """Build a short label from the first words of each product's name and category."""
    return products.select(
        "product_id",
        build_product_label(first_word("product_name"), "category").alias("label"),
    )
