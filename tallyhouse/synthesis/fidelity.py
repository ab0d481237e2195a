"""Comparison of synthetic and real data distributions, to show where a load test is unrepresentative."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    hour,
    lit,
    log2,
    min_by,
    struct,
    try_divide,
    weekday,
    when,
)

from tallyhouse import domain
from tallyhouse.functions.dates import day_of, month_of
from tallyhouse.functions.numbers import clip
from tallyhouse.plans.lines import unpivot_customer_and_product
from tallyhouse.sources.raw import RawFolder

_MISSING = "missing"


def compare_stores(real: RawFolder, synthetic: RawFolder) -> DataFrame:
    """Compute the total variation ``distance`` between the real and synthetic distributions of each ``attribute``.

    The distance is the fraction of rows that would have to change bins for the distributions to match:
    0 if identical, 1 if disjoint. ``worst_band`` is the bin whose real and synthetic shares differ
    most. Values are binned first, so each window partition holds only one histogram.
    """
    histograms = _build_histograms(real, "real").unionByName(
        _build_histograms(synthetic, "synthetic"), allowMissingColumns=True
    )
    shares = (
        try_divide(
            F.sum(source), F.sum(F.sum(source)).over(Window.partitionBy("attribute"))
        ).alias(f"{source}_share")
        for source in ("real", "synthetic")
    )
    abs_diff = F.abs(col("real_share") - col("synthetic_share"))
    worst_bin = min_by(
        struct("band", "real_share", "synthetic_share"), struct(-abs_diff, "band")
    )
    return (
        histograms.fillna(0)
        .groupBy("attribute", "band")
        .agg(*shares)
        .groupBy("attribute")
        .agg((F.sum(abs_diff) / 2).alias("distance"), worst_bin.alias("worst"))
        .select("attribute", "distance", "worst.*")
        .withColumnRenamed("band", "worst_band")
    )


def _build_histograms(raw: RawFolder, count_col: str) -> DataFrame:
    """Count rows per ``attribute`` and bin (``band``), returning the counts in ``count_col``."""
    customer_bins = {
        "age": clip("age", *domain.AGE_RANGE),
        "registration_month": month_of("registration_date"),
    }
    product_bins = {
        "category": when(col("category").isin(*domain.CATEGORIES), col("category")),
        "price": _bin_by_power_of_two("price"),
        "stock": _bin_by_power_of_two("stock"),
        "rating": floor(clip("rating", *domain.RATING_RANGE)),
    }
    order_bins = {
        "quantity": clip(
            "quantity", domain.QUANTITY_RANGE[0] - 1, domain.QUANTITY_RANGE[1] + 1
        ),
        "order_month": month_of("order_date"),
        "order_weekday": weekday(day_of("order_date")),
        "order_hour": hour("order_date"),
    }
    order_counts = (
        unpivot_customer_and_product(raw.orders)
        .groupBy("entity", "entity_id")
        .agg(count("*").alias("orders"))
    )
    histograms = (
        _count_bins(raw.customers, customer_bins),
        _count_bins(raw.products, product_bins),
        _count_bins(raw.orders, order_bins),
        order_counts.groupBy(
            concat(lit("orders_per_"), "entity"),
            _bin_by_power_of_two("orders").cast("string"),
        ).count(),
    )
    return (
        reduce(DataFrame.union, histograms)
        .toDF("attribute", "band", count_col)
        .fillna({"band": _MISSING})
    )


def _count_bins(df: DataFrame, bins: Mapping[str, Column]) -> DataFrame:
    """Count bin combinations in a single scan, then cast only the aggregated rows to strings and unpivot them."""
    bin_counts = df.groupBy(
        *(bin_expr.alias(attribute) for attribute, bin_expr in bins.items())
    ).count()
    labeled_counts = bin_counts.select(
        "count", *(col(attribute).cast("string") for attribute in bins)
    )
    return labeled_counts.unpivot("count", None, "attribute", "band").select(
        "attribute", "band", "count"
    )


def _bin_by_power_of_two(col_name: str) -> Column:
    """Round a value down to a power of two, or to 0 if it is below 1."""
    return (
        when(col(col_name) < 1, 0)
        .otherwise(F.pow(2, floor(log2(col_name))))
        .try_cast("bigint")
    )
