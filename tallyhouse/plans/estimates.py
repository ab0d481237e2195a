"""Approximate aggregations using sketches and sampling.

Sketches are fixed-size and mergeable, so tasks shuffle sketches instead of raw keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    year,
)

from tallyhouse.domain import DEFAULT_SEED
from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.numbers import from_cents
from tallyhouse.operators.sampling import sample_counts
from tallyhouse.operators.sketches import SKETCH_BITS, build_partial_sketches
from tallyhouse.plans.lines import unpivot_customer_and_product, build_priced_lines
from tallyhouse.sources.scratch import materialize

# A quantile's rank error is at most its group's row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def approx_distinct_buyers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and category, per month, per category and overall.

    HyperLogLog sketches are built once at the finest ``grain`` and merged for the coarser grains.
    """
    valid_orders = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    grains = lit(["month_category", "month", "category", "all"])
    return (
        build_priced_lines(valid_orders, products)
        .groupBy("month", "category")
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
        .cube("month", "category")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select(
            "grain",
            format_year_month("month").alias("year_month"),
            "category",
            "buyers",
        )
    )


def approx_category_buyer_overlap(orders: DataFrame, products: DataFrame) -> DataFrame:
    """For each pair of categories, estimate how many customers bought from either and from both.

    Avoids a self-join on customers by building one theta sketch per category. Each output row
    requires one union and one intersection of two sketches.
    """
    lines = build_priced_lines(
        orders.filter("customer_id IS NOT NULL"),
        products.filter("category IS NOT NULL"),
    )
    partial_sketches = build_partial_sketches(
        lines,
        ["category"],
        theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )
    sketches = materialize(
        partial_sketches.agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
    # The unpartitioned window processes just one name per category.
    preceding_categories = collect_list("category").over(
        Window.orderBy("category").rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = sketches.select(
        col("category").alias("category_b"), preceding_categories.alias("earlier")
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return (
        pairs.withColumn("category_a", explode("earlier"))
        .join(sketches.toDF("category_a", "a"), "category_a")
        .join(sketches.toDF("category_b", "b"), "category_b")
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_buyers"),
            intersection_size.alias("shared_buyers"),
        )
    )


def approx_line_revenue_quantiles(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per category and year."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        build_priced_lines(orders, products)
        .filter("cents IS NOT NULL")
        .groupBy("category", year("order_day").alias("order_year"))
        .agg(
            count("*").alias("line_count"),
            percentile_approx(
                "cents", list(percentiles.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {
                name: from_cents(get("quantiles", index))
                for index, name in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def approx_heavy_hitters(orders: DataFrame, share: float = 0.005) -> DataFrame:
    """Find customers and products that appear in at least ``share`` of all order rows.

    The frequency error is less than ``0.1 * share``, so there are no false negatives and no item
    with a frequency below ``0.8 * share`` is reported.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must be from 0.0001 to 1, got {share}")
    threshold = 0.9 * share
    # A frequent-items sketch's error is at most 3.5 / num_counters of its input row count.
    num_counters = int(40 / share)
    top_k = int(2 / threshold)
    sketch_agg = expr(f"approx_top_k_accumulate(entity_id, {num_counters})")
    return (
        build_partial_sketches(
            unpivot_customer_and_product(orders), ["entity"], sketch_agg.alias("sketch")
        )
        .agg(expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"))
        .select("entity", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .toDF("entity", "entity_id", "order_rows")
        .filter(col("order_rows") >= orders.agg(count("*") * threshold).scalar())
    )


def sampled_monthly_revenue(
    orders: DataFrame,
    products: DataFrame,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Monthly revenue scaled up from a repeatable sample of lines; a month with none shows 0."""
    lines = build_priced_lines(
        orders.filter("order_date IS NOT NULL"), products
    ).filter("cents IS NOT NULL")
    return (
        sample_counts(lines.select("month", "cents"), fraction, seed)
        .groupBy("month")
        .agg(
            F.sum("sampled").alias("sampled_lines"),
            F.sum(col("sampled") * col("cents")).alias("cents"),
        )
        .select(
            format_year_month("month").alias("year_month"),
            "sampled_lines",
            from_cents(col("cents") * (1 / fraction)).alias("estimated_revenue"),
        )
    )
