"""Revenue breakdowns by category, country and age, and revenue concentration metrics."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    grouping_id,
    lag,
    least,
    lit,
    row_number,
    shiftright,
    trim,
    try_divide,
    when,
    year,
)

from tallyhouse.domain import AGE_RANGE, CATEGORIES
from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.numbers import (
    clip,
    from_cents,
    integer_divide,
    to_wide_decimal,
)
from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.ordering import OrderedRows
from tallyhouse.plans.lines import (
    unpivot_customer_and_product,
    aggregate_sales_by_period,
    build_priced_lines,
    aggregate_sales,
)
from tallyhouse.sources.scratch import materialize


def monthly_category_mix(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pivot revenue into one row per month and one column per category.

    Matching ignores case and surrounding spaces; unmatched categories go to ``other_categories``.
    """
    normalized_category = ascii_lower(trim("category"))
    known_categories = [name.lower() for name in CATEGORIES]

    def sum_revenue_if(condition: Column) -> Column:
        return from_cents(coalesce(F.sum(when(condition, col("cents"))), lit(0)))

    return (
        aggregate_sales_by_period(orders, products, "month", "category")
        .groupBy(format_year_month("month").alias("year_month"))
        .agg(
            *(
                sum_revenue_if(normalized_category == name).alias(
                    name.replace(" & ", "_")
                )
                for name in known_categories
            ),
            sum_revenue_if(
                normalized_category.isNull()
                | ~normalized_category.isin(known_categories)
            ).alias("other_categories"),
        )
    )


def revenue_cube(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a cube of revenue, units and exact distinct buyers by year, category and country.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for category and 1 for country.

    Distinct counts are not additive, so each buyer is flagged in only one cell per subtotal: their
    first per year, first per category and first overall. The cube then only sums small partial
    aggregates. Each buyer has one row per year and category, regardless of their order count.
    """
    lines = build_priced_lines(orders, products).withColumn(
        "order_year", year("order_day")
    )
    customer_sales = aggregate_sales(lines, "customer_id", "order_year", "category")
    year_window = Window.partitionBy("customer_id").orderBy("order_year", "category")
    category_window = Window.partitionBy("customer_id").orderBy(
        "category", "order_year"
    )

    def is_first_in_group(group_col: str, window: WindowSpec) -> Column:
        return (row_number().over(window) == 1) | ~col(group_col).eqNullSafe(
            lag(group_col).over(window)
        )

    # Must be in grouping ID order: no rollup, category rolled up, year rolled up, both rolled up.
    buyer_flags = {
        "in_cell": lit(True),
        "in_year": is_first_in_group("order_year", year_window),
        "in_category": is_first_in_group("category", category_window),
        "overall": row_number().over(year_window) == 1,
    }
    sum_exprs = [F.sum("cents").alias("cents"), F.sum("quantity").alias("quantity")]
    return (
        customer_sales.withColumns(buyer_flags)
        .join(customers.select("customer_id", "country"), "customer_id", "left")
        .groupBy("order_year", "category", "country")
        .agg(
            *sum_exprs,
            *(
                F.count(when(col(name), col("customer_id"))).alias(name)
                for name in buyer_flags
            ),
        )
        .cube("order_year", "category", "country")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *sum_exprs,
            array(*map(F.sum, buyer_flags)).alias("buyers"),
        )
        .select(
            "rolled_up",
            "order_year",
            "category",
            "country",
            from_cents("cents").alias("revenue"),
            col("quantity").alias("units_sold"),
            get("buyers", shiftright("rolled_up", 1)).alias("buyers"),
        )
    )


def spend_by_age_band(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return revenue and buyers per ten-year age band and category, with each category's share of the band.

    Lines are aggregated before the customer join, so each account contributes at most one row per category.
    """
    customer_sales = aggregate_sales(
        build_priced_lines(orders, products), "customer_id", "category"
    )
    age_band = (integer_divide(clip("age", *AGE_RANGE), 10) * 10).cast("int")
    return (
        customer_sales.join(
            customers.select("customer_id", "age"), "customer_id", "left"
        )
        .groupBy(age_band.alias("age_band"), "category")
        .agg(F.sum("cents").alias("cents"), F.count("customer_id").alias("buyers"))
        .select(
            "age_band",
            "category",
            from_cents("cents").alias("revenue"),
            "buyers",
            try_divide(
                "cents", F.sum("cents").over(Window.partitionBy("age_band"))
            ).alias("band_share"),
        )
    )


def revenue_concentration(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Run a Pareto (80/20) analysis on customers and products with positive total revenue.

    Returns the revenue share of the top 20%, the number of top entities needed to reach 80% of revenue,
    and the Gini coefficient. All three are derived from ranks, with tied totals ranked as one group.
    """
    entity_totals = (
        unpivot_customer_and_product(build_priced_lines(orders, products), "cents")
        .groupBy("entity", "entity_id")
        .agg(F.sum("cents").alias("cents"))
    )
    tie_groups = (
        entity_totals.filter("cents > 0")
        .groupBy("entity", "cents")
        .agg(F.count("*").alias("ties"))
    )
    cents, ties, count, total = (
        col(name) for name in ("cents", "ties", "count", "total")
    )
    ranked = OrderedRows(
        materialize(tie_groups).withColumn("descending", -cents),
        ["descending"],
        per=["entity"],
    ).scan(
        sums={"rank": ties, "so_far": ties * cents},
        totals={"count": ties, "total": ties * cents},
    )

    def clamp_to_group_size(num_entities: Column) -> Column:
        return least(greatest(num_entities, lit(0)), ties)

    preceding_count = col("rank") - ties
    preceding_cents = col("so_far") - ties * cents
    top_quintile_count = clamp_to_group_size(
        integer_divide(count + 4, 5) - preceding_count
    )
    scaled_shortfall = to_wide_decimal(total) * 4 - to_wide_decimal(preceding_cents) * 5
    count_for_80_pct = clamp_to_group_size(
        integer_divide(scaled_shortfall + cents * 5 - 1, cents * 5)
    )
    pairwise_differences = (ties * cents).cast("double") * (
        count - 2 * preceding_count - ties
    )
    metrics = ranked.groupBy("entity").agg(
        F.sum(ties).alias("entities"),
        (F.sum(top_quintile_count * cents) / F.max(total)).alias("top_fifth_share"),
        F.sum(count_for_80_pct).alias("entities_for_80_pct"),
        (F.sum(pairwise_differences) / F.max(count) / F.max(total)).alias("gini"),
    )
    entity_types = orders.sparkSession.sql(
        "VALUES ('customer'), ('product') AS both_kinds(entity)"
    )
    return entity_types.join(metrics, "entity", "left").fillna({"entities": 0})
