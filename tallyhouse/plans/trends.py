"""Revenue trends over time.

Order lines are aggregated by day or month before any window function runs. A window partition thus
has at most one row per calendar day, regardless of how many orders a category or customer has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dense_rank,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from tallyhouse.functions.dates import format_year_month, month_index
from tallyhouse.functions.numbers import (
    from_cents,
    growth_pct,
    integer_divide,
    to_wide_decimal,
)
from tallyhouse.plans.lines import (
    aggregate_sales_by_period,
    build_priced_lines,
    aggregate_sales,
)
from tallyhouse.sources.scratch import materialize


def category_monthly_growth(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue growth over its previous month with orders and year over year."""
    monthly = aggregate_sales_by_period(
        orders.filter("order_date IS NOT NULL"), products, "month", "category"
    )
    category_window = Window.partitionBy("category").orderBy(month_index("month"))
    with_prior_periods = monthly.withColumns(
        {
            "previous": lag("cents").over(category_window),
            "last_year": F.max("cents").over(category_window.rangeBetween(-12, -12)),
        }
    )
    return with_prior_periods.select(
        "category",
        format_year_month("month").alias("year_month"),
        from_cents("cents").alias("monthly_revenue"),
        from_cents("previous").alias("previous_month_revenue"),
        from_cents("last_year").alias("last_year_revenue"),
        growth_pct("cents", "previous").alias("mom_growth_pct"),
        growth_pct("cents", "last_year").alias("yoy_growth_pct"),
    )


def rolling_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily revenue per category with rolling 7-day, rolling 28-day and year-to-date totals."""
    daily = aggregate_sales_by_period(
        orders.filter("order_date IS NOT NULL"), products, "order_day", "category"
    )
    category_window = Window.partitionBy("category").orderBy("day_no")
    ytd_window = Window.partitionBy("category", year("order_day")).orderBy("day_no")
    return daily.withColumn("day_no", unix_date("order_day")).select(
        "category",
        "order_day",
        from_cents("cents").alias("daily_revenue"),
        from_cents(F.sum("cents").over(category_window.rangeBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        from_cents(F.sum("cents").over(category_window.rangeBetween(-27, 0))).alias(
            "revenue_28d"
        ),
        from_cents(F.sum("cents").over(ytd_window)).alias("revenue_ytd"),
    )


def monthly_growth_bridge(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Attribute each month's revenue change to new, reactivated, retained and churned customers.

    ``new_revenue + returned_revenue + continuing_change - lost_revenue`` equals the change since the
    previous month with orders. Lost revenue needs no join: it is that earlier month's revenue minus
    the part that came from retained customers.
    """
    valid_orders = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    lines = build_priced_lines(valid_orders, products).filter("cents IS NOT NULL")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    transitions = (
        aggregate_sales(lines, "customer_id", "month")
        .withColumns(
            {
                "last_active": lag("month").over(customer_window),
                "before": lag("cents").over(customer_window),
            }
        )
        .groupBy("month", "last_active")
        .agg(F.sum("cents").alias("cents"), F.sum("before").alias("before"))
    )
    monthly = transitions.groupBy("month").agg(
        F.sum("cents").alias("cents"),
        F.sum(when(col("last_active").isNull(), col("cents")).otherwise(0)).alias(
            "new"
        ),
        F.max(struct("last_active", "cents", "before")).alias("most_recent"),
    )
    month_window = Window.orderBy("month")
    has_retained_customers = col("most_recent.last_active") == lag("month").over(
        month_window
    )
    retained_cents = when(has_retained_customers, col("most_recent.cents")).otherwise(0)
    previous_retained_cents = when(
        has_retained_customers, col("most_recent.before")
    ).otherwise(0)
    return monthly.select(
        format_year_month("month").alias("year_month"),
        from_cents("cents").alias("monthly_revenue"),
        from_cents("new").alias("new_revenue"),
        from_cents(col("cents") - col("new") - retained_cents).alias(
            "returned_revenue"
        ),
        from_cents(retained_cents - previous_retained_cents).alias("continuing_change"),
        from_cents(
            lag("cents", default=0).over(month_window) - previous_retained_cents
        ).alias("lost_revenue"),
    )


def monthly_revenue_drivers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each month's change in gross revenue (before returns) into price, volume and mix effects.

    Volume is the change in units at the previous average price. Mix is the shift in units between
    categories at their previous average prices. Price is the residual: average price changes within
    categories. The effects sum, to the cent, to the change since the previous month with sales.
    """
    purchases = orders.filter("order_date IS NOT NULL AND quantity > 0")
    sales = aggregate_sales_by_period(
        purchases, products.filter("price IS NOT NULL"), "month", "category"
    )
    month_window = Window.orderBy("month")
    category_window = Window.partitionBy("category").orderBy("month")

    def revalue_at_prior_price(window: WindowSpec) -> Column:
        return integer_divide(
            to_wide_decimal("quantity") * to_wide_decimal(lag("cents").over(window)),
            lag("quantity").over(window),
        )

    sold_last_month = lag("month_no").over(category_window) == col("month_no") - 1
    return (
        sales.withColumn("month_no", dense_rank().over(month_window))
        .withColumn(
            "new_mix",
            when(sold_last_month, revalue_at_prior_price(category_window)).otherwise(
                col("cents")
            ),
        )
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in ("cents", "quantity", "new_mix")))
        .withColumns(
            {
                "new_volume": revalue_at_prior_price(month_window),
                "before": lag("cents").over(month_window),
            }
        )
        .select(
            format_year_month("month").alias("year_month"),
            from_cents("cents").alias("gross_revenue"),
            col("quantity").alias("units_sold"),
            from_cents(col("new_volume") - col("before")).alias("volume_effect"),
            from_cents(col("new_mix") - col("new_volume")).alias("mix_effect"),
            when(isnotnull("before"), from_cents(col("cents") - col("new_mix"))).alias(
                "price_effect"
            ),
        )
    )


def daily_revenue_anomalies(
    orders: DataFrame,
    products: DataFrame,
    baseline_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Find days when a category's revenue is over ``threshold`` standard deviations from its trailing mean.

    Days without sales count as 0, so an outage shows as a drop. A day whose baseline has zero variance
    has no z-score; the variance uses exact integer arithmetic so rounding error cannot make it nonzero.
    """
    if baseline_days < 2:
        raise ValueError(
            f"a deviation needs at least 2 baseline days, got {baseline_days}"
        )
    daily = aggregate_sales_by_period(
        orders.filter("order_date IS NOT NULL"), products, "order_day", "category"
    )
    daily_filled = _fill_missing_days(
        materialize(daily.filter("cents IS NOT NULL")), baseline_days
    )
    window = (
        Window.partitionBy("category")
        .orderBy("day_no")
        .rangeBetween(-baseline_days, -1)
    )
    moments = daily_filled.withColumns(
        {
            "total": F.sum("cents").over(window),
            "squares": F.sum(to_wide_decimal("cents") * to_wide_decimal("cents")).over(
                window
            ),
        }
    )
    mean = col("total") / baseline_days
    variance_numerator = col("squares") * baseline_days - to_wide_decimal(
        "total"
    ) * to_wide_decimal("total")
    stddev = sqrt(
        variance_numerator.cast("double") / (baseline_days * (baseline_days - 1))
    )
    return moments.select(
        "category",
        date_from_unix_date("day_no").alias("order_day"),
        from_cents("cents").alias("daily_revenue"),
        from_cents(mean).alias("baseline"),
        try_divide(col("cents") - mean, stddev).alias("z_score"),
    ).filter(F.abs("z_score") > threshold)


def _fill_missing_days(daily: DataFrame, max_fill_days: int) -> DataFrame:
    """Add a zero-revenue row for each missing day up to ``max_fill_days`` days after a sale."""
    sale_day = unix_date("order_day")
    next_sale_day = lead(sale_day).over(
        Window.partitionBy("category").orderBy("order_day")
    )
    spans = daily.withColumn(
        "until",
        least(
            next_sale_day - 1,
            sale_day + max_fill_days,
            daily.agg(F.max(sale_day)).scalar(),
        ),
    )
    return spans.withColumn("day_no", explode(sequence(sale_day, "until"))).select(
        "category",
        "day_no",
        when(col("day_no") == sale_day, col("cents")).otherwise(0).alias("cents"),
    )
