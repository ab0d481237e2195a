"""Customer reports: top spenders, RFM scores, and cohort conversion and retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    lit,
    median,
    product,
    when,
)

from tallyhouse.domain import PERIOD_END
from tallyhouse.functions.dates import (
    day_of,
    timestamp_ntz_literal,
    format_year_month,
    month_index,
    month_of,
)
from tallyhouse.functions.numbers import from_cents, integer_divide
from tallyhouse.operators.ordering import OrderedRows
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.plans.lines import (
    build_priced_lines,
    aggregate_sales,
    join_registration,
)
from tallyhouse.plans.sales import get_customer_sort_order
from tallyhouse.sources.scratch import materialize


def top_customers_by_country(
    orders: DataFrame, products: DataFrame, customers: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` known customers by spend in each country, with name and city."""
    totals = aggregate_sales(build_priced_lines(orders, products), "customer_id")
    customer_sales = totals.join(
        customers.select("customer_id", "name", "city", "country"), "customer_id"
    )
    return get_top_n_per_group(
        customer_sales, ["country"], get_customer_sort_order(), n
    ).select(
        "country",
        "position",
        "customer_id",
        "name",
        "city",
        from_cents("cents").alias("total_spend"),
    )


def compute_rfm_metrics(
    orders: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``frequency`` and spend in ``cents`` from orders before ``as_of``."""
    prior_orders = orders.filter(
        col("customer_id").isNotNull()
        & (col("order_date") < timestamp_ntz_literal(as_of))
    )
    return (
        build_priced_lines(prior_orders, products)
        .groupBy("customer_id")
        .agg(
            datediff(
                day_of(timestamp_ntz_literal(as_of)), day_of(F.max("order_date"))
            ).alias("recency_days"),
            count("*").alias("frequency"),
            coalesce(F.sum("cents"), lit(0)).alias("cents"),
        )
    )


def customer_rfm_scores(
    orders: DataFrame, products: DataFrame, as_of: date = PERIOD_END
) -> DataFrame:
    """Score buyers from 1 to 5 by their exact quintile of recency, frequency and spend.

    A score depends on how many buyers rank strictly lower, so ties get the same score.
    """
    rfm_metrics = materialize(compute_rfm_metrics(orders, products, as_of))
    metric_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("cents"),
    }
    thresholds = _compute_score_thresholds(
        rfm_metrics.select(*(expr.alias(name) for name, expr in metric_exprs.items())),
        5,
    )

    def build_score_column(name: str) -> Column:
        result = lit(1)
        for score, threshold in thresholds.get(name, []):
            result = when(metric_exprs[name] >= threshold, score).otherwise(result)
        return result.alias(name)

    spend = from_cents("cents").alias("total_spend")
    return rfm_metrics.select(
        "customer_id",
        "recency_days",
        "frequency",
        spend,
        *map(build_score_column, metric_exprs)
    )


def _compute_score_thresholds(
    metrics: DataFrame, num_buckets: int
) -> dict[str, list[tuple[int, int]]]:
    """Return ascending ``(score, minimum value)`` pairs for the scores that occur in each column.

    These few thresholds allow every row to be scored by comparison, avoiding a join.
    """
    value_counts = (
        metrics.unpivot([], metrics.columns, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    row_count = metrics.count()
    ranked = OrderedRows(
        value_counts, ["value"], ["measure"], row_count * len(metrics.columns)
    ).scan(sums={"rank": "count"})
    preceding_count = col("rank") - col("count")
    scored = ranked.withColumn(
        "score", 1 + integer_divide(preceding_count * num_buckets, row_count)
    )
    thresholds: dict[str, list[tuple[int, int]]] = {}
    for measure, score, threshold in sorted(
        scored.groupBy("measure", "score").agg(F.min("value")).collect()
    ):
        thresholds.setdefault(measure, []).append((score, threshold))
    return thresholds


def cohort_retention(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each registration-month cohort."""
    cohort = month_of("registration_date").alias("cohort")
    lines = build_priced_lines(
        _filter_orders_after_registration(orders, customers),
        products,
        stored_orders=orders,
    )
    activity = (
        aggregate_sales(lines, "customer_id", cohort, "month")
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    cohort_sizes = customers.groupBy(cohort).agg(count("*").alias("cohort_size"))
    return activity.join(cohort_sizes, "cohort").select(
        format_year_month("cohort").alias("cohort_month"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        from_cents("cents").alias("revenue"),
    )


def signup_conversion(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute conversion counts and median days to first order for each registration-month cohort.

    The median is exact. Spark keeps one counter per distinct number of days, so memory usage is
    bounded by the date range rather than the cohort size.
    """
    first_orders = (
        _filter_orders_after_registration(orders, customers)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first"))
    )
    accounts = customers.filter("registration_date IS NOT NULL").join(
        first_orders, "customer_id", "left"
    )
    days_to_first_order = datediff(day_of("first"), day_of("registration_date"))
    return accounts.groupBy(
        format_year_month("registration_date").alias("cohort_month")
    ).agg(
        count("*").alias("customers"),
        count_if(days_to_first_order.isNull()).alias("never_ordered"),
        count_if(days_to_first_order < 30).alias("ordered_within_30_days"),
        median(days_to_first_order).alias("median_wait_days"),
    )


def repurchase_curve(
    orders: DataFrame, customers: DataFrame, as_of: date = PERIOD_END
) -> DataFrame:
    """Estimate the cumulative repurchase rate by days since a buyer's first order date.

    Recent buyers have had little time to repurchase, and treating them as churned would understate the
    rate. The Kaplan-Meier estimator handles this censoring: a buyer is at risk (``waiting``) only while
    observed before ``as_of``. The unpartitioned windows process just one row per distinct duration.
    """
    prior_orders = _filter_orders_after_registration(
        orders.filter(col("order_date") < timestamp_ntz_literal(as_of)), customers
    )
    order_days = prior_orders.select(
        "customer_id", day_of("order_date").alias("day")
    ).distinct()
    second_order_day = F.max(when(col("position") == 2, col("day")))
    duration_days = datediff(
        coalesce(second_order_day, date_sub(day_of(timestamp_ntz_literal(as_of)), 1)),
        F.min("day"),
    )
    survival_probability = product(1 - col("returned") / col("waiting")).over(
        Window.orderBy("wait_days")
    )
    return (
        get_top_n_per_group(order_days, ["customer_id"], [asc("day")], 2)
        .groupBy("customer_id")
        .agg(duration_days.alias("wait_days"), second_order_day.alias("second"))
        .groupBy("wait_days")
        .agg(count("*").alias("buyers"), count("second").alias("returned"))
        .withColumn("waiting", F.sum("buyers").over(Window.orderBy(desc("wait_days"))))
        .select(
            "wait_days",
            "waiting",
            "returned",
            (1 - survival_probability).alias("share_returned"),
        )
    )


def _filter_orders_after_registration(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    return join_registration(orders, customers, "inner").filter(
        "order_date >= registration_date"
    )
