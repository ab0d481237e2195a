"""Repeat purchase and future spend prediction for existing buyers.

Both models are trained on historical customer snapshots labelled with subsequent outcomes, and
then score the snapshot taken at the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from tallyhouse.functions.dates import day_of, timestamp_ntz_literal
from tallyhouse.functions.numbers import from_cents
from tallyhouse.models import DEFAULT_CUTOFF
from tallyhouse.models.regression import (
    REG_PARAM,
    assemble_features,
    linear_predictor,
    fit_logistic_probability,
)
from tallyhouse.plans.lines import build_priced_lines
from tallyhouse.sources.scratch import materialize

_QUARTER_DAYS = 91
_YEAR_DAYS = 364
_ACTIVITY_FEATURES = ("recency", "tenure", "lines_ever", "weeks_year", "weeks_quarter")


def repeat_purchase_model(
    orders: DataFrame,
    products: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 92,
) -> DataFrame:
    """Return each past buyer's ``probability`` of ordering within the horizon and the outcome, ``bought``."""
    snapshots = _snapshots(orders, products, cutoff, horizon_days)
    probability = _fit_purchase_probability(snapshots.filter("days_back > 0"))
    return snapshots.filter("days_back = 0").select(
        "customer_id", probability.alias("probability"), "bought"
    )


def customer_value_model(
    orders: DataFrame,
    products: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 92,
) -> DataFrame:
    """Return each past buyer's predicted and actual spend within the horizon.

    Spend is zero-inflated and heavy-tailed, so a single regression fits poorly. This two-part model
    fits purchase probability and spend conditional on a purchase separately, then multiplies them.
    """
    snapshots = _snapshots(orders, products, cutoff, horizon_days)
    training = snapshots.filter("days_back > 0")
    predicted = _fit_purchase_probability(training) * _fit_conditional_spend(
        training.filter("bought")
    )
    return snapshots.filter("days_back = 0").select(
        "customer_id",
        predicted.alias("predicted_spend"),
        col("later_spend").alias("actual_spend"),
    )


def _snapshots(
    orders: DataFrame, products: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each buyer's features and labels as of ``days_back`` days before the cutoff.

    Training uses the latest complete horizon and the same season a year ago. All snapshots are
    computed in one aggregation, which shuffles one row per buyer per task.
    """
    horizon_end = timestamp_ntz_literal(cutoff + timedelta(horizon_days))
    filtered_orders = orders.filter(
        col("customer_id").isNotNull() & (col("order_date") < horizon_end)
    )
    lines = build_priced_lines(filtered_orders, products).withColumn(
        "age", datediff(day_of(timestamp_ntz_literal(cutoff)), "order_day")
    )
    snapshot_offsets = sorted({0, horizon_days, max(horizon_days, 365)})
    snapshots = array(
        *(_snapshot(days_back, horizon_days) for days_back in snapshot_offsets)
    )
    buyers = lines.groupBy("customer_id").agg(snapshots.alias("snapshots"))
    return materialize(
        buyers.select("customer_id", inline("snapshots")).filter("lines_ever > 0")
    )


def _snapshot(days_back: int, horizon_days: int) -> Column:
    """Aggregate a buyer's order lines into features and labels. The ``age`` column is days before the cutoff."""
    age = col("age") - days_back
    in_history = age >= 1
    in_horizon = age.between(1 - horizon_days, 0)
    in_last_quarter = age.between(1, _QUARTER_DAYS)
    in_last_year = age.between(1, _YEAR_DAYS)
    # Use one bit per week of the last year to count active weeks without a distinct aggregate.
    week_mask = bit_or(
        when(
            in_last_year, expr(f"1L << CAST((age - {days_back + 1}) DIV 7 AS INT)")
        ).otherwise(0)
    )

    def sum_spend(condition: Column) -> Column:
        return from_cents(coalesce(F.sum(when(condition, col("cents"))), lit(0)))

    return struct(
        lit(days_back).alias("days_back"),
        F.min(when(in_history, age)).alias("recency"),
        (F.max("age") - days_back).alias("tenure"),
        count_if(in_history).alias("lines_ever"),
        count_if(in_last_year).alias("lines_year"),
        bit_count(week_mask).alias("weeks_year"),
        bit_count(week_mask.bitwiseAND(2 ** (_QUARTER_DAYS // 7) - 1)).alias(
            "weeks_quarter"
        ),
        sum_spend(in_history).alias("spend_ever"),
        sum_spend(in_last_year).alias("spend_year"),
        sum_spend(in_last_quarter).alias("spend_quarter"),
        bool_or(in_horizon).alias("bought"),
        sum_spend(in_horizon).alias("later_spend"),
    )


def _fit_purchase_probability(training: DataFrame) -> Column:
    """Fit a logistic regression on recency, tenure and frequency features."""
    return fit_logistic_probability(
        training, [log1p(name) for name in _ACTIVITY_FEATURES], "bought"
    )


def _fit_conditional_spend(buyers: DataFrame) -> Column:
    """Fit a linear regression on past spend, so predictions scale with account size.

    Highly active accounts have higher spend variance and are down-weighted so that none dominates the fit.
    """
    min_spend, max_spend = buyers.agg(
        F.min("later_spend"), F.max("later_spend")
    ).first()
    if min_spend == max_spend:
        return lit(max(max_spend or 0.0, 0.0))
    features = [
        col("spend_ever") / col("lines_ever"),
        col("spend_year"),
        col("spend_quarter"),
    ]
    weight = 1 / (1 + col("lines_year"))
    examples = buyers.select(
        assemble_features(features),
        col("later_spend").alias("label"),
        weight.alias("weight"),
    )
    model = LinearRegression(
        regParam=REG_PARAM, weightCol="weight", solver="normal"
    ).fit(examples)
    return greatest(
        linear_predictor(features, model.coefficients, model.intercept), lit(0.0)
    )
