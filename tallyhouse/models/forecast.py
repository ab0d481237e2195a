"""Daily revenue forecast per category, modelled as level * weekday profile * seasonality.

All three factors are ratios of sums over daily totals, so the model is fitted by aggregation, for
all categories at once.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    pmod,
    posexplode,
    rint,
    when,
)

from tallyhouse.functions.dates import day_of, timestamp_ntz_literal
from tallyhouse.functions.numbers import from_cents
from tallyhouse.models import DEFAULT_CUTOFF
from tallyhouse.plans.lines import aggregate_sales_by_period
from tallyhouse.sources.scratch import materialize

# All lookback windows are whole weeks, so every weekday is equally represented.
_LEVEL_DAYS = 28
_SHARE_DAYS = 91
_YEAR_DAYS = 364

# The seasonal factor is estimated from a single prior year, so it is clamped to this range.
_SEASON_RANGE = (0.5, 2.0)


def category_revenue_forecast(
    orders: DataFrame,
    products: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual revenue for each category and day of the horizon.

    The level is the store's mean revenue over the last four weeks, allocated to categories by their
    share of the last quarter. The weekday profile is estimated from the last year. The seasonal factor
    is the ratio of mean daily revenue in the same horizon a year ago to that in the four weeks before it.
    """
    filtered_orders = orders.filter(
        col("order_date") < timestamp_ntz_literal(cutoff + timedelta(horizon_days))
    )
    sales = aggregate_sales_by_period(
        filtered_orders,
        products.filter("category IS NOT NULL"),
        "order_day",
        "category",
    )
    offset = datediff("order_day", day_of(timestamp_ntz_literal(cutoff))).alias(
        "offset"
    )
    daily_sales = materialize(sales.select("category", offset, "cents"))
    history = daily_sales.filter("offset < 0")

    factors = lit(_compute_daily_factors(history, horizon_days))
    forecasts = (
        history.groupBy("category")
        .agg(_sum_revenue_cents(-_SHARE_DAYS, 0).alias("last_quarter"))
        .select("*", posexplode(factors).alias("offset", "factor"))
    )
    return forecasts.join(daily_sales, ["category", "offset"], "left").select(
        "category",
        date_add(day_of(timestamp_ntz_literal(cutoff)), "offset").alias("order_day"),
        from_cents(rint(col("last_quarter") * col("factor"))).alias("forecast_revenue"),
        from_cents(coalesce("cents", lit(0))).alias("actual_revenue"),
    )


def _sum_revenue_cents(start: int, end: int, weekday: int | None = None) -> Column:
    """Sum revenue in cents for ``offset`` in ``[start, end)``. Days with net refunds count as zero."""
    condition = col("offset").between(start, end - 1)
    if weekday is not None:
        condition &= pmod("offset", lit(7)) == weekday
    return coalesce(F.sum(when(condition & (col("cents") > 0), col("cents"))), lit(0))


def _compute_daily_factors(history: DataFrame, horizon_days: int) -> list[float]:
    """Return each horizon day's expected revenue as a multiple of the last quarter's total."""
    season_days = min(horizon_days, _YEAR_DAYS)
    (
        quarter_total,
        recent_total,
        prior_year_base,
        prior_year_horizon,
        *weekday_totals,
    ) = history.agg(
        _sum_revenue_cents(-_SHARE_DAYS, 0),
        _sum_revenue_cents(-_LEVEL_DAYS, 0),
        _sum_revenue_cents(-_YEAR_DAYS - _LEVEL_DAYS, -_YEAR_DAYS),
        _sum_revenue_cents(-_YEAR_DAYS, -_YEAR_DAYS + season_days),
        *(_sum_revenue_cents(-_YEAR_DAYS, 0, weekday) for weekday in range(7)),
    ).first()
    if quarter_total == 0:
        return [0.0] * horizon_days
    seasonal_factor = 1.0
    if prior_year_base and prior_year_horizon:
        observed_ratio = (prior_year_horizon / season_days) / (
            prior_year_base / _LEVEL_DAYS
        )
        seasonal_factor = min(max(observed_ratio, _SEASON_RANGE[0]), _SEASON_RANGE[1])
    weekly_factor = 7 * seasonal_factor * recent_total / _LEVEL_DAYS / quarter_total
    return [
        weekly_factor * weekday_totals[day % 7] / sum(weekday_totals)
        for day in range(horizon_days)
    ]
