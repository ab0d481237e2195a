"""Weekly seasonality for synthetic order timestamps, so load tests reproduce real traffic peaks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, hour, lit, pmod, weekday, when

from tallyhouse.functions.dates import (
    day_of,
    timestamp_ntz_literal,
    add_seconds,
    seconds_between,
)
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.operators.sampling import WeightedSampler
from tallyhouse.sources.scratch import materialize
from tallyhouse.synthesis.settings import Settings

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_WEEK = 7 * 24 * _SECONDS_PER_HOUR
_REFERENCE_MONDAY = date(1970, 1, 5)


def compute_weekly_seasonality(
    orders: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Count the ``orders`` in the configured period by ``hour`` of the week, where hour 0 is Monday 00:00."""
    in_period = col("order_date").between(
        timestamp_ntz_literal(settings.period_start),
        timestamp_ntz_literal(settings.period_end),
    )
    hour_of_week = weekday(day_of("order_date")) * 24 + hour("order_date")
    return materialize(
        orders.filter(in_period)
        .groupBy(hour_of_week.alias("hour"))
        .agg(F.count("*").alias("orders"))
    )


def apply_weekly_seasonality(
    orders: DataFrame,
    count: int,
    seasonality: DataFrame,
    rng: KeyedRandom,
    end_date: date,
) -> DataFrame:
    """Reassign each of ``count`` orders to an hour sampled from ``seasonality``, in a uniformly sampled week.

    An order keeps its timestamp if that hour does not occur between its ``registration_date`` and ``end_date``.
    """
    hour_sampler = WeightedSampler(seasonality, "hour", "orders")
    if hour_sampler.is_empty():
        return orders
    second_of_week = col("hour") * _SECONDS_PER_HOUR + rng.integer(
        "second", 0, _SECONDS_PER_HOUR - 1
    )
    offset_seconds = pmod(
        second_of_week
        - seconds_between(
            timestamp_ntz_literal(_REFERENCE_MONDAY), "registration_date"
        ),
        lit(_SECONDS_PER_WEEK),
    )
    week_offset = rng.integer("week", 0, col("weeks") - 1)
    new_order_date = when(
        col("weeks") > 0, add_seconds("first_chance", week_offset * _SECONDS_PER_WEEK)
    ).otherwise(col("order_date"))
    return (
        hour_sampler.draw(orders, count, rng, "hour")
        .withColumn("first_chance", add_seconds("registration_date", offset_seconds))
        .withColumn(
            "weeks",
            ceil(
                -seconds_between(timestamp_ntz_literal(end_date), "first_chance")
                / _SECONDS_PER_WEEK
            ),
        )
        .withColumn("order_date", new_order_date)
        .select(*orders.columns)
    )
