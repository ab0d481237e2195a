"""Synthetic order generation based on heavy-tailed customer and product popularity."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint

from tallyhouse.domain import DEFAULT_SEED, QUANTITY_RANGE
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.operators.sampling import WeightedSampler
from tallyhouse.operators.spans import generate_sequential_ids
from tallyhouse.sources.schemas import ORDERS, conform_to_schema
from tallyhouse.synthesis.rhythm import apply_weekly_seasonality
from tallyhouse.synthesis.settings import Settings

# Weights are scaled by this factor and rounded to integers so their cumulative sum is exact. Very heavy
# tails use a smaller scale so the total fits in _TOTAL_BITS bits.
_WEIGHT_SCALE = 1_000
_TOTAL_BITS = 60
_CUSTOMER_POPULARITY = "customer_popularity"


def _draw_customer_weight(settings: Settings) -> Column:
    return KeyedRandom(settings.seed, "customer_id").pareto(
        _CUSTOMER_POPULARITY, settings.customer_shape
    )


def _draw_product_weight(settings: Settings) -> Column:
    return KeyedRandom(settings.seed, "product_id").pareto(
        "product_popularity", settings.product_shape
    )


def _build_weighted_sampler(
    entities: DataFrame, key: str, weight: Column
) -> WeightedSampler:
    total_weight = entities.agg(F.sum(weight)).first()[0] or 1.0
    if not math.isfinite(total_weight):
        raise ValueError(
            f"the Pareto shape is too low for the weights of {key} to be finite"
        )
    # Use a power of two so the scale does not depend on floating-point summation order.
    scale = min(
        _WEIGHT_SCALE, 2.0 ** (_TOTAL_BITS - math.ceil(math.log2(total_weight)))
    )
    return WeightedSampler(
        entities.withColumn("weight", rint(weight * scale).cast("bigint")),
        key,
        "weight",
    )


def customer_pareto_weights(
    customers: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return each customer's uniform draw ``u``, Pareto ``weight`` and ``probability`` of being assigned an order."""
    u = KeyedRandom(settings.seed, "customer_id").uniform(_CUSTOMER_POPULARITY)
    weights = customers.select(
        "customer_id", u.alias("u"), _draw_customer_weight(settings).alias("weight")
    )
    return weights.withColumn(
        "probability", col("weight") / weights.agg(F.sum("weight")).scalar()
    )


def make_orders(
    customers: DataFrame,
    products: DataFrame,
    count: int,
    settings: Settings = Settings(),
    seasonality: DataFrame | None = None,
) -> DataFrame:
    """Generate orders with IDs 1 to ``count``, sampling customers and products independently by popularity.

    Order timestamps fall between the customer's registration and the end of the period, so customers
    without a registration date get no orders. Timestamps are uniformly distributed unless
    ``seasonality`` from ``compute_weekly_seasonality`` is given.
    """
    registered_customers = customers.filter("registration_date IS NOT NULL").select(
        "customer_id", "registration_date"
    )
    customer_sampler = _build_weighted_sampler(
        registered_customers, "customer_id", _draw_customer_weight(settings)
    )
    product_sampler = _build_weighted_sampler(
        products.select("product_id"), "product_id", _draw_product_weight(settings)
    )
    if count > 0 and (customer_sampler.is_empty() or product_sampler.is_empty()):
        raise ValueError("orders need at least one registered customer and one product")

    rng = KeyedRandom(settings.seed, "order_id")
    orders = generate_sequential_ids(customers.sparkSession, count, "order_id")
    orders = customer_sampler.draw(orders, count, rng, "buyer")
    orders = product_sampler.draw(orders, count, rng, "product")
    attributes = {
        "quantity": rng.integer("quantity", *QUANTITY_RANGE),
        "order_date": rng.time_between(
            "order_date",
            "registration_date",
            timestamp_ntz_literal(settings.period_end),
        ),
    }
    orders = orders.withColumns(attributes)
    if seasonality is not None:
        orders = apply_weekly_seasonality(
            orders, count, seasonality, rng, settings.period_end
        )
    return conform_to_schema(orders, ORDERS)


def weighted_product_sample(
    products: DataFrame, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``count`` products with replacement, weighted by stock."""
    sampler = WeightedSampler(
        products.select("product_id", "stock"), "product_id", "stock"
    )
    draw_ids = generate_sequential_ids(products.sparkSession, count, "draw_no")
    return sampler.draw(
        draw_ids, count, KeyedRandom(seed, "draw_no"), "stock_unit"
    ).select("draw_no", "product_id")
