"""Synthetic data settings and parameter estimation from real tables."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, log, stddev_pop, when

from tallyhouse import domain
from tallyhouse.functions.numbers import clip, integer_divide
from tallyhouse.plans.lines import unpivot_customer_and_product


@dataclass(frozen=True)
class Sizes:
    """Row counts for the synthetic tables."""

    customers: int = 500_000
    products: int = 50_000
    orders: int = 10_000_000


@dataclass(frozen=True)
class Settings:
    """Seed and distribution parameters for synthetic data. A lower Pareto shape makes demand more skewed."""

    seed: int = domain.DEFAULT_SEED
    period_start: date = domain.PERIOD_START
    period_end: date = domain.PERIOD_END
    age_mean: float = domain.AGE_MEAN
    age_deviation: float = domain.AGE_STDDEV
    price_min: float = domain.PRICE_RANGE[0]
    price_max: float = domain.PRICE_RANGE[1]
    customer_shape: float = domain.PARETO_SHAPE
    product_shape: float = domain.PARETO_SHAPE

    def fitted(self, estimates: DataFrame) -> "Settings":
        """Return a copy updated with the non-null estimates from ``fit_parameters`` (at most six rows)."""
        return replace(self, **dict(estimates.filter("estimate IS NOT NULL").collect()))


def fit_parameters(
    customers: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return an ``estimate`` per ``parameter`` for the age distribution, price range and demand tail indices."""
    age = clip("age", *domain.AGE_RANGE)
    age_stats = customers.agg(
        avg(age).alias("age_mean"), stddev_pop(age).alias("age_deviation")
    )
    price_stats = products.filter("price > 0").agg(
        F.min("price").alias("price_min"), F.max("price").alias("price_max")
    )
    age_stats, price_stats, tail_indices = (
        df.unpivot([], df.columns, "parameter", "estimate")
        for df in (age_stats, price_stats, _estimate_tail_indices(orders))
    )
    return age_stats.unionByName(price_stats).unionByName(tail_indices)


def _estimate_tail_indices(orders: DataFrame) -> DataFrame:
    """Apply the Hill estimator to the top 10% of customers and of products by order count.

    The estimator runs on a histogram of order counts. N orders yield fewer than sqrt(2N) distinct
    counts, so the window partitions stay small at any scale.
    """
    order_counts = (
        unpivot_customer_and_product(orders)
        .groupBy("entity", "entity_id")
        .agg(count("*").alias("orders"))
    )
    histogram = order_counts.groupBy("entity", "orders").agg(count("*").alias("ids"))
    window = Window.partitionBy("entity")
    ranked_df = histogram.withColumns(
        {
            "tail": integer_divide(F.sum("ids").over(window), 10),
            "rank": F.sum("ids").over(window.orderBy(desc("orders"))),
        }
    )
    threshold = F.max(when(col("rank") > col("tail"), col("orders"))).over(window)
    tail_df = ranked_df.withColumn("threshold", threshold).filter("orders > threshold")
    weighted_log_excess = (
        col("ids") * log(col("orders") / col("threshold")) / col("tail")
    )
    return tail_df.agg(
        *(
            (1 / F.sum(when(col("entity") == entity, weighted_log_excess))).alias(
                f"{entity}_shape"
            )
            for entity in ("customer", "product")
        )
    )
