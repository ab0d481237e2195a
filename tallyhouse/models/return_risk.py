"""Return probability model, trained on purchases whose return window closed before a cutoff.

A product's return rate is shrunk towards that of its peer group (same category and rating), and a customer's
actual returns are compared with the expected returns for their products. A logistic regression combines the
two features. Training uses leave-one-out rates to prevent target leakage.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.models import DEFAULT_CUTOFF
from tallyhouse.models.regression import fit_logistic_probability
from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.operators.sizing import choose_bounded_partition_count
from tallyhouse.plans.lines import filter_catalogued_orders
from tallyhouse.plans.returns import join_returns_to_orders
from tallyhouse.sources.scratch import materialize, delete_materialized

# Pseudo-counts that shrink product rates towards the peer rate and customer returns towards the expected count.
_PRIOR_PURCHASES = 40
_PRIOR_RETURNS = 1

_PURCHASES_PER_TASK = 1_000_000


def return_risk_model(
    orders: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 92,
    return_days: int = 30,
) -> DataFrame:
    """Predict the ``probability`` of a return within ``return_days`` for each purchase in the horizon.

    The ``returned`` column holds the actual outcome.
    """
    filtered_orders = orders.filter(
        (col("quantity") > 0)
        & (col("order_date") < timestamp_ntz_literal(cutoff + timedelta(horizon_days)))
    )
    delay = col("return_date") - col("order_date")
    in_return_window = (delay >= lit(timedelta(0))) & (
        delay < lit(timedelta(return_days))
    )
    is_valid_return = in_return_window & (col("returned_quantity") > 0)
    returned_orders = (
        join_returns_to_orders(returns, filtered_orders)
        .filter(is_valid_return)
        .select("order_id", lit(True).alias("returned"))
        .distinct()
    )
    period_flags = {
        "settled": col("order_date")
        <= timestamp_ntz_literal(cutoff - timedelta(return_days)),
        "upcoming": col("order_date") >= timestamp_ntz_literal(cutoff),
    }
    # The full history is shuffled and materialized several times, so each step keeps only what is needed downstream.
    purchases = materialize(
        filter_catalogued_orders(filtered_orders, products)
        .withColumns(period_flags)
        .select("order_id", "customer_id", "product_id", *period_flags)
        .repartition(
            choose_bounded_partition_count(orders, orders.count(), _PURCHASES_PER_TASK),
            "order_id",
        )
        .dropDuplicates(["order_id"])
        .join(returned_orders.hint("shuffle_hash"), "order_id", "left")
        .fillna({"returned": False})
        .withColumn("order_id", when(col("upcoming"), col("order_id")))
    )

    settled_flag = col("settled").cast("int")
    return_flag = (col("settled") & col("returned")).cast("int")
    rate = (
        col("product_returns") - return_flag + _PRIOR_PURCHASES * col("peer_rate")
    ) / (col("product_purchases") - settled_flag + _PRIOR_PURCHASES)
    with_stats = join_dimension(
        purchases, _compute_product_return_stats(purchases, products), "product_id"
    )
    passthrough_cols = ["order_id", *period_flags, "returned"]
    with_rates = materialize(
        with_stats.select(*passthrough_cols, "customer_id", rate.alias("rate"))
    )
    history = with_rates.filter("settled").groupBy("customer_id")
    customer_stats = history.agg(
        F.sum(return_flag).alias("actual"), F.sum("rate").alias("expected")
    )

    def leave_one_out(total_col: str, row_value: Column) -> Column:
        return coalesce(col(total_col) - row_value, lit(0)) + _PRIOR_RETURNS

    propensity = log(
        leave_one_out("actual", return_flag)
        / leave_one_out("expected", settled_flag * col("rate"))
    )
    examples = join_dimension(
        with_rates,
        materialize(customer_stats),
        "customer_id",
        "left",
        HotKeys(purchases, "customer_id"),
    )
    examples = materialize(
        examples.select(*passthrough_cols, "rate", propensity.alias("habit"))
    )
    delete_materialized(purchases, with_rates)
    features = [log(col("rate") / (1 - col("rate"))), col("habit")]
    probability = fit_logistic_probability(
        examples.filter("settled"), features, "returned"
    )
    return examples.filter("upcoming").select(
        "order_id", probability.alias("probability"), "returned"
    )


def _compute_product_return_stats(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each product's settled purchase and return counts, and its peer rate (strictly between 0 and 1)."""
    counts = count("*").alias("product_purchases"), count_if("returned").alias(
        "product_returns"
    )
    peer_key = xxhash64("category", floor("rating")).alias("peers")
    history = purchases.filter("settled").groupBy("product_id").agg(*counts)
    stats = materialize(
        products.select("product_id", peer_key)
        .join(history, "product_id", "left")
        .fillna(0)
    )
    total_purchases = F.sum("product_purchases")
    total_returns = F.sum("product_returns")
    global_rate = stats.agg((total_returns + 1) / (total_purchases + 2)).first()[0]
    peer_rate = (total_returns + _PRIOR_PURCHASES * lit(global_rate)) / (
        total_purchases + _PRIOR_PURCHASES
    )
    return materialize(
        join_dimension(
            stats, stats.groupBy("peers").agg(peer_rate.alias("peer_rate")), "peers"
        )
    )
