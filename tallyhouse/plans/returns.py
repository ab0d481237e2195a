"""Match product returns to their original orders and compute return rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.plans.lines import build_priced_lines


def join_returns_to_orders(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Left-join distinct returns to their orders, with ``returned_quantity`` and a ``known_order`` flag.

    A Bloom filter prunes orders before the shuffle, and skewed ``order_id`` join keys are salted.
    """
    candidate_orders = BloomFilter(
        returns.filter("order_id IS NOT NULL"), "order_id"
    ).maybe(orders)
    return_lines = returns.select(
        "return_id",
        "order_id",
        col("quantity").alias("returned_quantity"),
        "return_date",
    )
    known_orders = candidate_orders.distinct().withColumn("known_order", lit(True))
    return join_dimension(
        return_lines.distinct(),
        known_orders,
        "order_id",
        "left",
        HotKeys(returns, "order_id"),
    )


def match_returns(
    returns: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Match each distinct return to its order, adding a ``verdict`` and, if unmatched, a ``reason``.

    A return is matched if its order and product exist, both the ordered and returned quantities are
    positive, and it does not predate the order. A null timestamp does not prevent a match.
    """
    joined = join_returns_to_orders(returns, orders)
    reason = (
        when(isnull("known_order"), "unknown_order")
        .when(isnull("known_product"), "unknown_product")
        .when(coalesce("quantity", lit(0)) <= 0, "nothing_bought")
        .when(coalesce("returned_quantity", lit(0)) <= 0, "nothing_returned")
        .when(col("return_date") < col("order_date"), "before_order")
    )
    verdict = when(reason.isNull(), "matched").otherwise("unmatched")
    return build_priced_lines(joined, products, "left", stored_orders=orders).select(
        *joined.drop("known_order").columns,
        reason.alias("reason"),
        verdict.alias("verdict")
    )


def return_rates(
    match_results: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate purchases and returns per product, using the output of ``match_returns``.

    Returned units are capped at each order's quantity, so ``return_rate`` is in [0, 1], or null without purchases.
    """
    purchases = (
        orders.filter("quantity > 0")
        .select("order_id", "product_id", "quantity")
        .distinct()
    )
    purchase_totals = purchases.groupBy("product_id").agg(
        count("*").alias("purchases"), F.sum("quantity").alias("units_bought")
    )
    return_totals = (
        match_results.filter("verdict = 'matched'")
        .groupBy("order_id", "product_id", "quantity")
        .agg(
            count("*").alias("parcels"),
            least(F.sum("returned_quantity"), col("quantity")).alias("units"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("parcels").alias("matched_returns"),
            F.sum("units").alias("units_returned"),
        )
    )
    totals = (
        products.select("product_id")
        .join(purchase_totals, "product_id", "left")
        .join(return_totals, "product_id", "left")
    )
    return totals.fillna(0).withColumn(
        "return_rate", try_divide("units_returned", "units_bought")
    )
