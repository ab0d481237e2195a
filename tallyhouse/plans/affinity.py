"""Product affinity reports: purchase sequences, market basket analysis and buyer overlap."""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    product,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallyhouse.domain import DEFAULT_SEED
from tallyhouse.functions.dates import day_of
from tallyhouse.operators.blocks import Derivation
from tallyhouse.operators.communities import detect_communities
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordering import OrderedRows
from tallyhouse.operators.pagerank import compute_pagerank
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.operators.similarity import find_similar_sets
from tallyhouse.plans.lines import build_catalogue_filter, filter_catalogued_orders
from tallyhouse.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    delete_materialized,
)


def get_purchases(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return orders of catalogued products with a non-null customer ID and order date."""
    return _filter_purchases(orders, build_catalogue_filter(orders, products))


def _filter_purchases(orders: DataFrame, catalogued: Derivation) -> DataFrame:
    valid_orders = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    return catalogued(valid_orders).select(
        "customer_id", "order_date", "order_id", "product_id"
    )


def get_product_transitions(
    orders: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return one row for each pair of a customer's consecutive orders with different products.

    If ``products`` is omitted, ``orders`` must already be filtered by ``get_purchases``.
    """
    purchase_filter = (
        None
        if products is None
        else partial(
            _filter_purchases, catalogued=build_catalogue_filter(orders, products)
        )
    )
    sequences = OrderedRows(
        orders, ["order_date", "order_id"], ["customer_id"], derive=purchase_filter
    )
    return (
        sequences.scan(previous={"earlier": "product_id"})
        .filter("earlier != product_id")
        .select(
            col("earlier").alias("product_id"),
            col("product_id").alias("next_product_id"),
        )
    )


def count_product_transitions(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count transitions from each ``product_id`` to each ``next_product_id`` as ``moves``."""
    return (
        get_product_transitions(orders, products)
        .groupBy("product_id", "next_product_id")
        .agg(count("*").alias("moves"))
    )


def products_bought_next(
    orders: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """For each product, return the ``n`` other products its buyers most often order next."""
    transition_counts = materialize(count_product_transitions(orders, products))
    top_transitions = get_top_n_per_group(
        transition_counts, ["product_id"], [desc("moves"), asc("next_product_id")], n
    )
    outgoing_totals = transition_counts.groupBy("product_id").agg(
        F.sum("moves").alias("all_moves")
    )
    share = col("moves") / col("all_moves")
    return top_transitions.join(outgoing_totals, "product_id").select(
        "product_id", "position", "next_product_id", "moves", share.alias("move_share")
    )


def product_pagerank(
    orders: DataFrame, products: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the weighted graph of purchase transitions."""
    edges = count_product_transitions(orders, products).toDF(
        "source", "target", "weight"
    )
    scores = compute_pagerank(
        products.select(col("product_id").alias("node")), edges, damping
    )
    return scores.withColumnRenamed("node", "product_id")


def product_communities(
    orders: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Detect product communities using only the graph of purchase transitions.

    ``community_id`` is the community's minimum ``product_id``. Products with no transitions are singletons.
    """
    memberships = materialize_with_cleanup(
        orders.sparkSession,
        lambda: detect_communities(count_product_transitions(orders, products), seed),
    )
    community_stats = memberships.groupBy("community").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    assignments = join_dimension(
        memberships, community_stats, "community"
    ).withColumnRenamed("node", "product_id")
    return products.join(assignments, "product_id", "left").select(
        "product_id",
        coalesce("smallest", "product_id").alias("community_id"),
        coalesce("size", lit(1)).alias("community_size"),
    )


def similar_products(
    orders: DataFrame, products: DataFrame, threshold: float = 0.2
) -> DataFrame:
    """Return all product pairs whose buyer sets have a Jaccard similarity of at least ``threshold``."""
    valid_orders = filter_catalogued_orders(
        orders.filter("customer_id IS NOT NULL"), products
    )
    buyers = valid_orders.select(
        col("product_id").alias("set_id"), col("customer_id").alias("member")
    )
    return find_similar_sets(buyers, threshold).toDF(
        "product_a", "product_b", "similarity"
    )


def frequent_product_sets(
    orders: DataFrame, products: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find product itemsets with support of at least ``min_share`` that occur in two or more baskets.

    A basket contains one customer's orders on one day. ``lift`` is the ratio of an itemset's observed
    frequency to the frequency expected if its products were bought independently.

    Products with too few rows to be frequent are pruned before baskets are collected into arrays. This
    bounds even a reseller's basket to about twice the mean rows per basket divided by ``min_share``.
    """
    min_support = Fraction(str(min_share))
    purchases = materialize(
        get_purchases(orders, products).select(
            "customer_id", day_of("order_date"), "product_id"
        )
    )
    approx_basket_count = purchases.agg(
        approx_count_distinct(xxhash64("customer_id", "order_date"))
    ).first()[0]
    baskets = materialize(
        _build_weighted_baskets(
            purchases, math.ceil(approx_basket_count // 2 * min_support)
        )
    )
    basket_count = baskets.agg(F.sum("weight")).first()[0] or 0
    # Half the estimate is almost always below the true count. If it is above, rebuild to keep the result exact.
    if basket_count < approx_basket_count // 2:
        baskets = materialize(
            _build_weighted_baskets(purchases, math.ceil(basket_count * min_support))
        )
    delete_materialized(purchases)

    itemsets = find_frequent_itemsets(
        baskets, max(2, math.ceil(basket_count * min_support))
    ).toDF("product_ids", "baskets")
    item_counts = (
        itemsets.filter(size("product_ids") == 1)
        .select(explode("product_ids"), "baskets")
        .toDF("member", "own")
    )
    expected_count = product(col("own") / basket_count) * basket_count
    return (
        itemsets.filter(size("product_ids") > 1)
        .withColumn("member", explode("product_ids"))
        .join(item_counts, "member")
        .groupBy("product_ids", "baskets")
        .agg((col("baskets") / expected_count).alias("lift"))
    )


def _build_weighted_baskets(purchases: DataFrame, min_rows: int) -> DataFrame:
    """Count baskets per distinct set of ``items`` as ``weight``, pruning products with fewer than ``min_rows`` rows."""
    candidates = materialize(
        purchases.groupBy("product_id").count().filter(col("count") >= min_rows)
    )
    items = sort_array(collect_set(when(isnotnull("count"), col("product_id")))).alias(
        "items"
    )
    baskets = (
        join_dimension(purchases, candidates, "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(items)
    )
    return baskets.groupBy("items").agg(count("*").alias("weight"))
