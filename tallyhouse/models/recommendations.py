"""Product recommendations from popularity and item-to-item association rules.

A product's score for a customer is its share of all purchases plus its rule gain averaged over the
customer's purchased products. Products with no matching rule are scored by share alone, so only the
top of the popularity ranking needs to be considered. This gives the exact top scores over the whole
catalogue at a cost that scales with the number of purchases rather than customers times products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    stack,
    struct,
    transform,
)

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.numbers import integer_divide
from tallyhouse.models import DEFAULT_CUTOFF
from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.operators.sizing import choose_bounded_partition_count
from tallyhouse.operators.spans import explode_range
from tallyhouse.plans.affinity import get_product_transitions, get_purchases
from tallyhouse.sources.scratch import materialize

# Pseudo-count of transitions that prevents overconfident rules for rarely sold products.
_PRIOR_STEPS = 5

# Fixed-point scale for shares. Integer arithmetic keeps ties independent of summation order.
_WHOLE = 10**12

# Candidates for customers with more distinct products than this are distributed across tasks.
_LARGE_HOLDING = 1_000

# Each purchased product expands into several candidates, which a task aggregates in memory.
_OWNED_PER_TASK = 200_000


def product_recommendations(
    orders: DataFrame,
    products: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    n: int = 10,
    min_support: int = 3,
    min_gain: float = 0.015,
) -> DataFrame:
    """Return the top ``n`` unpurchased products for each customer who bought before the cutoff.

    Two products form a rule if they were ordered consecutively at least ``min_support`` times and
    the rule's confidence exceeds the consequent's overall share by at least ``min_gain``.
    """
    history = orders.filter(col("order_date") < timestamp_ntz_literal(cutoff))
    purchases = materialize(
        get_purchases(history, products).select("customer_id", "product_id").distinct()
    )
    popularity = materialize(_rank_by_popularity(purchases, products))
    rules = materialize(
        _mine_association_rules(
            get_product_transitions(history, products),
            popularity,
            min_support,
            min_gain,
        )
    )

    product_counts = purchases.groupBy("customer_id").agg(count("*").alias("holding"))
    heavy_buyers = materialize(product_counts.filter(col("holding") > _LARGE_HOLDING))
    tagged_purchases = join_dimension(purchases, heavy_buyers, "customer_id", "left")
    hot_keys = HotKeys(purchases, "product_id")
    regular_rows = join_dimension(
        tagged_purchases.filter("holding IS NULL"),
        rules,
        "product_id",
        "left",
        hot_keys,
    )
    skewed_rows = join_dimension(
        tagged_purchases.filter("holding IS NOT NULL"),
        rules,
        "product_id",
        "left",
        hot_keys,
    )
    local_candidates = _generate_local_candidates(
        regular_rows,
        popularity,
        n,
        choose_bounded_partition_count(purchases, purchases.count(), _OWNED_PER_TASK),
    )
    return _select_top_candidates(local_candidates, n).unionByName(
        _select_top_candidates(
            _generate_distributed_candidates(skewed_rows, heavy_buyers, popularity, n),
            n,
        )
    )


def _generate_local_candidates(
    purchases: DataFrame, popularity: DataFrame, n: int, num_partitions: int
) -> DataFrame:
    """Generate candidates for regular customers in the task that ranks them, avoiding a candidate shuffle.

    For a customer with k products, the k + n most popular include n unpurchased ones, or all that exist.
    """

    def build_candidate(product: Column, share: Column, gain: Column) -> Column:
        return struct(
            product.alias("product_id"),
            share.alias("share"),
            gain.cast("bigint").alias("gain"),
        )

    ranked = struct(
        "rank",
        build_candidate(col("product_id"), col("share"), lit(0)).alias("candidate"),
    )
    top_products = popularity.filter(col("rank") <= _LARGE_HOLDING + n).agg(
        sort_array(collect_list(ranked))["candidate"]
    )
    num_owned = size("owned")
    candidates = concat(
        transform(
            "rules",
            lambda rule: build_candidate(
                rule.product_id, rule.share, integer_divide(rule.gain, num_owned)
            ),
        ),
        F.slice(top_products.scalar(), 1, num_owned + n),
        transform(
            "owned", lambda product: build_candidate(product, lit(-_WHOLE), lit(0))
        ),
    )
    return (
        purchases.repartition(num_partitions, "customer_id")
        .groupBy("customer_id")
        .agg(
            collect_list("product_id").alias("owned"),
            flatten(collect_list("rules")).alias("rules"),
        )
        .select("customer_id", inline(candidates))
    )


def _generate_distributed_candidates(
    purchases: DataFrame, heavy_buyers: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Generate candidates as individual rows for heavy buyers, who may have purchased the whole catalogue."""
    rule_candidates = purchases.select("customer_id", "holding", inline("rules"))
    popular_candidates = join_dimension(
        explode_range(heavy_buyers, lit(1), col("holding") + n, "rank"),
        popularity,
        "rank",
    )
    return (
        rule_candidates.withColumn("gain", integer_divide("gain", col("holding")))
        .unionByName(
            popular_candidates.withColumn("gain", lit(0)), allowMissingColumns=True
        )
        .unionByName(
            purchases.select("customer_id", "product_id", lit(-_WHOLE).alias("share")),
            allowMissingColumns=True,
        )
    )


def _select_top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` highest-scoring candidates per customer.

    Purchased products carry a negative share that gains cannot offset, which avoids an anti join.
    """
    scores = (
        candidates.groupBy("customer_id", "product_id")
        .agg((F.min("share") + F.sum("gain")).alias("score"))
        .filter("score >= 0")
    )
    top_candidates = get_top_n_per_group(
        scores, ["customer_id"], [desc("score"), asc("product_id")], n
    )
    return top_candidates.select("customer_id", "position", "product_id")


def _share(part: str, total: Column | int) -> Column:
    return floor(col(part) / total * _WHOLE)


def _rank_by_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ``share`` of purchases and its 1-based ``rank`` by descending share."""
    buyer_counts = products.select("product_id").join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    )
    share = coalesce(_share("count", purchases.count()), lit(0))
    shares = buyer_counts.select(
        "product_id", share.alias("share"), (-share).alias("descending")
    )
    return number_rows(
        shares, ["descending", "product_id"], "rank", products.count()
    ).drop("descending")


def _mine_association_rules(
    transitions: DataFrame, popularity: DataFrame, min_support: int, min_gain: float
) -> DataFrame:
    """Return each product's ``rules``: the consequent's ``product_id``, ``share`` and ``gain`` over that share.

    A product's gains sum to less than 1, so it has fewer than ``1 / min_gain`` rules.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, got {min_gain}")
    pair_key = least(*transitions.columns).alias("low"), greatest(
        *transitions.columns
    ).alias("high")
    directed_pairs = stack(lit(2), "low", "high", "high", "low").alias(
        "origin", "product_id"
    )
    pair_counts = materialize(transitions.groupBy(*pair_key).count()).select(
        directed_pairs, "count"
    )
    totals = materialize(
        pair_counts.groupBy("origin").agg(
            (F.sum("count") + _PRIOR_STEPS).alias("total")
        )
    )
    frequent_pairs = pair_counts.filter(col("count") >= min_support)
    return (
        join_dimension(
            join_dimension(frequent_pairs, totals, "origin"),
            popularity,
            "product_id",
            hot_keys=HotKeys(frequent_pairs, "product_id"),
        )
        .withColumn("gain", _share("count", col("total")) - col("share"))
        .filter(col("gain") >= min_gain * _WHOLE)
        .groupBy("origin")
        .agg(collect_list(struct("product_id", "share", "gain")).alias("rules"))
        .withColumnRenamed("origin", "product_id")
    )
