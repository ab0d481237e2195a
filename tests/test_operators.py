"""Test generic operators against naive reference implementations, on inputs with hot keys, ties and nulls."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lag,
    lit,
    nullif,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.operators.blocks import BLOCK_COLUMN, RangeBlocks
from tallyhouse.operators.communities import detect_communities
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.operators.ordering import OrderedRows, number_rows
from tallyhouse.operators.pagerank import compute_pagerank
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.operators.sampling import WeightedSampler, sample_counts
from tallyhouse.operators.similarity import (
    _find_prefix_matches,
    _order_entries_by_frequency,
    find_similar_sets,
)
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.operators.spans import explode_range, generate_sequential_ids
from tests.support import (
    assert_same_rows,
    make_df,
    compute_scaled_ks_statistic,
    get_physical_plan,
    collect_rows,
    settings,
)


def compute_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def make_skewed_facts(spark):
    """Build a fact table where a third of the rows have key 7 and another third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(0, 60_000, numPartitions=24).withColumn("key", key)


def make_dimension(spark):
    return spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(large_cluster, how):
    fact_df = make_skewed_facts(large_cluster)
    dim_df = make_dimension(large_cluster)
    with settings(large_cluster, {"spark.sql.shuffle.partitions": "24"}):
        salted_df = join_dimension(fact_df, dim_df, "key", how)
        plain_df = fact_df.join(dim_df, "key", how)
        assert_same_rows(salted_df, plain_df)
        assert (
            compute_max_partition_share(salted_df)
            < 0.15
            < 0.33
            < compute_max_partition_share(plain_df)
        )


def test_salted_join_on_composite_key_matches_plain_join(large_cluster):
    fact_df = make_skewed_facts(large_cluster).withColumn(
        "side", nullif(col("id") % 4, lit(3))
    )
    dim_df = make_dimension(large_cluster).withColumn("side", explode(lit([0, 1])))
    join_keys = ["key", "side"]
    assert_same_rows(
        join_dimension(fact_df, dim_df, join_keys, "left"),
        fact_df.join(dim_df, join_keys, "left"),
    )


@pytest.mark.parametrize(
    ("limit", "fits"), [("-1", False), ("16000", True), ("15KB", False), ("1m", True)]
)
def test_fits_broadcast_parses_threshold_units(spark, limit, fits):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert fits_broadcast(make_dimension(spark), row_count=1000) == fits


def test_small_dimension_is_broadcast_without_shuffle(spark):
    plan = get_physical_plan(
        join_dimension(make_skewed_facts(spark), make_dimension(spark), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_stale_hot_keys_do_not_change_join_result(large_cluster):
    fact_df = make_skewed_facts(large_cluster)
    dim_df = make_dimension(large_cluster)
    stale_hot_keys = HotKeys(fact_df.withColumn("key", col("key") + 1), "key")
    assert_same_rows(
        join_dimension(fact_df, dim_df, "key", hot_keys=stale_hot_keys),
        fact_df.join(dim_df, "key"),
    )


def test_join_dimension_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError, match="inner or a left"):
        join_dimension(make_skewed_facts(spark), make_dimension(spark), "key", "full")


@pytest.mark.parametrize("per", [[], ["key"]])
def test_block_scan_matches_window_functions(large_cluster, per):
    df = make_skewed_facts(large_cluster).withColumns(
        {
            "time": nullif(col("id") % 2, lit(0)),
            "amount": nullif(col("id") % 11 - 5, lit(3)),
        }
    )
    window = Window.partitionBy(*per).orderBy("time", "id")
    expected_df = df.withColumns(
        {
            "sum": F.sum(coalesce("amount", lit(0))).over(window),
            "before": lag("amount").over(window),
        }
    )
    scanned_df = OrderedRows(df, ["time", "id"], per).scan(
        sums={"sum": "amount"}, previous={"before": "amount"}
    )
    assert_same_rows(scanned_df, expected_df)


def test_block_scan_splits_tied_timestamps_across_partitions(large_cluster):
    df = large_cluster.range(60_000).withColumns({"key": lit(7), "time": lit(0)})
    with settings(large_cluster, {"spark.sql.shuffle.partitions": "24"}):
        scanned_df = OrderedRows(df, ["time", "id"], ["key"]).scan(
            sums={"number": lit(1)}
        )
        assert compute_max_partition_share(scanned_df.filter("number = id + 1")) < 0.25


def test_number_rows_deduplicates_hot_key_without_skew(large_cluster):
    df = large_cluster.range(60_000).select(
        when(col("id") % 3 == 0, 7).otherwise(col("id")).alias("id")
    )
    expected_df = df.distinct().withColumn(
        "no", row_number().over(Window.orderBy("id"))
    )
    with settings(large_cluster, {"spark.sql.shuffle.partitions": "24"}):
        assert_same_rows(number_rows(df, ["id"], "no"), expected_df)
    block_sizes = Counter(
        collect_rows(
            RangeBlocks(df, ["id"], 24, 60_000).numbered().select(BLOCK_COLUMN)
        )
    )
    assert max(block_sizes.values()) < 6_000


def test_number_rows_matches_row_number_window(large_cluster):
    df = make_skewed_facts(large_cluster).withColumn("descending", -col("key"))
    expected_df = df.withColumn(
        "no", row_number().over(Window.orderBy(desc_nulls_first("key"), "id"))
    )
    assert_same_rows(number_rows(df, ["descending", "id"], "no"), expected_df)


@pytest.mark.parametrize("n", [0, 3, 1500])
def test_top_n_per_group_matches_row_number_window(spark, n):
    df = make_skewed_facts(spark)
    ranked_df = df.withColumn(
        "position", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert_same_rows(
        get_top_n_per_group(df, ["key"], [desc("id")], n),
        ranked_df.filter(col("position") <= n),
    )


def test_top_n_per_group_limits_groups_before_shuffle(spark):
    plan = get_physical_plan(
        get_top_n_per_group(make_skewed_facts(spark), ["key"], [desc("id")], 3)
    )
    assert "row_number(), 3, Partial" in plan.partition("Exchange")[2]


def test_explode_range_emits_all_values_and_distributes_long_ranges(large_cluster):
    ranges = [(1, 1), (5, 4), (-3, 6), (0, 10), (0, 10), (100, 3_099), (None, 4)]
    exploded_df = explode_range(
        make_df(large_cluster, "a long, b long", ranges),
        col("a"),
        col("b"),
        "i",
        piece=10,
    )
    assert_same_rows(
        exploded_df, [(a, b, i) for a, b in ranges[:-1] for i in range(a, b + 1)]
    )
    assert compute_max_partition_share(exploded_df) < 0.25


@pytest.mark.parametrize("count", [0, 1, 999_999])
def test_sequential_ids_are_contiguous_from_one(spark, count):
    stats = (
        generate_sequential_ids(spark, count, "n")
        .agg(count_distinct("n"), F.min("n"), F.max("n"))
        .first()
    )
    assert tuple(stats) == ((count, 1, count) if count else (0, None, None))


def test_systematic_sampling_is_exact_with_large_weights(large_cluster):
    weights = [(1, 3), (2, None), (3, 2**61), (4, 0), (5, -9), (6, 2**60), (7, 1)]
    valid_weights = [(key, weight) for key, weight in weights if weight and weight > 0]
    bounds = list(accumulate(weight for _, weight in valid_weights))
    points = [(2 * i - 1) * bounds[-1] // 100 for i in range(1, 51)]
    expected = [
        (
            point,
            next(key for (key, _), end in zip(valid_weights, bounds) if point < end),
        )
        for point in points
    ]
    sampler = WeightedSampler(
        make_df(large_cluster, "key long, weight long", weights), "key", "weight"
    )
    assert_same_rows(sampler.evenly_spaced(50).select("point", "key"), expected)


def test_weighted_sampling_spreads_high_weight_entity_across_partitions(large_cluster):
    entities_df = large_cluster.range(1000).withColumn(
        "weight", when(col("id") == 5, 9_000).otherwise(1)
    )
    draw_ids_df = generate_sequential_ids(large_cluster, 20_000, "no")
    sampled_df = WeightedSampler(entities_df, "id", "weight").draw(
        draw_ids_df, 20_000, KeyedRandom(1, "no"), "entity"
    )
    assert sampled_df.count() == 20_000
    assert sampled_df.filter("id = 5").count() == pytest.approx(18_000, abs=200)
    assert compute_max_partition_share(sampled_df) < 0.25


def test_duplicate_rows_are_sampled_independently(spark):
    counts_df = sample_counts(
        spark.range(40_000).select(lit("same").alias("value")), 0.1, seed=3
    )
    assert collect_rows(counts_df) == [("same", pytest.approx(4_000, abs=240))]


@pytest.mark.parametrize(
    ("copies", "fraction"),
    [(1, 0.1), (7, 0.1), (400, 0.1), (6, 0.9), (900, 0.5), (3, 1.0)],
)
def test_sample_counts_follow_binomial_distribution(spark, copies, fraction):
    counts_df = sample_counts(
        spark.range(3000 * copies).select((col("id") % 3000).alias("value")),
        fraction,
        seed=3,
    )
    pmf = [
        math.comb(copies, k) * fraction**k * (1 - fraction) ** (copies - k)
        for k in range(copies + 1)
    ]
    assert (
        compute_scaled_ks_statistic(
            (n for _, n in collect_rows(counts_df)),
            lambda counts: np.cumsum(pmf)[counts.astype(int)],
        )
        < 1.7
    )


def test_connected_components_on_chain_star_and_random_graphs(large_cluster):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, node) for node in range(2000, 2400)] + [(-5, -5), (0, 1), (1, 0)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        find_connected_components(make_df(large_cluster, "a long, b long", edges)),
        expected,
    )


def solve_pagerank(
    nodes: list[int], edges: list[tuple], damping: float = 0.85
) -> dict[int, float]:
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T, teleport
            ),
        )
    )


def test_pagerank_converges_within_tolerance_on_slow_mixing_graph(spark):
    sink_cycle = [(0, 1, 1), (1, 0, 1)]
    edges = (
        sink_cycle
        + [(node, 0, 9) for node in range(2, 60)]
        + [(node, node + 1, 1) for node in range(50, 90)]
    )
    nodes = list(range(100))
    scores_df = compute_pagerank(
        spark.range(100).toDF("node"),
        make_df(spark, "source long, target long, weight long", edges),
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        solve_pagerank(nodes, edges), rel=1e-3
    )


@pytest.mark.parametrize("threshold", [0.05, 0.2, 1 / 3, 0.5, 1.0])
def test_similarity_join_matches_brute_force_jaccard(large_cluster, threshold):
    rng = random.Random(9)
    sets = {
        set_id: {0}
        | {
            int(rng.paretovariate(0.6))
            for _ in range(rng.choice([0, 1, 2, 4, 8, 20, 90]))
        }
        for set_id in range(150)
    }
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    actual_df = find_similar_sets(
        make_df(large_cluster, "set_id long, member long", rows + rows[:50]),
        threshold,
        slice_rows=8,
    )
    assert_same_rows(actual_df, [pair for pair in pairs if pair[2] >= threshold])


@pytest.mark.parametrize("products", [1000, 4000])
def test_few_members_shared_by_all_sets_add_no_candidate_pairs(spark, products):
    member = when(col("id") % 12 < 3, -(col("id") % 12) - 1).otherwise(
        col("id") % (12 * products)
    )
    with_duplicate_set_df = spark.range(12 * (products + 1)).select(
        expr("id DIV 12 AS set_id"), member.alias("member")
    )
    assert (
        _find_prefix_matches(
            _order_entries_by_frequency(with_duplicate_set_df), Fraction(1, 5), 20_000
        ).count()
        == 9
    )
    assert collect_rows(find_similar_sets(with_duplicate_set_df, 0.2)) == [
        (0, products, 1.0)
    ]


def test_similarity_join_finds_pairs_sharing_frequent_members(spark):
    rng = random.Random(10)
    sets = {
        set_id: {
            *rng.sample(range(6), rng.randint(1, 5)),
            *rng.sample(range(6, 300), set_id % 14),
        }
        for set_id in range(330)
    }
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    actual_df = find_similar_sets(make_df(spark, "set_id long, member long", rows), 0.2)
    assert_same_rows(actual_df, [pair for pair in pairs if pair[2] >= 0.2])


def test_frequent_itemsets_with_large_basket_and_hot_item(large_cluster):
    rng = random.Random(11)
    hot_items = (range(i % 4 + 1) if i % 3 == 0 else [] for i in range(3000))
    small_baskets = [
        sorted({*rng.choices(range(1, 600), k=3), *items}) for items in hot_items
    ]
    counts = Counter(
        items
        for basket in small_baskets
        for size in range(1, 8)
        for items in combinations(basket, size)
    )
    rows = [(items, 1) for items in [*small_baskets, list(range(5000))]]
    baskets_df = make_df(large_cluster, "items array<long>, weight long", rows)
    assert_same_rows(
        find_frequent_itemsets(baskets_df, 8),
        [(list(items), n + 1) for items, n in counts.items() if n + 1 >= 8],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    bloom_filter = BloomFilter(spark.range(0, 200_000, 100), "id")
    candidates_df = bloom_filter.maybe(df)
    assert (
        candidates_df.filter("id % 100 = 0").count() == 2000
        and candidates_df.count() < 2000 + 200_000 / 100
    )
    combined_df = bloom_filter.others(df).union(candidates_df)
    assert combined_df.count() == combined_df.distinct().count() == 200_000
    assert BloomFilter(spark.range(0), "id").others(df).count() == 200_000
    assert collect_rows(
        BloomFilter(make_df(spark, "id int", [(7,)]), "id").maybe(df)
    ) == [(7,)]


def test_detects_communities_in_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [(a, b, 2) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 7) % 24, 1) for clique in cliques]
    by_community = detect_communities(
        make_df(spark, "a long, b long, weight long", edges), seed=1
    ).groupBy("community")
    members_df = by_community.agg(sort_array(collect_list("node"))).drop("community")
    assert_same_rows(members_df, [(list(clique),) for clique in cliques])
