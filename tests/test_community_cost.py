"""Test that community detection shuffles orders and edges once, and only labels after that."""

from itertools import combinations

from pyspark.sql.functions import collect_set, count, expr

from tallyhouse.operators.communities import detect_communities
from tallyhouse.plans.lines import filter_catalogued_orders
from tests.support import assert_same_rows, make_df, measured, settings


def test_iterations_do_not_reshuffle_edges(large_cluster, tmp_path):
    cliques = [range(start, start + 200) for start in range(0, 600, 200)]
    hub_nodes = [clique[0] for clique in cliques]
    edges = [
        (a, b, 20 if a in hub_nodes else 1)
        for clique in cliques
        for a, b in combinations(clique, 2)
    ]
    edges += [(0, 200, 1), (201, 400, 1)]
    with measured(large_cluster, tmp_path) as metrics:
        communities_df = detect_communities(
            make_df(large_cluster, "a int, b int, weight int", edges), seed=1
        )
    sizes_df = (
        communities_df.groupBy("community")
        .agg(collect_set(expr("node DIV 200")), count("*"))
        .drop("community")
    )
    # Two nodes remain singleton communities because the gain from moving them is below the tolerance.
    assert_same_rows(sizes_df, [([0], 200), ([1], 199), ([1], 1), ([2], 199), ([2], 1)])
    assert metrics["shuffled"] < 3 * len(edges)


def test_filters_small_set_of_unknown_products_without_shuffling_orders(
    spark, tmp_path
):
    orders_df = spark.range(100_000, numPartitions=2).select(
        "id", expr("nullif(id % 2000, 7) AS product_id")
    )
    catalogue_df = (
        spark.range(3, 50_000, numPartitions=2)
        .toDF("product_id")
        .filter("product_id < 5000")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}), measured(
        spark, tmp_path
    ) as metrics:
        matched_ids = (
            filter_catalogued_orders(orders_df, catalogue_df)
            .toArrow()["id"]
            .to_pylist()
        )
    assert sorted(matched_ids) == [
        order_id for order_id in range(100_000) if order_id % 2000 not in (0, 1, 2, 7)
    ]
    assert metrics["shuffled"] < 20_000
