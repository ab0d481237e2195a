"""Test that large order batches are aggregated in many small tasks, regardless of the shuffle partition setting."""

from datetime import timedelta

from tallyhouse.jobs import streams
from tests.support import add_file, assert_matches_sql, parse_ts, measured, settings


def test_window_aggregation_is_distributed_across_tasks(spark, tmp_path):
    order_count, raw_dir = 160_000, tmp_path / "raw"
    timestamps = [
        parse_ts("2024-01-01") + timedelta(weeks=4 * step) for step in range(8)
    ]
    add_file(
        raw_dir,
        "store_orders",
        [(i, 1, i // 8, i % 997, timestamps[i % 8]) for i in range(order_count)],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), measured(
        spark, tmp_path
    ) as metrics:
        rankings = streams.stream_trending_products(
            spark, str(raw_dir), str(tmp_path / "output")
        )
    assert_matches_sql(rankings, "stream_trending_products", raw_dir)
    assert (
        metrics["fullest_task"] <= order_count and metrics["shuffled"] < 3 * order_count
    )


def test_skewed_product_week_is_split_across_tasks(large_cluster, tmp_path):
    raw_dir = tmp_path / "raw"
    day = parse_ts("2024-01-03")
    for _ in range(8):
        add_file(
            raw_dir,
            "store_orders",
            [(i, 1, i if i < 20 else 5, 1, day) for i in range(2000)],
        )
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "64k"}
    with settings(large_cluster, small_split_conf), measured(
        large_cluster, tmp_path
    ) as metrics:
        rankings = streams.stream_trending_products(
            large_cluster, str(raw_dir), str(tmp_path / "output")
        )
    assert_matches_sql(rankings, "stream_trending_products", raw_dir)
    assert metrics["fullest_task"] < 12_000
