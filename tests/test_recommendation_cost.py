"""Test that typical customers' candidates are ranked without being shuffled and high-volume buyers' are not dropped."""

from tallyhouse.jobs import models
from tallyhouse.models import recommendations
from tallyhouse.sources.schemas import ORDERS
from tests.support import assert_same_rows, parse_ts, make_df, measured, collect_rows


def test_shuffles_fewer_rows_than_recommendations_returned(spark, tmp_path):
    purchases = [(customer_id, 0) for customer_id in range(1, 5001)] + [
        (0, product_id) for product_id in range(1195)
    ]
    orders_df = make_df(
        spark,
        ORDERS,
        [(i, *pair, 1, parse_ts("2025-01-01")) for i, pair in enumerate(purchases)],
    )
    with measured(spark, tmp_path) as metrics:
        actual = collect_rows(
            recommendations.product_recommendations(
                orders_df, spark.range(1200).toDF("product_id")
            )
        )
    typical_customer_rows = [
        (customer_id, rank, rank)
        for customer_id in range(1, 5001)
        for rank in range(1, 11)
    ]
    assert_same_rows(
        actual, typical_customer_rows + [(0, rank, 1194 + rank) for rank in range(1, 6)]
    )
    assert metrics["shuffled"] < len(actual)


def test_purchase_history_size_threshold_does_not_change_results(
    spark, messy_store, monkeypatch
):
    expected = collect_rows(models.product_recommendations(spark, messy_store))
    monkeypatch.setattr(recommendations, "_LARGE_HOLDING", 2)
    assert_same_rows(models.product_recommendations(spark, messy_store), expected)
