"""Test that selecting the latest version of each order keeps rows per task bounded as the history grows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.ingest.upsert import get_latest_orders
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.schemas import ORDER_CHUNKS, ORDERS
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_df,
    measured,
    get_physical_plan,
    settings,
)


@pytest.mark.parametrize("repeated_id", [0, None])
def test_rows_per_task_stay_bounded_for_large_history_with_hot_key(
    spark, tmp_path, repeated_id
):
    order_id = when(col("id") % 3 > 0, col("id")).otherwise(repeated_id)
    null_columns = dict.fromkeys(
        ["customer_id", "product_id", "quantity", "order_date"], lit(None)
    )
    orders_df = spark.range(2_400_000).withColumns(
        {"order_id": order_id, **null_columns}
    )
    chunks_df = make_df(spark, ORDER_CHUNKS, [(repeated_id, 1, 1, 7, 0, 1)])
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), measured(
        spark, tmp_path
    ) as metrics:
        totals = (
            get_latest_orders(orders_df, chunks_df)
            .agg(count("*"), F.sum("quantity"))
            .first()
        )
    assert tuple(totals) == (1_600_001, 7)
    assert 0 < metrics["fullest_task"] < 1_000_000


def test_unskewed_orders_are_shuffled_once_without_prior_aggregation_or_sort(
    spark, sample_store
):
    raw = RawFolder(spark, sample_store)
    _, pre_shuffle_plan = get_physical_plan(
        get_latest_orders(raw.orders, raw.order_chunks)
    ).split("Exchange")
    assert pre_shuffle_plan.count("FileScan") == 2
    assert "Aggregate" not in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_upsert_keeps_entire_latest_row_despite_duplicates_and_nulls(large_cluster):
    order_date = parse_ts("2025-01-05")
    epoch = parse_ts("1970-01-01")
    existing_rows = [
        *((order_id, 1, 1, 2, order_date) for order_id in (1, 2, 4, None)),
        (3, None, None, None, None),
    ]
    null_update = (1, None, None, None, None, 9)
    stale_update = (1, 5, 5, 5, 0, 8)
    overflow_update = (2, 5, 5, 2**31, 0, 9)
    incoming_rows = [
        null_update,
        stale_update,
        overflow_update,
        (4, 6, 6, 6, 0, -(2**31)),
        (5, 7, 7, 7, 0, 0),
    ]
    latest_df = get_latest_orders(
        make_df(large_cluster, ORDERS, existing_rows * 2),
        make_df(large_cluster, ORDER_CHUNKS, incoming_rows * 2),
    )
    upserted_rows = [
        (1, None, None, None, None, 9),
        (4, 6, 6, 6, epoch, -(2**31)),
        (5, 7, 7, 7, epoch, 0),
    ]
    assert_same_rows(
        latest_df,
        upserted_rows + [(*row, None) for row in existing_rows if row[0] not in (1, 4)],
    )


def test_empty_input_returns_no_rows(large_cluster):
    assert get_latest_orders(
        make_df(large_cluster, ORDERS, []), make_df(large_cluster, ORDER_CHUNKS, [])
    ).isEmpty()
