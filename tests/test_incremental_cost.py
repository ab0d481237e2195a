"""Incremental shuffle and write volumes scale with the batch size, not the size of the history."""

from datetime import timedelta

import pytest

from tallyhouse.jobs import streams
from tests.support import add_file, assert_matches_sql, parse_ts, measured, settings

HISTORY_ROW_COUNT = 100_000
START = parse_ts("2021-01-01")
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def order(number: int, order_id: int | None = None) -> tuple:
    """Build an order row. Orders are spread evenly over five years; every other one has no matching customer."""
    order_date = START + timedelta(minutes=26 * number)
    return (
        number if order_id is None else order_id,
        number % 20_000,
        number % 499,
        1,
        order_date,
    )


@pytest.fixture
def shop(tmp_path):
    folder = tmp_path / "raw"
    add_file(
        folder,
        "store_products",
        [(product_id, "Thing", "Toys", 10.0, 1, 1.0) for product_id in range(499)],
    )
    add_file(
        folder,
        "store_customers",
        [
            (customer_id, *[None] * 5, order(customer_id)[-1])
            for customer_id in range(0, 20_000, 2)
        ],
    )
    add_file(folder, "store_orders", map(order, range(HISTORY_ROW_COUNT)))
    add_file(folder, "order_chunks", [])
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        "stream_order_ingest",
        "stream_customer_visits",
        "stream_trending_products",
        "stream_signup_orders",
    ],
)
def test_small_batch_with_late_rows_has_bounded_shuffle_and_writes(
    spark, shop, tmp_path, job
):
    getattr(streams, job)(spark, shop, str(tmp_path / "output"))
    late_orders = [
        order(3),
        *(order(number, order_id=-number) for number in (30_000, 60_000, 90_000)),
    ]
    add_file(
        shop,
        "store_orders",
        [*map(order, range(HISTORY_ROW_COUNT, HISTORY_ROW_COUNT + 196)), *late_orders],
    )
    add_file(shop, "store_customers", [(7, *[None] * 5, START)])
    with settings(spark, NO_BROADCAST_CONF), measured(spark, tmp_path) as metrics:
        result = getattr(streams, job)(spark, shop, str(tmp_path / "output"))
    assert (
        0 < metrics["shuffled"] < HISTORY_ROW_COUNT / 10
        and 0 < metrics["written"] < 600
    )
    assert_matches_sql(result, job, shop)
