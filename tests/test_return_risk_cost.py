"""Test that the return risk model keeps purchase history rows narrow to limit shuffle size."""

import random
from datetime import timedelta

from tallyhouse.jobs import models
from tallyhouse.sources.schemas import ORDER_RETURNS
from tests.support import add_file, assert_same_rows, parse_ts, measured, collect_rows


def test_ids_and_timestamps_are_pruned_from_purchase_history(spark, tmp_path):
    rng = random.Random(3)
    start = parse_ts("2021-01-01")
    folder = tmp_path / "raw"
    timestamps = [
        start + timedelta(seconds=rng.randrange(1820 * 86_400)) for _ in range(100_000)
    ]
    orders = [
        (i, rng.randrange(200), rng.randrange(50), 1, ts)
        for i, ts in enumerate(timestamps)
    ]
    returns = [
        {"return_id": i, "order_id": i, "quantity": 1, "return_date": ts}
        for i, *_, ts in orders[::50]
    ]
    add_file(folder, "store_orders", orders)
    add_file(
        folder, "store_products", [(i, "P", "Toys", 5.0, 1, 1.0) for i in range(50)]
    )
    add_file(
        folder,
        "order_returns",
        [tuple(map(record.get, ORDER_RETURNS.names)) for record in returns],
    )
    with measured(spark, tmp_path) as metrics:
        actual = collect_rows(
            models.return_risk_model(spark, str(folder)).drop("probability")
        )
    assert_same_rows(
        actual,
        [
            (i, i % 50 == 0)
            for i, ts in enumerate(timestamps)
            if ts >= parse_ts("2025-10-01")
        ],
    )
    assert metrics["bytes"] < 40 * len(orders)
