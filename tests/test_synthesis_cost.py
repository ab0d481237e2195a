"""Test that the star schema audit avoids a full shuffle of orders when dimensions are too large to broadcast."""

from tallyhouse.sources.raw import RawFolder
from tallyhouse.synthesis.star import audit_star_schema
from tests.support import add_file, parse_ts, measured, collect_rows, settings


def test_audit_counts_invalid_orders_without_shuffling_valid_orders(spark, tmp_path):
    day, order_count = parse_ts("2025-01-01"), 100_000
    add_file(
        tmp_path,
        "store_customers",
        [(i, "A", "a@b.example", 20, "C", "D", day) for i in range(10_000)],
    )
    add_file(
        tmp_path,
        "store_products",
        [(i, "P", "Toys", 5.0, 1, 1.0) for i in range(10_000)],
    )
    invalid_rows = [
        (1, -1, 1, 1, day),
        (2, 1, -1, 1, day),
        (3, 1, 1, 1, parse_ts("2024-12-31")),
        (4, None, None, 1, day),
    ]
    add_file(
        tmp_path,
        "store_orders",
        [
            *invalid_rows,
            *((i, i % 500, i % 300, 1, day) for i in range(5, order_count + 1)),
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), measured(
        spark, tmp_path
    ) as metrics:
        audit_rows = collect_rows(audit_star_schema(RawFolder(spark, str(tmp_path))))
    assert (
        "orders",
        order_count,
        order_count,
        1,
        order_count,
        len(invalid_rows),
    ) in audit_rows
    assert metrics["shuffled"] < order_count / 2
