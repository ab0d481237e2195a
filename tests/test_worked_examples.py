"""Test reports with non-trivial calculations against hand-computed results on small sets of orders."""

from datetime import date, timedelta

from tallyhouse.ingest.preview import order_chunk_preview
from tallyhouse.plans.customers import repurchase_curve
from tallyhouse.plans.products import reorder_points
from tallyhouse.plans.quality import revenue_reconciliation
from tallyhouse.plans.trends import monthly_revenue_drivers
from tallyhouse.sources.schemas import CUSTOMERS, ORDER_CHUNKS, ORDERS, PRODUCTS
from tests.support import assert_same_rows, parse_ts, make_df

KITE, TRAIN, BALL, UNPRICED = 1, 2, 3, 4
CATALOGUE = [
    (KITE, "kite", "Toys", 10.0, 5, 1.0),
    (TRAIN, "train", "Toys", 16.0, -2, 1.0),
    (BALL, "ball", "Sports", 30.0, 99, 1.0),
    (UNPRICED, "sample", "Toys", None, None, 1.0),
]


def make_orders_df(spark, *rows):
    """Build an orders DataFrame from (customer_id, product_id, quantity, date) rows, with sequential order IDs."""
    return make_df(
        spark,
        ORDERS,
        [
            (order_id, *row[:3], parse_ts(str(row[3])))
            for order_id, row in enumerate(rows)
        ],
    )


def test_revenue_growth_decomposes_into_volume_mix_and_price_effects(spark):
    january = [(1, KITE, 1, "2025-01-05"), (1, BALL, 1, "2025-01-05")]
    march = [
        (1, TRAIN, 1, "2025-03-05"),
        (1, BALL, 3, "2025-03-05"),
        (1, BALL, -1, "2025-03-06"),
    ]
    result = monthly_revenue_drivers(
        make_orders_df(spark, *january, *march), make_df(spark, PRODUCTS, CATALOGUE)
    )
    assert_same_rows(
        result,
        [
            ("2025-01", 40.0, 2, None, None, None),
            ("2025-03", 106.0, 4, 40.0, 20.0, 6.0),
        ],
    )


def test_repurchase_curve_censors_customers_at_end_of_observation(spark):
    days = {
        1: ["12-01", "12-01", "12-03", "12-04"],
        2: ["12-26"],
        3: ["12-01", "12-11"],
        4: ["12-01"],
    }
    orders = make_orders_df(
        spark,
        *(
            (customer_id, KITE, 1, f"2025-{day}")
            for customer_id in days
            for day in days[customer_id]
        ),
    )
    customers = make_df(
        spark,
        CUSTOMERS,
        [(customer_id, *[None] * 5, parse_ts("2025-01-01")) for customer_id in days],
    )
    expected = [(2, 4, 1, 0.25), (5, 3, 0, 0.25), (10, 2, 1, 0.625), (30, 1, 0, 0.625)]
    assert_same_rows(repurchase_curve(orders, customers), expected)


def test_only_variable_demand_requires_safety_stock(spark):
    days = [date(2025, 12, 31) - timedelta(offset) for offset in range(90)]
    orders = make_orders_df(
        spark,
        *((1, KITE, 2, day) for day in days),
        *((1, BALL, 4, day) for day in days[::2]),
    )
    result = reorder_points(orders, make_df(spark, PRODUCTS, CATALOGUE), lead_days=9)
    expected = [(KITE, 18, 13), (BALL, 28, 0), (TRAIN, 0, 2), (UNPRICED, 0, None)]
    assert_same_rows(
        result.select("product_id", "reorder_point", "shortfall"), expected
    )


def test_revenue_reconciliation_accounts_for_every_order_row(spark):
    line_items = [(KITE, 2), (KITE, None), (UNPRICED, 1), (None, 1), (99, 1)]
    orders = make_orders_df(
        spark,
        *(
            (1, product_id, quantity, "2025-01-05")
            for product_id, quantity in line_items
        ),
    )
    result = revenue_reconciliation(
        orders.union(orders.filter("order_id = 0")), make_df(spark, PRODUCTS, CATALOGUE)
    )
    assert_same_rows(result, [("2025-01", 6, 2, 2, 2, 1, 40.0, 20.0)])


def test_preview_compares_each_chunk_with_state_after_previous_chunks(spark):
    first = [(0, 1), (5, 1), (5, 1), (6, 2**31)]
    second = [(0, None), (5, 1), (6, 1)]
    rows = [
        (order_id, 1, KITE, quantity, 0, chunk_no)
        for chunk_no, chunk in enumerate([first, second], 1)
        for order_id, quantity in chunk
    ]
    result = order_chunk_preview(
        make_orders_df(spark, (1, KITE, 1, "1970-01-01")),
        make_df(spark, ORDER_CHUNKS, rows),
    )
    assert_same_rows(result, [(1, 4, 1, 1, 1, 0, 1), (2, 3, 0, 0, 1, 1, 1)])
