"""Test jobs against hand-computed results on small inputs covering nulls, ties and boundary values.

All customer names and addresses are synthetic.
"""

import math
from datetime import date

import pytest

from tallyhouse.cli import get_all_jobs
from tests.support import add_file, assert_same_rows, parse_ts, collect_rows

BALL = 1
KITE = 2
SOAP = 3
GIFT = 4
LAMP = 5
UNKNOWN = 99
PRODUCTS = [
    (BALL, "Ball", "Toys", 10.0, 90, 4.0),
    (KITE, "Kite", "Toys", 20.0, -5, 4.0),
    (SOAP, "Soap", " grocery ", 5.0, None, 4.0),
    (GIFT, "Gift", None, None, 7, None),
    (LAMP, "Lamp", "Lighting", 50.0, 3, 4.0),
]
CUSTOMERS = [
    (1, "Ann", "ann@x.example", 12, "Oakby", "Norland", parse_ts("2025-01-31")),
    (2, "Bo", "ANN@x.example", 19, "Elm", "Norland", parse_ts("2025-01-01")),
    (3, "Cy", "cy@x.example", 120, "Elm", "Norland", parse_ts("2025-01-01")),
    (4, "Di", None, None, None, None, None),
]
DAY = "2025-03-01"


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner taking (customer, product, quantity, timestamp) orders. Equal tuples share an order ID."""

    def run_job(job: str, *orders: tuple, **options):
        add_file(tmp_path, "store_products", PRODUCTS)
        add_file(tmp_path, "store_customers", CUSTOMERS)
        add_file(
            tmp_path,
            "store_orders",
            [
                (orders.index(row), *row[:3], row[3] and parse_ts(row[3]))
                for row in orders
            ],
        )
        return get_all_jobs()[job](spark, str(tmp_path), **options)

    return run_job


def test_daily_sales_top20_breaks_ties_by_category(run):
    later_orders = [(1, BALL, 1, f"2025-03-{day:02}") for day in range(2, 21)]
    tied_orders = [
        (1, BALL, 1, DAY),
        (1, SOAP, 2, DAY),
        (1, GIFT, 9, DAY),
        (1, LAMP, 9, None),
    ]
    expected = [(date(2025, 3, day), "Toys", 10.0, 1) for day in range(20, 1, -1)]
    expected.append((date(2025, 3, 1), " grocery ", 10.0, 2))
    assert (
        collect_rows(run("daily_sales_by_category_top20", *later_orders, *tied_orders))
        == expected
    )


def test_revenue_lines(run):
    duplicate_order = (None, KITE, -2, "2024-12-31 23:59:59.999999")
    lines_df = run(
        "revenue_lines",
        duplicate_order,
        duplicate_order,
        (1, GIFT, 1, None),
        (1, UNKNOWN, 1, DAY),
        (1, None, 1, DAY),
    )
    kite_line = (0, None, KITE, -2, "Toys", 20.0, date(2024, 12, 31), "2024-12", -40.0)
    assert_same_rows(
        lines_df, [kite_line, kite_line, (2, 1, GIFT, 1, None, None, None, None, None)]
    )


def test_revenue_by_customer(run):
    orders = [
        (1, BALL, 3, DAY),
        (1, BALL, 3, DAY),
        (None, KITE, 2, None),
        (UNKNOWN, KITE, -1, DAY),
        (2, GIFT, 2, DAY),
    ]
    expected = [
        (1, 60.0, 6, 0.75),
        (None, 40.0, 2, 0.5),
        (UNKNOWN, -20.0, -1, -0.25),
        (2, None, 2, None),
    ]
    assert_same_rows(run("revenue_by_customer", *orders), expected)


def test_category_monthly_growth(run):
    quantity_by_ts = {
        "2024-01-31": 1,
        "2024-03-01": 0,
        "2024-04-01": 2,
        "2025-01-01": 3,
        None: 9,
    }
    growth_df = run(
        "category_monthly_growth",
        *((1, BALL, quantity, ts) for ts, quantity in quantity_by_ts.items()),
        (1, GIFT, 1, DAY),
    )
    expected = [
        ("Toys", "2024-01", 10.0, None, None, 0.0, 0.0),
        ("Toys", "2024-03", 0.0, 10.0, None, -100.0, 0.0),
        ("Toys", "2024-04", 20.0, 0.0, None, 0.0, 0.0),
        ("Toys", "2025-01", 30.0, 20.0, 10.0, 50.0, 200.0),
        (None, "2025-03", None, None, None, 0.0, 0.0),
    ]
    assert_same_rows(growth_df, expected)


def test_monthly_growth_bridge(run):
    january = [(1, BALL, 1, "2025-01-05"), (2, BALL, 2, "2025-01-05")]
    march = [(1, BALL, 3, DAY), (3, BALL, 4, DAY)]
    april = [
        (2, BALL, 5, "2025-04-05"),
        (1, GIFT, 1, "2025-04-05"),
        (None, BALL, 9, "2025-04-05"),
    ]
    expected = [
        ("2025-01", 30.0, 30.0, 0.0, 0.0, 0.0),
        ("2025-03", 70.0, 40.0, 0.0, 20.0, 20.0),
        ("2025-04", 50.0, 0.0, 50.0, 0.0, 70.0),
    ]
    assert_same_rows(run("monthly_growth_bridge", *january, *march, *april), expected)


def test_rolling_category_revenue(run):
    quantity_by_ts = {
        "2024-12-31": 1,
        "2025-01-06": 2,
        "2025-01-07": 4,
        "2025-01-27": 8,
        "2025-01-28": None,
        None: 9,
    }
    expected = [
        ("Toys", date(2024, 12, 31), 10.0, 10.0, 10.0, 10.0),
        ("Toys", date(2025, 1, 6), 20.0, 30.0, 30.0, 20.0),
        ("Toys", date(2025, 1, 7), 40.0, 60.0, 70.0, 60.0),
        ("Toys", date(2025, 1, 27), 80.0, 80.0, 150.0, 140.0),
        ("Toys", date(2025, 1, 28), None, 80.0, 140.0, 140.0),
    ]
    assert_same_rows(
        run(
            "rolling_category_revenue",
            *((1, BALL, quantity, ts) for ts, quantity in quantity_by_ts.items()),
        ),
        expected,
    )


def test_anomaly_baseline_spans_28_days_and_requires_nonzero_variance(run):
    toy_orders = [(1, BALL, 28, "2025-01-01"), (1, BALL, 28, "2025-01-29")]
    grocery_orders = [(1, SOAP, 56, "2024-12-31"), (1, SOAP, 56, "2025-01-29")]
    expected = [("Toys", date(2025, 1, 29), 280.0, 10.0, 270 / math.sqrt(2800))]
    assert_same_rows(
        run("daily_revenue_anomalies", *toy_orders, *grocery_orders), expected
    )


def test_revenue_cube_distinguishes_null_keys_from_subtotals(run):
    cube_df = run(
        "revenue_cube",
        (1, BALL, 1, DAY),
        (UNKNOWN, BALL, 2, DAY),
        (None, GIFT, 4, None),
    )
    expected = [
        (0, 2025, "Toys", "Norland", 10.0, 1, 1),
        (0, 2025, "Toys", None, 20.0, 2, 1),
        (1, 2025, "Toys", None, 30.0, 3, 2),
        (2, 2025, None, "Norland", 10.0, 1, 1),
        (2, 2025, None, None, 20.0, 2, 1),
        (3, 2025, None, None, 30.0, 3, 2),
        (4, None, "Toys", "Norland", 10.0, 1, 1),
        (4, None, "Toys", None, 20.0, 2, 1),
        (5, None, "Toys", None, 30.0, 3, 2),
        (6, None, None, "Norland", 10.0, 1, 1),
        (6, None, None, None, 20.0, 6, 1),
        (7, None, None, None, 30.0, 7, 2),
    ]
    assert_same_rows(
        cube_df,
        expected
        + [(grouping_id, None, None, None, None, 4, 0) for grouping_id in range(6)],
    )


def test_monthly_category_mix(run):
    mix_df = run(
        "monthly_category_mix",
        (1, BALL, 1, DAY),
        (1, SOAP, 1, DAY),
        (1, LAMP, 1, DAY),
        (1, GIFT, 1, None),
    )
    assert_same_rows(
        mix_df,
        [
            ("2025-03", 0.0, 0.0, 0.0, 0.0, 0.0, 10.0, 0.0, 5.0, 50.0),
            (None, *[0.0] * 9),
        ],
    )


def test_spend_by_age_band(run):
    under_20_orders = [(1, BALL, 1, DAY), (2, KITE, 1, DAY), (2, SOAP, 2, DAY)]
    other_orders = [
        (3, BALL, 1, DAY),
        (3, SOAP, -2, DAY),
        (4, BALL, 1, DAY),
        (None, BALL, 1, DAY),
        (UNKNOWN, GIFT, 1, DAY),
    ]
    expected = [
        (10, "Toys", 30.0, 2, 0.75),
        (10, " grocery ", 10.0, 1, 0.25),
        (90, "Toys", 10.0, 1, None),
        (90, " grocery ", -10.0, 1, None),
        (None, "Toys", 20.0, 1, 1.0),
        (None, None, None, 1, None),
    ]
    assert_same_rows(
        run("spend_by_age_band", *under_20_orders, *other_orders), expected
    )


def test_revenue_concentration(run):
    orders = [
        (1, BALL, 8, DAY),
        (2, BALL, 1, DAY),
        (3, BALL, 1, DAY),
        (4, BALL, -1, DAY),
        (None, KITE, 2, DAY),
    ]
    expected = [
        ("customer", 3, 0.8, 1, 140 / 300),
        ("product", 2, 90 / 130, 2, 50 / 260),
    ]
    assert_same_rows(run("revenue_concentration", *orders), expected)


def test_top_customers_by_country(run):
    orders = [
        (1, GIFT, 1, DAY),
        (3, BALL, 2, DAY),
        (2, KITE, 1, DAY),
        (4, GIFT, 1, DAY),
        (UNKNOWN, LAMP, 9, DAY),
    ]
    expected = [
        ("Norland", 1, 2, "Bo", "Elm", 20.0),
        ("Norland", 2, 3, "Cy", "Elm", 20.0),
        (None, 1, 4, "Di", None, None),
    ]
    assert_same_rows(run("top_customers_by_country", *orders, n=2), expected)


def test_equal_values_get_equal_rfm_scores(run):
    recent_orders = [
        (1, BALL, 1, "2025-12-31 23:59"),
        (2, BALL, 1, "2025-12-31"),
        (2, LAMP, 9, "2026-01-01"),
    ]
    earlier_orders = [
        (UNKNOWN, GIFT, 1, "2025-12-01"),
        (UNKNOWN, GIFT, 1, "2025-12-01"),
        (3, LAMP, 1, None),
    ]
    expected = [
        (1, 1, 1, 10.0, 2, 1, 2),
        (2, 1, 1, 10.0, 2, 1, 2),
        (UNKNOWN, 31, 2, 0.0, 1, 4, 1),
    ]
    assert_same_rows(
        run("customer_rfm_scores", *recent_orders, *earlier_orders), expected
    )


def test_cohort_retention(run):
    around_registration = [
        (1, BALL, 1, "2025-01-31"),
        (1, LAMP, 1, "2025-01-30"),
        (1, GIFT, 1, "2025-02-01"),
    ]
    orders = [*around_registration, (2, KITE, 1, "2025-01-09")]
    expected = [("2025-01", 0, 3, 2, 2 / 3, 30.0), ("2025-01", 1, 3, 1, 1 / 3, None)]
    assert_same_rows(run("cohort_retention", *orders, (4, BALL, 1, DAY)), expected)


def test_signup_conversion(run):
    day_29_and_30_conversions = [
        (1, UNKNOWN, None, "2025-03-01 23:59"),
        (2, BALL, 1, "2025-01-31"),
        (2, BALL, 1, DAY),
    ]
    ignored_orders = [(3, BALL, 1, "2024-12-31"), (3, BALL, 1, None)]
    assert_same_rows(
        run("signup_conversion", *day_29_and_30_conversions, *ignored_orders),
        [("2025-01", 3, 1, 1, 29.5)],
    )


def test_seconds_since_registration_round_down(run):
    orders = [
        (2, None, 1, "2024-12-31 23:59:59.5"),
        (2, None, 1, "2025-01-02 00:00:00.5"),
        (2, None, 1, None),
    ]
    result_df = run(
        "order_registration_lookup",
        *orders,
        orders[0],
        (UNKNOWN, BALL, 1, DAY),
        (None, BALL, 1, DAY),
    )
    expected = [(0, -1), (0, -1), (1, 86_400), (2, None), (4, None), (5, None)]
    assert_same_rows(
        result_df.select("order_id", "seconds_since_registration"), expected
    )


def test_revenue_by_person(run):
    revenue_df = run(
        "revenue_by_person",
        (1, BALL, 1, DAY),
        (2, KITE, 2, DAY),
        (3, GIFT, 1, DAY),
        (None, BALL, 1, DAY),
    )
    assert_same_rows(
        revenue_df,
        [(1, 2, 2, 50.0, 40.0), (3, 1, 1, None, None), (4, 1, 0, None, None)],
    )


def test_top_products_by_category_month(run):
    orders = [
        (1, KITE, 1, DAY),
        (1, BALL, 2, DAY),
        (1, GIFT, 1, DAY),
        (1, SOAP, -1, DAY),
        (1, LAMP, 1, None),
    ]
    expected = [
        ("2025-03", "Toys", 1, BALL, "Ball", 20.0, 2),
        ("2025-03", " grocery ", 1, SOAP, "Soap", -5.0, -1),
    ]
    assert_same_rows(run("top_products_by_category_month", *orders, n=1), expected)


def test_abc_class_thresholds_are_inclusive(run):
    classes_df = run(
        "product_abc_classes",
        (1, KITE, 8, DAY),
        (1, BALL, 3, DAY),
        (1, SOAP, 2, None),
        (1, LAMP, -1, DAY),
    )
    expected_ranked = [
        (KITE, 160.0, 0.8, "A"),
        (BALL, 30.0, 0.95, "B"),
        (SOAP, 10.0, 1.0, "C"),
    ]
    assert_same_rows(
        classes_df, [*expected_ranked, (LAMP, -50.0, None, "C"), (GIFT, 0.0, None, "C")]
    )


def test_stock_cover_days(run):
    quantity_by_ts = {
        "2025-10-02 23:59:59": 100,
        "2025-10-03": 12,
        "2025-12-01": -2,
        "2026-01-01": 100,
    }
    other_orders = [
        (1, KITE, 1, "2025-12-01"),
        (1, SOAP, 1, "2025-12-01"),
        (1, GIFT, 1, DAY),
    ]
    expected = [
        (BALL, 90, 10, 810.0, parse_ts("2025-10-03")),
        (KITE, -5, 1, 0.0, parse_ts("2025-12-01")),
        (SOAP, None, 1, None, parse_ts("2025-12-01")),
        (GIFT, 7, 0, None, parse_ts(DAY)),
        (LAMP, 3, 0, None, None),
    ]
    assert_same_rows(
        run(
            "stock_cover_days",
            *((1, BALL, quantity, ts) for ts, quantity in quantity_by_ts.items()),
            *other_orders,
        ),
        expected,
    )


def test_products_bought_next(run):
    same_time = [
        (1, BALL, 1, DAY),
        (1, UNKNOWN, 1, DAY),
        (1, SOAP, 1, DAY),
        (1, SOAP, 2, DAY),
        (1, BALL, 1, DAY),
    ]
    years_apart = [(2, KITE, None, DAY), (2, BALL, 1, "2021-01-01"), (2, LAMP, 1, None)]
    expected = [(BALL, 1, KITE, 1, 0.5), (BALL, 2, SOAP, 1, 0.5)]
    assert_same_rows(run("products_bought_next", *same_time, *years_apart), expected)


def test_frequent_product_sets(run):
    basket_orders = [
        (customer, product, 1, DAY)
        for customer in (1, 2)
        for product in (BALL, KITE, SOAP, UNKNOWN)
    ]
    across_midnight = [
        (3, BALL, 1, "2025-02-28 23:59:59"),
        (3, LAMP, 1, DAY),
        (None, BALL, 1, DAY),
    ]
    pairs = [([BALL, KITE], 2, 4 / 3), ([BALL, SOAP], 2, 4 / 3), ([KITE, SOAP], 2, 2.0)]
    expected = [*pairs, ([BALL, KITE, SOAP], 2, 8 / 3)]
    assert_same_rows(
        run(
            "frequent_product_sets", *basket_orders, *across_midnight, (1, LAMP, 1, DAY)
        ),
        expected,
    )


def test_returns_are_matched_and_capped_or_given_a_rejection_reason(
    spark, run, tmp_path
):
    returns = [
        (0, 0, 2, parse_ts(DAY)),
        (1, 0, 2, None),
        (2, 0, 1, parse_ts("2025-02-28")),
        (3, 0, 0, None),
        (4, 2, 1, None),
    ]
    add_file(
        tmp_path,
        "order_returns",
        [*returns, returns[0], (5, 3, 1, None), (6, None, 1, None)],
    )
    orders = [
        (None, BALL, 3, DAY),
        (1, BALL, 1, None),
        (1, KITE, -1, DAY),
        (1, UNKNOWN, 1, DAY),
        (None, BALL, 3, DAY),
    ]
    rates_df = run("return_rates", *orders, output=str(tmp_path / "out"))
    assert_same_rows(
        rates_df,
        [
            (BALL, 2, 4, 2, 3, 0.75),
            *((product_id, 0, 0, 0, 0, None) for product_id in range(2, 6)),
        ],
    )
    reasons = [
        None,
        None,
        "before_order",
        "nothing_returned",
        "nothing_bought",
        "unknown_product",
        "unknown_order",
    ]
    written_df = spark.read.parquet(str(tmp_path / "out" / "returns"))
    assert_same_rows(written_df.select("return_id", "reason"), enumerate(reasons))


def test_allocates_stock_to_new_orders_fifo(run, tmp_path):
    order_versions = [
        (10, 1, LAMP, 9, 1, 1),
        (10, 1, LAMP, 2, 5, 2),
        (10, 1, LAMP, 2**40, 5, 3),
    ]
    existing_order = (0, 1, LAMP, 1, 0, 1)
    other_orders = [
        (9, None, LAMP, 1, None, 1),
        (11, 1, LAMP, 2, 5, 1),
        (12, 1, SOAP, 1, 5, 1),
        (13, 1, BALL, 0, 5, 1),
    ]
    add_file(tmp_path, "order_chunks", [*order_versions, existing_order, *other_orders])
    expected = [
        (10, LAMP, 2, 2, 0, 1),
        (11, LAMP, 2, 1, 1, 0),
        (9, LAMP, 1, 0, 1, 0),
        (12, SOAP, 1, 0, 1, 0),
    ]
    assert_same_rows(run("allocate_stock_to_orders", (1, LAMP, 1, DAY)), expected)


def test_refunds_are_capped_at_quantity_sold_and_booked_in_return_month(run, tmp_path):
    add_file(tmp_path, "order_chunks", [])
    add_file(
        tmp_path,
        "order_returns",
        [
            (1, 0, 2, parse_ts("2025-04-01")),
            (2, 0, 2, parse_ts(DAY)),
            (3, 0, 1, parse_ts("2025-05-01")),
        ],
    )
    report_df = run(
        "net_sales_run", (1, BALL, 3, DAY), (1, GIFT, 1, DAY), (1, BALL, 1, None)
    )
    assert_same_rows(
        report_df,
        [
            ("2025-03", "Toys", 3, 30.0, 2, 20.0, 10.0),
            ("2025-04", "Toys", 0, 0.0, 1, 10.0, -10.0),
        ],
    )
