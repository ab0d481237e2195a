"""Test that streaming jobs converge to the batch result regardless of file arrival order or interruptions."""

import pytest

from tallyhouse.jobs import streams
from tallyhouse.sources.raw import RawFolder
from tallyhouse.streaming.reports import DailySales, MonthlyTrend, TopCustomers
from tallyhouse.streaming.visits import CustomerVisits
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    collect_rows,
)

# (job, table) pairs for each table a job owns. The crash occurs before the table's second version is committed.
CRASH_POINTS = [
    ("stream_order_ingest", "orders"),
    ("stream_daily_sales_by_category", "report"),
    ("stream_monthly_revenue_trend", "report"),
    ("stream_top_customers", "board"),
    ("stream_trending_products", "weekly"),
    ("stream_trending_products", "boards"),
    ("stream_customer_visits", "visits"),
    ("stream_signup_orders", "matches"),
    ("stream_signup_orders", "waiting"),
]


@pytest.fixture
def shop(spark, tmp_path):
    """Create a raw data folder with a single product priced at 10."""
    add_file(tmp_path / "raw", "store_products", [(1, "Thing", "Toys", 10.0, 1, 1.0)])
    return RawFolder(spark, str(tmp_path / "raw"))


def add_orders_file(raw_folder, *orders):
    """Write a new orders file from (customer_id, quantity, timestamp) tuples."""
    add_file(
        raw_folder.folder,
        "store_orders",
        [(hash(order), order[0], 1, order[1], parse_ts(order[2])) for order in orders],
    )


def test_return_promotes_customer_from_outside_top_n(shop, tmp_path):
    stream = TopCustomers(shop, str(tmp_path / "output"), n=1)
    add_orders_file(shop, (1, 5, "2025-01-01"), (2, 3, "2025-01-01"))
    assert collect_rows(stream.catch_up()) == [(1, 1, 50.0)]
    add_orders_file(shop, (1, -4, "2025-01-02"))
    assert collect_rows(stream.catch_up()) == [(1, 2, 30.0)]


def test_running_trend_query_recomputes_growth_after_late_order(shop, tmp_path):
    stream = MonthlyTrend(shop, str(tmp_path / "output"))
    add_orders_file(shop, (1, 1, "2021-01-01"), (1, 4, "2025-02-01"))
    query = stream.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_rows(stream.read())[-1] == ("2025-02", 40.0, 10.0, 300.0)
        add_orders_file(shop, (1, 1, "2021-01-09"))
        query.processAllAvailable()
        assert collect_rows(stream.read())[-1] == ("2025-02", 40.0, 20.0, 100.0)
    finally:
        query.stop()


def test_micro_batch_rewrites_only_affected_month_partitions(shop, tmp_path):
    stream = DailySales(shop, str(tmp_path / "output"))
    add_orders_file(shop, (1, 1, "2025-01-01"), (1, 1, "2025-02-01"))
    stream.catch_up()
    add_orders_file(shop, (1, 2, "2025-01-01"))
    assert_same_rows(stream.catch_up().select("units_sold"), [(3,), (1,)])
    assert stream.report.parts_of(1) == ["2025-01"]


def test_late_order_merges_two_visits_across_month_boundary(shop, tmp_path):
    stream = CustomerVisits(shop, str(tmp_path / "output"))
    add_orders_file(
        shop,
        (1, 1, "2025-01-31 23:20"),
        (1, 1, "2025-02-01 00:20"),
        (1, 1, "2025-02-01 00:50:00.000001"),
    )
    assert stream.catch_up().count() == 3
    add_orders_file(shop, (1, 1, "2025-01-31 23:50"))
    unmerged_ts = parse_ts("2025-02-01 00:50:00.000001")
    expected = [
        (1, parse_ts("2025-01-31 23:20"), parse_ts("2025-02-01 00:20"), 3, 30.0),
        (1, unmerged_ts, unmerged_ts, 1, 10.0),
    ]
    assert_same_rows(stream.catch_up(), expected)


def test_each_late_order_updates_every_window_containing_it(shop, tmp_path):
    add_orders_file(
        shop,
        *(
            (1, 1, f"2025-{month:02}-{day:02}")
            for month in range(1, 13)
            for day in range(1, 29, 3)
        ),
    )
    for late_order_date in ("2025-02-05", "2025-02-10", "2025-05-11"):
        add_orders_file(shop, (1, 50, late_order_date))
    add_file(shop.folder, "store_orders", [])
    trending_df = streams.stream_trending_products(
        shop.spark, shop.folder, str(tmp_path / "output"), files_per_batch=1
    )
    assert_matches_sql(trending_df, "stream_trending_products", shop.folder)


def test_stream_preserves_session_config(shop, tmp_path):
    original_conf = shop.spark.conf.getAll
    add_orders_file(shop, (1, 1, "2025-01-01"))
    MonthlyTrend(shop, str(tmp_path / "output")).catch_up()
    assert shop.spark.conf.getAll == original_conf


def test_stream_fails_fast_on_missing_source_table(shop):
    with pytest.raises(FileNotFoundError, match="store_orders"):
        streams.stream_order_ingest(shop.spark, shop.folder)
