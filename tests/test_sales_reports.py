"""Test the core sales reports against hand-computed results for ten orders, including row order."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.jobs.sales import sales_report_run
from tallyhouse.plans import sales
from tallyhouse.sources.schemas import ORDERS
from tests.support import add_file, parse_ts, make_df, collect_rows

CATALOGUE = [(1, "Toys", 10.0), (2, "Sports", 2.5), (3, "Health & Beauty", 100.0)]
ORDER_ROWS = [
    (1, 1, 1, 2, parse_ts("2021-01-05 10:00:00")),
    (2, 2, 2, 4, parse_ts("2021-01-05 23:59:59")),
    (3, 1, 2, 1, parse_ts("2021-01-06 00:00:00")),
    (4, 3, 1, 1, parse_ts("2021-01-06 00:00:00")),
    (5, 2, 9, 5, parse_ts("2021-01-06 09:00:00")),
    (6, 1, 3, 1, parse_ts("2021-03-01 00:00:00")),
    (7, None, 1, 1, parse_ts("2021-03-31 23:59:59.999999")),
    (8, 4, 3, None, parse_ts("2021-03-31 12:00:00")),
    (9, 5, None, 1, parse_ts("2021-03-31 12:00:00")),
    (10, 1, 1, 1, None),
]


@pytest.fixture
def tables(spark):
    return make_df(spark, ORDERS, ORDER_ROWS), make_df(
        spark, "product_id long, category string, price double", CATALOGUE
    )


@pytest.mark.parametrize("n", [0, 3, 10])
def test_top_customers_breaks_ties_by_id_and_sorts_null_totals_last(tables, n):
    expected = [(1, 132.5), (None, 10.0), (2, 10.0), (3, 10.0), (4, None)]
    assert collect_rows(sales.top_customers_by_revenue(*tables, n=n)) == expected[:n]


def test_top_customers_rejects_negative_limit(tables):
    with pytest.raises(AnalysisException):
        sales.top_customers_by_revenue(*tables, n=-1)


def test_daily_sales_are_sorted_by_date_and_revenue_descending(tables):
    assert collect_rows(sales.daily_sales_by_category(*tables)) == [
        (date(2021, 3, 31), "Toys", 10.0, 1),
        (date(2021, 3, 31), "Health & Beauty", None, None),
        (date(2021, 3, 1), "Health & Beauty", 100.0, 1),
        (date(2021, 1, 6), "Toys", 10.0, 1),
        (date(2021, 1, 6), "Sports", 2.5, 1),
        (date(2021, 1, 5), "Toys", 20.0, 2),
        (date(2021, 1, 5), "Sports", 10.0, 4),
        (None, "Toys", 10.0, 1),
    ]


def test_monthly_trend_skips_empty_months_and_sorts_null_month_first(tables):
    assert collect_rows(sales.monthly_revenue_trend(*tables)) == [
        (None, 10.0, None, 0.0),
        ("2021-01", 42.5, 10.0, 325.0),
        ("2021-03", 110.0, 42.5, 158.82),
    ]


def test_report_run_prints_all_reports_in_order_without_truncation(
    spark, tmp_path, capsys
):
    category = "A category with a name of more than twenty characters"
    add_file(tmp_path, "store_customers", [])
    add_file(tmp_path, "store_products", [(1, "Thing", category, 1000.0, 1, 5.0)])
    add_file(
        tmp_path,
        "store_orders",
        [
            (year, 1, 1, 500_000, parse_ts(f"{year}-06-01"))
            for year in range(1990, 2020)
        ],
    )
    sales_report_run(spark, str(tmp_path))
    stdout = capsys.readouterr().out
    assert (
        stdout.index("Top customers")
        < stdout.index("daily sales")
        < stdout.index("Monthly revenue")
    )
    assert category in stdout and "|15000000000.00|" in stdout
    assert stdout.index("|1990-06 ") < stdout.index("|2019-06 ")


@pytest.mark.parametrize(
    "missing", ["store_customers", "store_products", "store_orders"]
)
def test_report_run_fails_before_printing_if_table_is_missing(
    spark, tmp_path, capsys, missing
):
    for table in {"store_customers", "store_products", "store_orders"} - {missing}:
        add_file(tmp_path, table, [])
    with pytest.raises(FileNotFoundError, match=missing):
        sales_report_run(spark, str(tmp_path))
    assert capsys.readouterr().out == ""
