"""Test order ingestion jobs: written output, quarantined rows and crash recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, size

from tallyhouse.ingest.append import OrderLog
from tallyhouse.ingest.chunks import conform_chunks
from tallyhouse.ingest.refresh import DailySalesReport
from tallyhouse.ingest.upsert import OrderTable
from tallyhouse.jobs import ingest, quality
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.schemas import ORDER_CHUNKS, ORDERS, PRODUCTS
from tallyhouse.statements import get_sql_statements
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    crash_before_rename_to,
    make_df,
    query_duckdb,
    collect_rows,
)

REJECTED_ROWS_SQL = """
    SELECT *, CASE WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'quantity_overflow'
                   WHEN order_epoch NOT BETWEEN -62135596800 AND 253402300799 THEN 'epoch_out_of_range' END AS reason
    FROM order_chunks WHERE reason IS NOT NULL"""


def to_epoch_seconds(timestamp: str) -> int:
    return int((parse_ts(timestamp) - parse_ts("1970-01-01")).total_seconds())


def assert_quarantined_once(spark, store, output_path: Path):
    assert_same_rows(
        spark.read.parquet(str(output_path / "quarantine")).drop("delivery"),
        query_duckdb(store, REJECTED_ROWS_SQL),
    )


def test_conform_chunks_handles_type_boundary_values(spark):
    min_epoch = to_epoch_seconds("0001-01-01")
    max_epoch = to_epoch_seconds("9999-12-31 23:59:59")
    cases = {
        (2**31 - 1, min_epoch): (2**31 - 1, parse_ts("0001-01-01"), None),
        (-(2**31), max_epoch): (-(2**31), parse_ts("9999-12-31 23:59:59"), None),
        (2**31, 0): (None, parse_ts("1970-01-01"), "quantity_overflow"),
        (2**32 + 1, max_epoch + 1): (None, None, "quantity_overflow"),
        (1, min_epoch - 1): (1, None, "epoch_out_of_range"),
        (None, None): (None, None, None),
    }
    chunks = make_df(
        spark, ORDER_CHUNKS, [(1, 1, 1, *raw_values, 1) for raw_values in cases]
    )
    assert collect_rows(
        conform_chunks(chunks).select("quantity", "order_date", "reject_reason")
    ) == list(cases.values())


def test_conform_chunks_raises_on_missing_required_column(spark):
    with pytest.raises(ValueError, match="order_epoch"):
        conform_chunks(make_df(spark, ORDER_CHUNKS, []).drop("order_epoch"))


def test_conform_order_chunks_writes_accepted_and_rejected_rows(
    spark, messy_store, tmp_path
):
    result = ingest.conform_order_chunks(spark, messy_store, str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "orders"))
    assert accepted_df.schema == ORDERS
    assert_same_rows(
        accepted_df, result.filter("reject_reason IS NULL").select(*ORDERS.names)
    )
    assert_quarantined_once(spark, messy_store, tmp_path)


def test_validation_writes_each_order_once_to_clean_or_quarantine(
    spark, messy_store, tmp_path
):
    quality.validate_orders(spark, messy_store, str(tmp_path))
    invalid_ids_sql = f"SELECT order_id FROM ({get_sql_statements()['validate_orders']}) WHERE fault <> 'repeated'"
    for verdict, operator in (("clean", "NOT IN"), ("quarantine", "IN")):
        written_df = spark.read.parquet(str(tmp_path / "orders" / f"verdict={verdict}"))
        expected = query_duckdb(
            messy_store,
            f"SELECT DISTINCT * FROM store_orders WHERE order_id {operator} ({invalid_ids_sql})",
        )
        assert_same_rows(written_df.select(*ORDERS.names), expected)
    assert written_df.filter(size("faults") == 0).isEmpty()


def test_chunks_are_appended_in_numeric_order_with_declared_schema(
    spark, messy_store, tmp_path
):
    raw = RawFolder(spark, messy_store)
    log = OrderLog(spark, str(tmp_path))
    log.start_from(raw.orders)
    with crash_before_rename_to("orders/delivery=3"):
        log.append(raw.order_chunks)
    assert log.append(raw.order_chunks) == [3, 10, 11]
    assert {
        tuple(pq.read_schema(file).names)
        for file in tmp_path.glob("orders/*/*.parquet")
    } == {tuple(ORDERS.names)}


DELIVERIES = [(10,), (0, 3), (3, 11), (1, 2)]


def test_incremental_refresh_is_independent_of_chunk_batching(
    spark, messy_store, tmp_path
):
    raw = RawFolder(spark, messy_store)
    report = DailySalesReport(raw.orders, raw.products, str(tmp_path))
    for chunk_numbers in DELIVERIES:
        report.refresh(raw.order_chunks.filter(col("chunk_no").isin(*chunk_numbers)))
    assert_matches_sql(report.read(), "daily_sales_incremental_refresh", messy_store)


def test_correction_replaces_old_values_and_rewrites_only_affected_months(
    spark, tmp_path
):
    orders = make_df(
        spark,
        ORDERS,
        [(month, 1, 1, 2, parse_ts(f"2025-0{month}-05")) for month in (1, 2, 3)],
    )
    date_update = (1, 1, 1, 3, to_epoch_seconds("2025-05-05"), 1)
    null_quantity_update = (3, 1, 1, None, to_epoch_seconds("2025-03-05"), 1)
    chunks = make_df(spark, ORDER_CHUNKS, [date_update, null_quantity_update])

    products = make_df(spark, PRODUCTS, [(1, "P", "Toys", 10.0, 1, 1.0)])
    report = DailySalesReport(orders, products, str(tmp_path / "report"))
    report.refresh(chunks)
    expected_daily_sales = [
        (date(2025, 2, 5), 20.0, 2),
        (date(2025, 3, 5), None, None),
        (date(2025, 5, 5), 30.0, 3),
    ]
    assert_same_rows(report.read().drop("category"), expected_daily_sales)

    latest_orders = OrderTable(spark, str(tmp_path / "latest"))
    latest_orders.start_from(orders)
    latest_orders.merge(chunks)
    expected_orders = [(1, 3, 1), (2, 2, None), (3, None, 1)]
    assert_same_rows(
        latest_orders.read().select("order_id", "quantity", "source_chunk"),
        expected_orders,
    )
    assert report.totals.parts_of(1) == ["2025-01", "2025-03", "2025-05"]
    assert_same_rows(
        latest_orders.table.log.read(1).select("order_id", "sign"),
        [(1, -1), (1, 1), (3, -1), (3, 1)],
    )
