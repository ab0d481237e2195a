"""Compaction and monthly statistics keep each task below the per-file row limit."""

from pyspark.sql.functions import col, lit, when

from tallyhouse.ingest import compaction
from tallyhouse.ingest.append import OrderLog
from tallyhouse.jobs import ingest
from tallyhouse.sources.schemas import ORDER_CHUNKS, ORDERS
from tallyhouse.sources.sinks import MAX_ROWS_PER_FILE
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_df,
    measured,
    collect_rows,
    settings,
)


def test_skewed_order_id_keeps_rows_per_task_bounded(spark, tmp_path):
    log = OrderLog(spark, str(tmp_path / "log"))
    order_id = when(col("id") % 3 > 0, col("id")).otherwise(0)
    null_columns = dict.fromkeys(
        ["customer_id", "product_id", "quantity", "order_date"], lit(None)
    )
    log.start_from(
        spark.range(2_400_000).withColumns({"order_id": order_id, **null_columns})
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        with measured(spark, tmp_path) as compaction_metrics:
            log.compact()
        with measured(spark, tmp_path) as stats_metrics:
            monthly_stats = collect_rows(log.measure(ignored=log.stale()))
    assert monthly_stats == [(None, 2_400_000, 1_600_001, None, None, None, 3)]
    assert (
        0 < compaction_metrics["fullest_task"] < MAX_ROWS_PER_FILE
        and 0 < stats_metrics["fullest_task"] < MAX_ROWS_PER_FILE
    )


def test_recompaction_file_count_accounts_for_existing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "_ROWS_PER_FILE", 100)
    log = OrderLog(spark, str(tmp_path))
    log.start_from(
        make_df(
            spark,
            ORDERS,
            [(order_id, 1, 1, 1, parse_ts("1970-01-01")) for order_id in range(190)],
        )
    )
    log.compact()
    log.append(
        make_df(
            spark,
            ORDER_CHUNKS,
            [(order_id, 1, 1, 1, 0, 1) for order_id in range(180, 200)],
        )
    )
    log.compact()
    (month_stats,) = log.measure(ignored=log.stale()).collect()
    assert (
        month_stats.row_count,
        month_stats.distinct_orders,
        month_stats.data_files,
    ) == (210, 200, 3)


def test_distinct_orders_are_counted_per_month_and_exclude_null_ids(
    large_cluster, tmp_path
):
    min_ts = parse_ts("0001-01-01")
    max_ts = parse_ts("9999-12-31 23:59:59")
    may_ts = parse_ts("2025-05-05")
    orders = [
        (1, 1, 1, 2, min_ts),
        (1, 1, 1, -3, max_ts),
        (1, 1, 1, None, None),
        (2, 1, 1, None, None),
    ]
    log = OrderLog(large_cluster, str(tmp_path))
    log.start_from(
        make_df(
            large_cluster,
            ORDERS,
            [*orders, *orders, (None, 1, 1, 1, min_ts), (None, 1, 1, 1, may_ts)],
        )
    )
    log.compact()
    expected = [
        ("0001-01", 3, 1, 5, min_ts, min_ts, 1),
        ("2025-05", 1, 0, 1, may_ts, may_ts, 1),
        ("9999-12", 2, 1, -6, max_ts, max_ts, 1),
        (None, 4, 2, None, None, None, 1),
    ]
    assert_same_rows(log.measure(ignored=log.stale()), expected)


def test_compacting_empty_store_returns_no_rows(large_cluster, empty_store):
    assert ingest.compact_order_store(large_cluster, empty_store).isEmpty()
