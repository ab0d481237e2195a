"""Test the on-disk state after publish, compaction, purge and expiry jobs, including crash recovery."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, when
from tallyhouse.ingest.append import OrderLog
from tallyhouse.jobs import ingest
from tallyhouse.sources import folders, retention
from tallyhouse.sources.schemas import ORDER_CHUNKS
from tallyhouse.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    delete_materialized,
)
from tallyhouse.sources.sinks import publish
from tallyhouse.statements import get_sql_statements
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_before_rename_to,
    make_df,
    query_duckdb,
    collect_rows,
)

MONTHLY_TOTALS_SQL = f"""
    SELECT strftime(order_date, '%Y-%m'), count(*), count(DISTINCT order_id), CAST(sum(quantity) AS BIGINT),
           min(order_date), max(order_date), 1
    FROM ({get_sql_statements()["append_order_chunks"]}) GROUP BY 1"""


def simulate_other_process():
    """Simulate another process by temporarily replacing the folder ownership registry with an empty one."""
    return patch.object(folders, "_made", set())


def data_files(folder: Path) -> list[Path]:
    return sorted(folder.rglob("*.parquet"))


def test_expiry_removes_owned_stale_folders_and_reports_unowned(spark, tmp_path):
    with simulate_other_process():
        publish(spark.range(1), str(tmp_path / "numbers"))
    for row_count in (2, 3, 4):
        publish(spark.range(row_count), str(tmp_path / "numbers"))
    for name in ("_staging-abandoned", "notes"):
        (tmp_path / name).mkdir()

    replaced_path, staging_path = retention.remove_stale_folders(
        spark, retention.find_stale_folders(spark, str(tmp_path))
    )
    assert (
        list((tmp_path / "_replaced").iterdir()) == [Path(replaced_path)]
        and spark.read.parquet(replaced_path).count() == 1
    )
    assert Path(staging_path).exists() and (tmp_path / "notes").exists()
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 4
    with pytest.raises(PermissionError):
        folders.remove_owned_folder(spark, str(tmp_path / "notes"))


def test_delete_materialized_removes_files(spark):
    materialized_df = materialize(spark.range(3))
    files = materialized_df.inputFiles()
    delete_materialized(materialized_df)
    assert files and not any(folders.exists(spark, file) for file in files)


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def build_doubled_df():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].select(col("id") * 2)

    assert_same_rows(
        materialize_with_cleanup(spark, build_doubled_df), [(0,), (2,), (4,)]
    )
    assert not any(
        folders.exists(spark, file) for file in intermediates[0].inputFiles()
    )


def test_compaction_recovers_from_crash_and_is_idempotent(spark, messy_store, tmp_path):
    def run_compaction():
        return ingest.compact_order_store(
            spark, messy_store, str(tmp_path), expire=True
        )

    with crash_before_rename_to("months/version=0"):
        run_compaction()
    assert_same_rows(run_compaction(), query_duckdb(messy_store, MONTHLY_TOTALS_SQL))
    files = data_files(tmp_path)
    assert data_files(tmp_path / "orders") == []
    assert_same_rows(run_compaction(), query_duckdb(messy_store, MONTHLY_TOTALS_SQL))
    assert data_files(tmp_path) == files

    log = OrderLog(spark, str(tmp_path))
    assert_matches_sql(log.read(), "append_order_chunks", messy_store)
    log.append(make_df(spark, ORDER_CHUNKS, [(1, 1, 1, 1, 1_767_225_600, 99)]))
    log.compact()
    assert log.months.parts_of(1) == ["2026-01"]


def test_compaction_keeps_files_from_other_process_without_double_counting(
    spark, messy_store, tmp_path
):
    with simulate_other_process():
        ingest.append_order_chunks(spark, messy_store, str(tmp_path))
    appended_files = data_files(tmp_path / "orders")
    assert_same_rows(
        ingest.compact_order_store(spark, messy_store, str(tmp_path), True),
        query_duckdb(messy_store, MONTHLY_TOTALS_SQL),
    )
    assert data_files(tmp_path / "orders") == appended_files


def test_compaction_splits_large_month_by_file_row_limit(spark, tmp_path):
    log = OrderLog(spark, str(tmp_path))
    order_id = when(col("id") % 3 > 0, col("id")).otherwise(0)
    null_columns = dict.fromkeys(
        ["customer_id", "product_id", "quantity", "order_date"], lit(None)
    )
    log.start_from(
        spark.range(2_100_000).withColumns({"order_id": order_id, **null_columns})
    )
    log.compact()
    (month_stats,) = log.measure(ignored=log.stale()).collect()
    assert (month_stats.row_count, month_stats.data_files) == (2_100_000, 3)


def test_purge_deletes_dormant_accounts_or_reports_remaining_copies(
    spark, messy_store, tmp_path
):
    def purge(cutoff: date) -> list[tuple]:
        result = ingest.purge_dormant_accounts(
            spark, messy_store, str(tmp_path), cutoff=cutoff
        )
        return collect_rows(
            result.filter("dataset = 'customers'").select("customer_id")
        )

    early_cutoff_ids = purge(date(2023, 1, 1))
    with crash_before_rename_to("current"):
        purge(date(2025, 12, 10))
    late_cutoff_ids = purge(date(2025, 12, 10))
    assert 0 < len(late_cutoff_ids) < len(early_cutoff_ids)
    assert data_files(tmp_path) == data_files(tmp_path / "purged" / "current")
    retained_customers = [
        row
        for row in collect_rows(query_duckdb(messy_store, "FROM store_customers"))
        if row[:1] in late_cutoff_ids
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "purged" / "current" / "customers")),
        retained_customers,
    )

    with simulate_other_process():
        assert_same_rows(purge(date(2025, 12, 10)), late_cutoff_ids)
        with pytest.raises(PermissionError, match="_replaced"):
            purge(date(2026, 1, 1))
