"""Test sources and sinks: round trips, overwrites, the shared scratch folder and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, floor, when

from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.scratch import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    shared_folder,
)
from tallyhouse.sources.sinks import BACKUP_FOLDER, print_report, publish
from tallyhouse.sources.versioned import AppendOnlyTable, PartitionOverwriteTable
from tests.support import assert_same_rows, crash_before_rename_to, settings


def test_publish_round_trip_preserves_schema_and_rows(
    large_cluster, messy_store, tmp_path
):
    orders_df = RawFolder(large_cluster, messy_store).orders
    publish(orders_df, str(tmp_path / "orders.parquet"))
    reloaded_df = RawFolder(large_cluster, str(tmp_path), prefix="").orders
    assert reloaded_df.schema == orders_df.schema
    assert_same_rows(reloaded_df, orders_df)


def test_publish_backs_up_overwritten_output(spark, tmp_path):
    publish(spark.range(3), str(tmp_path / "numbers"))
    assert publish(spark.range(5), f"{tmp_path}/numbers/").count() == 5
    (backup_path,) = (tmp_path / BACKUP_FOLDER).iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_failed_write_preserves_existing_output_and_cleans_up(spark, tmp_path):
    path = str(tmp_path / "numbers")
    publish(spark.range(3), path)
    with pytest.raises(PySparkException, match="broken"):
        publish(
            spark.range(0, 9, numPartitions=1).filter(
                assert_true(col("id") < 5, "broken").isNull()
            ),
            path,
        )
    assert [child.name for child in tmp_path.iterdir()] == ["numbers"]
    assert spark.read.parquet(path).count() == 3


def test_long_report_is_printed_without_truncation(spark, capsys):
    print_report("Numbers", spark.range(200_005))
    stdout = capsys.readouterr().out
    assert "|200004|" in stdout and "only showing" not in stdout


def test_table_missing_schema_column_is_rejected(spark, messy_store, tmp_path):
    publish(
        RawFolder(spark, messy_store).products.drop("price"),
        str(tmp_path / "store_products.parquet"),
    )
    with pytest.raises(ValueError, match="price"):
        RawFolder(spark, str(tmp_path)).products.count()


def test_scratch_tables_and_default_output_use_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3)).inputFiles()
            )
            assert Path(resolve_output_folder(spark, None)).parent == tmp_path


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_input_files(df) -> list[Path]:
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    files_before = get_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = get_input_files(materialize(spark.range(3)))
        assert scoped_files and all(file.exists() for file in scoped_files)
    files_after = get_input_files(materialize(spark.range(3)))
    assert not any(file.exists() for file in scoped_files)
    assert all(file.exists() for file in files_before + files_after)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_append_only_table_commits_each_version_exactly_once(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id long")
    assert table.read().isEmpty()
    table.append(9, spark.range(2))
    table.append(9, spark.range(50))
    with crash_before_rename_to("version=10"):
        table.append(10, spark.range(50))
    table.append(10, spark.range(1))
    assert table.versions() == [9, 10]
    assert_same_rows(table.read(), [(0,), (0,), (1,)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0, 9), (0, 10), (1, 9)])


def test_partition_overwrite_table_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table() -> PartitionOverwriteTable:
        return PartitionOverwriteTable(
            spark, str(tmp_path), "id long", floor(col("id") / 10)
        )

    open_table().replace(0, spark.range(0, 30, 5))
    open_table().merge(
        1,
        spark.range(5, 20, 5),
        lambda existing_df, deletes_df: existing_df.exceptAll(deletes_df),
    )
    assert_same_rows(open_table().read(), [(0,), (20,), (25,)])
    assert open_table().parts_of(1) == ["0", "1"]
    assert open_table().superseded() == [
        f"{tmp_path}/version=0/part={partition}" for partition in (0, 1)
    ]
    open_table().replace(2, spark.range(1))
    assert_same_rows(open_table().read(), [(0,)])


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = PartitionOverwriteTable(
        spark,
        str(tmp_path),
        "id long",
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 20),
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.replace(0, spark.range(0, 300_000, numPartitions=24))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("version=0/*/*.parquet")
    ]
    assert sum(row_counts) == 300_000 and max(row_counts) < 30_000
