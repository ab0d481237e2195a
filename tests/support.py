"""Test helpers for building small tables and comparing results."""

import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from tempfile import mkdtemp
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import folders, schemas
from tallyhouse.statements import get_sql_statements

TABLE_SCHEMAS = {
    "store_orders": schemas.ORDERS,
    "store_customers": schemas.CUSTOMERS,
    "store_products": schemas.PRODUCTS,
    "order_chunks": schemas.ORDER_CHUNKS,
    "order_returns": schemas.ORDER_RETURNS,
    "word_lists": schemas.WORD_LISTS,
}

# Disable auto-broadcast joins and partition coalescing so small tables get the same query plans as
# large ones. The time zone has DST gaps at midnight and once skipped a whole day.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.session.timeZone": "Pacific/Apia",
}

parse_ts = datetime.fromisoformat


def get_sample_folder(scale_factor: str) -> str:
    """Return the sample data folder for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_file(folder: Path | str, table: str, rows: Iterable[tuple]) -> None:
    """Append ``rows`` to a raw table as a new Parquet part file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table], rows),
        table_dir / f"part-{part_number:03}.parquet",
    )


def query_duckdb(folder: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the raw tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return list(result)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance well below one cent."""

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), [
            value for value in row if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-10)
        return left == right

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, job: str, folder: Path | str) -> None:
    """Assert that column names, types and rows match the result of the job's SQL statement."""
    actual = df.toArrow()
    expected = query_duckdb(folder, get_sql_statements()[job])

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Collect the block's ``read``, ``shuffled`` and ``written`` row counts from an event log under ``folder``.

    ``bytes`` is shuffle write bytes plus output bytes; ``fullest_task`` is the maximum shuffle rows read by any task.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(mkdtemp(dir=folder))
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_class = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")
    listener = listener_class(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield (metrics := Counter())
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_text(encoding="utf-8").splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            metrics["bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics["bytes"] += task_metrics["Output Metrics"]["Bytes Written"]
            metrics["fullest_task"] = max(
                metrics["fullest_task"],
                task_metrics["Shuffle Read Metrics"]["Total Records Read"],
            )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_scaled_ks_statistic(
    values: Iterable[float], cdf: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> float:
    """Return the maximum distance between the empirical CDF and ``cdf`` at the observed values, times sqrt(n)."""
    distinct, counts = np.unique(
        np.asarray(list(values), dtype=float), return_counts=True
    )
    return np.abs(counts.cumsum() / counts.sum() - cdf(distinct)).max() * math.sqrt(
        counts.sum()
    )


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def crash_before_rename_to(suffix: str) -> Iterator[None]:
    """Inject a crash just before a folder is renamed to a path ending in ``suffix``, and expect the block to fail."""
    original_rename = folders.rename

    def rename_or_crash(spark: SparkSession, source: str, target: str) -> None:
        if target.endswith(suffix):
            raise SimulatedCrash("killed for the test")
        original_rename(spark, source, target)

    with patch.object(folders, "rename", rename_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="killed for the test"
        ):
            yield
