"""Print reports and publish Parquet datasets without exposing partial writes to readers."""

from datetime import datetime, timezone
from posixpath import dirname, join, split
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sources import folders

MAX_ROWS_PER_FILE = 1_000_000
BACKUP_FOLDER = "_replaced"

# Makes ``show`` print every row, since no JVM array can exceed this length.
_ALL_ROWS = 2**31 - 1


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a Parquet dataset with at most ``MAX_ROWS_PER_FILE`` rows per file. Fails if ``path`` exists."""
    df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
        *partition_by
    ).parquet(path)


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` to a timestamped backup.

    Backups are kept in the sibling folder ``_replaced`` so that a bad run can be rolled back.
    """
    if folders.exists(spark, path):
        parent, name = split(path)
        suffix = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        folders.rename(spark, path, join(parent, BACKUP_FOLDER, f"{name}-{suffix}"))


def publish(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Create or replace the dataset at ``path`` with ``df`` and return a DataFrame that reads it.

    Data is written to a staging folder next to ``path`` and then renamed into place, so a failed
    write leaves existing output intact.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    with folders.staging(spark, dirname(path)) as staging_path:
        write_parquet(df, staging_path, *partition_by)
        move_to_backup(spark, path)
        folders.rename(spark, staging_path, path)
    return spark.read.schema(df.schema).parquet(path)


def print_report(title: str, report: DataFrame) -> None:
    """Print all report rows untruncated, showing doubles with two decimals instead of scientific notation."""
    amounts = {
        name: col(name).cast("decimal(38, 2)")
        for name, dtype in report.dtypes
        if dtype == "double"
    }
    print(title)
    report.withColumns(amounts).show(_ALL_ROWS, truncate=False)
