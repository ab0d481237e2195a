"""Retention policy that deletes long-inactive accounts and nulls the customer ID on their orders."""

from datetime import date
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources import folders, retention
from tallyhouse.sources.sinks import move_to_backup, write_parquet

DEFAULT_CUTOFF = date(2023, 1, 1)


def filter_active_accounts(
    customers: DataFrame, orders: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Keep accounts that registered or ordered on or after ``cutoff``, or that have no activity timestamp."""
    last_orders = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("_last_order")
    )
    last_activity = greatest("registration_date", "_last_order")
    should_retain = last_activity.isNull() | (
        last_activity >= timestamp_ntz_literal(cutoff)
    )
    return (
        customers.join(last_orders, "customer_id", "left")
        .filter(should_retain)
        .select(*customers.columns)
    )


def nullify_orphan_customer_ids(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return all orders, setting ``customer_id`` to null where it has no match in ``accounts``."""
    joined = join_dimension(
        orders,
        accounts.select("customer_id", lit(True).alias("_stays")),
        "customer_id",
        "left",
    )
    return joined.withColumn(
        "customer_id", when(col("_stays"), col("customer_id"))
    ).select(*orders.columns)


def purge(
    customers: DataFrame, orders: DataFrame, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Write the purged ``customers`` and ``orders`` to ``purged/current`` under ``folder`` and return their union.

    Both tables are committed in a single rename. Earlier versions written by this process are deleted, while
    those from other processes are kept. If any of those still contains a purged account, ``PermissionError`` is
    raised with their paths after the new tables are published.
    """
    spark = customers.sparkSession
    base_path = join(folder, "purged")
    current_path = join(base_path, "current")
    with folders.staging(spark, base_path) as staging_path:
        write_parquet(
            filter_active_accounts(customers, orders, cutoff),
            join(staging_path, "customers"),
        )
        write_parquet(
            nullify_orphan_customer_ids(
                orders, spark.read.parquet(join(staging_path, "customers"))
            ),
            join(staging_path, "orders"),
        )
        move_to_backup(spark, current_path)
        folders.rename(spark, staging_path, current_path)

    accounts = spark.read.parquet(join(current_path, "customers")).select(
        lit("customers").alias("dataset"), "customer_id"
    )
    if unowned_paths := retention.remove_stale_folders(
        spark, retention.find_stale_folders(spark, base_path)
    ):
        path_globs = [
            join(path, "*")
            for path in unowned_paths
            if folders.list_children(spark, path)
        ]
        remaining_ids = spark.read.schema("customer_id long").parquet(
            *path_globs, recursiveFileLookup=True
        )
        if not remaining_ids.dropna().join(accounts, "customer_id", "anti").isEmpty():
            raise PermissionError(
                f"erased accounts remain in the output of earlier runs; remove {', '.join(unowned_paths)}"
            )
    purged_orders = spark.read.parquet(join(current_path, "orders")).withColumn(
        "dataset", lit("orders")
    )
    return accounts.unionByName(purged_orders, allowMissingColumns=True)
