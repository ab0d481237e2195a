"""Write a consistent synthetic star schema to a raw folder and audit its data quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
)

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.plans.lines import build_priced_lines, join_registration
from tallyhouse.sources import folders
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.schemas import ORDERS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sinks import move_to_backup, write_parquet
from tallyhouse.synthesis.demand import make_orders
from tallyhouse.synthesis.dimensions import make_customers, make_products
from tallyhouse.synthesis.settings import Settings, Sizes


def land_star(
    word_lists: DataFrame,
    target: RawFolder,
    sizes: Sizes,
    settings: Settings = Settings(),
) -> None:
    """Write customers, products and the orders that reference them, replacing any existing tables.

    All three tables are fully staged before any is published, so a failure during order
    generation does not leave new customers alongside old orders.
    """
    spark = target.spark
    with folders.staging(spark, target.folder) as staging_path:
        staging = RawFolder(spark, staging_path)
        write_parquet(
            make_customers(word_lists, sizes.customers, settings),
            staging.path("customers"),
        )
        write_parquet(
            make_products(word_lists, sizes.products, settings),
            staging.path("products"),
        )
        write_parquet(
            make_orders(staging.customers, staging.products, sizes.orders, settings),
            staging.path("orders"),
        )
        tables = ("customers", "products", "orders")
        for table in tables:
            move_to_backup(spark, target.path(table))
        for table in tables:
            folders.rename(spark, staging.path(table), target.path(table))


def audit_star_schema(raw: RawFolder, settings: Settings = Settings()) -> DataFrame:
    """Return each dataset's row count, ID statistics and ``bad_rows`` count, which must be 0 for synthetic data.

    A row is invalid if it contains a null. An order is also invalid if it references an unknown customer
    or product, or is dated before its customer's registration or after the end of the period.
    """
    orders = _flag_invalid_references(raw)
    has_product = isnull("unknown_product")
    is_registered = isnull("suspect_customer") | (
        col("order_date") >= col("registration_date")
    )
    is_valid = (
        _all_not_null(ORDERS.names)
        & has_product
        & is_registered
        & (col("order_date") <= timestamp_ntz_literal(settings.period_end))
    )
    return (
        _audit_dataset(
            "customers",
            raw.customers,
            "customer_id",
            _all_not_null(raw.customers.columns),
        )
        .unionByName(
            _audit_dataset(
                "products",
                raw.products,
                "product_id",
                _all_not_null(raw.products.columns),
            )
        )
        .unionByName(_audit_dataset("orders", orders, "order_id", is_valid))
    )


def _flag_invalid_references(raw: RawFolder) -> DataFrame:
    """Flag orders with an ``unknown_product`` or a ``suspect_customer``, adding the latter's registration date.

    Each ordered product is validated once, and each customer is validated against their first order. Only the
    failures are joined back, which avoids shuffling the orders unless there are very many failures.
    """
    first_orders = raw.orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order")
    )
    customers = join_registration(materialize(first_orders), raw.customers, "left")
    suspect_customers = customers.filter(
        "registration_date IS NULL OR first_order < registration_date"
    )
    suspect_customers = suspect_customers.select(
        "customer_id", "registration_date", lit(True).alias("suspect_customer")
    )
    ordered_products = raw.orders.groupBy("product_id").agg(
        *(F.max(name).alias(name) for name in ("quantity", "order_date"))
    )
    unknown_products = build_priced_lines(
        ordered_products, raw.products, "left", stored_orders=raw.orders
    ).filter("known_product IS NULL")
    unknown_products = unknown_products.select(
        "product_id", lit(True).alias("unknown_product")
    )
    flagged_orders = join_dimension(
        raw.orders, materialize(suspect_customers), "customer_id", "left"
    )
    return join_dimension(
        flagged_orders,
        materialize(unknown_products),
        "product_id",
        "left",
        HotKeys(raw.orders, "product_id"),
    )


def _all_not_null(columns: list[str]) -> Column:
    return least(*map(isnotnull, columns))


def _audit_dataset(
    dataset: str, df: DataFrame, key: str, is_valid: Column
) -> DataFrame:
    """Compute a dataset's audit metrics. Exact distinct counts use bitmaps, so dense IDs shuffle as one bit each."""
    bucket_stats = df.groupBy(bitmap_bucket_number(key)).agg(
        count("*").alias("row_count"),
        bitmap_count(bitmap_construct_agg(bitmap_bit_position(key))).alias(
            "distinct_ids"
        ),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
        (count("*") - count_if(is_valid)).alias("bad_rows"),
    )

    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0)).alias(col_name)

    return bucket_stats.agg(
        lit(dataset).alias("dataset"),
        sum_or_zero("row_count"),
        sum_or_zero("distinct_ids"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        sum_or_zero("bad_rows"),
    )
