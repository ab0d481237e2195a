"""Data quality: order validation, repair of invalid timestamps, and column audits."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from tallyhouse import domain
from tallyhouse.functions.dates import day_of, timestamp_ntz_literal, format_year_month
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.functions.numbers import from_cents
from tallyhouse.operators.sketches import SKETCH_BITS, build_partial_sketches
from tallyhouse.plans.lines import build_priced_lines, join_registration
from tallyhouse.sources.schemas import ORDERS


def check_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate and validate orders, adding ``copies``, ``faults`` and ``verdict`` columns.

    The verdict is 'quarantine' if the order fails any check other than the duplicate check, else 'clean'.
    Null inputs are reported only as 'missing_value' and do not trigger the other rules.
    """
    distinct_orders = orders.groupBy(*ORDERS.names).agg(count("*").alias("copies"))
    with_registration = join_registration(
        distinct_orders, customers, "left", stored_orders=orders
    )
    enriched = build_priced_lines(
        with_registration, products, "left", stored_orders=orders
    )
    quarantine_rules = {
        "missing_value": greatest(*map(isnull, ORDERS.names)),
        "unknown_customer": col("customer_id").isNotNull() & ~col("known_customer"),
        "unknown_product": col("product_id").isNotNull()
        & col("known_product").isNull(),
        "bad_quantity": ~col("quantity").between(*domain.QUANTITY_RANGE),
        "out_of_period": ~_in_period("order_date"),
        "before_registration": col("order_date") < col("registration_date"),
    }
    all_rules = {"repeated": col("copies") > 1, **quarantine_rules}
    failed_rules = array_remove(
        array(*(when(all_rules[name], name).otherwise("") for name in all_rules)), ""
    )
    return enriched.select(
        *ORDERS.names,
        "copies",
        when(greatest(*all_rules.values()), failed_rules)
        .otherwise(array())
        .alias("faults"),
        when(greatest(*quarantine_rules.values()), "quarantine")
        .otherwise("clean")
        .alias("verdict"),
    )


def explode_order_faults(checked_orders: DataFrame) -> DataFrame:
    """Explode the output of ``check_orders`` into one row per order and fault."""
    return checked_orders.select("order_id", explode("faults").alias("fault"), "copies")


def repair_order_times(
    orders: DataFrame,
    customers: DataFrame,
    end: date = domain.PERIOD_END,
    seed: int = domain.DEFAULT_SEED,
) -> DataFrame:
    """Impute a valid timestamp for each distinct order that predates its customer's registration.

    Parsing an epoch in the wrong unit dates orders to 1970 and loses the original timestamp. The
    replacement is sampled uniformly between registration and ``end``; other orders are unchanged.
    """
    distinct_orders = orders.select("order_id", "customer_id", "order_date").distinct()
    predates_registration = coalesce(
        col("order_date") < col("registration_date"), lit(False)
    )
    imputed_time = KeyedRandom(seed, "order_id").time_between(
        "repaired_time", "registration_date", timestamp_ntz_literal(end)
    )
    return join_registration(
        distinct_orders, customers, "left", stored_orders=orders
    ).select(
        *distinct_orders.columns,
        predates_registration.alias("repaired"),
        when(predates_registration, imputed_time)
        .otherwise(col("order_date"))
        .alias("new_order_date"),
    )


def revenue_reconciliation(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Reconcile each month's reported revenue with its order rows.

    Reported revenue excludes orders with an unknown product or a missing price or quantity, and
    includes duplicates. The result has the row count for each case and the revenue from duplicates.
    """
    distinct_orders = orders.groupBy(
        "order_id", "product_id", "quantity", "order_date"
    ).agg(count("*").alias("copies"))
    copies, cents = col("copies"), col("cents")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, copies).otherwise(0))

    return (
        build_priced_lines(distinct_orders, products, "left", stored_orders=orders)
        .groupBy(col("month").alias("year_month"))
        .agg(
            F.sum(copies).alias("order_rows"),
            count_rows_where(isnull("known_product")).alias("unknown_product_rows"),
            count_rows_where(col("known_product") & cents.isNull()).alias(
                "unpriced_rows"
            ),
            count_rows_where(cents.isNotNull()).alias("priced_rows"),
            F.sum(copies - 1).alias("repeated_rows"),
            from_cents(F.sum(cents * copies)).alias("reported_revenue"),
            from_cents(F.sum(cents * (copies - 1))).alias("repeated_revenue"),
        )
        .withColumn("year_month", format_year_month("year_month"))
    )


def audit_customers(customers: DataFrame) -> DataFrame:
    """Count the total, null and invalid values in each audited customer column."""
    registration_date = col("registration_date")
    return _audit_columns(
        customers,
        {
            "name": trim("name") != "",
            "email": col("email").rlike(r"\A[^@ ]+@[^@ ]+\z"),
            "age": col("age").between(*domain.AGE_RANGE),
            "city": trim("city") != "",
            "country": trim("country") != "",
            "registration_date": _in_period("registration_date")
            & (registration_date == day_of(registration_date).cast("timestamp_ntz")),
        },
    )


def audit_products(products: DataFrame) -> DataFrame:
    """Count the total, null and invalid values in each audited product column."""
    return _audit_columns(
        products,
        {
            "product_name": trim("product_name") != "",
            "category": col("category").isin(*domain.CATEGORIES),
            "price": col("price").between(*domain.PRICE_RANGE),
            "stock": col("stock").between(*domain.STOCK_RANGE),
            "rating": col("rating").between(*domain.RATING_RANGE),
        },
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column."""
    # Hash the values first, because HLL sketches support few types and ignore empty strings.
    hashes = {name: when(isnotnull(name), xxhash64(name)) for name in df.columns}
    partial_sketches = build_partial_sketches(
        df,
        [],
        count("*").alias("rows"),
        *(count(name).alias(f"values_{name}") for name in hashes),
        *(
            hll_sketch_agg(hashes[name], SKETCH_BITS).alias(f"sketch_{name}")
            for name in hashes
        ),
    )
    metrics = {
        name: [
            coalesce(F.sum("rows"), lit(0)).alias("row_count"),
            coalesce(F.sum("rows") - F.sum(f"values_{name}"), lit(0)).alias(
                "null_rows"
            ),
            hll_sketch_estimate(hll_union_agg(f"sketch_{name}")).alias(
                "distinct_values"
            ),
        ]
        for name in df.columns
    }
    return _aggregate_and_unpivot(partial_sketches, metrics)


def union_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Union the audits or profiles of several tables, labeling each row with its ``table_name``."""
    labeled_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in findings.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def _in_period(time_col: str) -> Column:
    return col(time_col).between(
        timestamp_ntz_literal(domain.PERIOD_START),
        timestamp_ntz_literal(domain.PERIOD_END),
    )


def _audit_columns(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    metrics = {
        name: [
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_rows"),
            count_if(~is_valid).alias("invalid_rows"),
        ]
        for name, is_valid in rules.items()
    }
    return _aggregate_and_unpivot(df.groupBy(), metrics)


def _aggregate_and_unpivot(
    grouped: GroupedData, metrics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute all column metrics in a single pass and unpivot them to one row per column."""
    structs = (
        struct(lit(name).alias("column_name"), *aggregates)
        for name, aggregates in metrics.items()
    )
    return grouped.agg(array(*structs).alias("columns")).select(inline("columns"))
