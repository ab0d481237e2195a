"""Customer account reports: derived email addresses and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    get,
    lit,
    size,
    stack,
    when,
)

from tallyhouse.functions.numbers import from_cents
from tallyhouse.functions.text import build_email_address, normalize_match_key, words
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.lines import build_priced_lines, aggregate_sales
from tallyhouse.sources.scratch import materialize


def email_from_name(customers: DataFrame, domain: str = "mail.example") -> DataFrame:
    """Derive a ``first.last@domain`` email address from each customer's name, ignoring middle names."""
    name_parts = col("parts")
    last_name = when(size(name_parts) > 1, element_at(name_parts, -1))
    return customers.withColumn("parts", words("name")).select(
        "customer_id",
        build_email_address(get(name_parts, 0), last_name, lit(domain)).alias(
            "derived_email"
        ),
    )


def duplicate_account_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts that match transitively on email, or on name, city and country.

    ``cluster_id`` is the minimum ``customer_id`` in the cluster. Each account is linked only to the
    minimum ID with the same match key, so an email shared by a million accounts produces a million
    edges rather than one per pair.
    """
    # Pad the email key to three fields like the name/location key. Real fields are never empty, so they cannot collide.
    email_key = [normalize_match_key("email"), lit(""), lit("")]
    name_location_key = [
        normalize_match_key(name) for name in ("name", "city", "country")
    ]
    key_cols = ["who", "city", "country"]
    stacked_keys = stack(lit(2), *email_key, *name_location_key).alias(*key_cols)
    account_keys = materialize(customers.select("customer_id", stacked_keys).dropna())
    key_stats = account_keys.groupBy(*key_cols).agg(
        F.min("customer_id").alias("first"), count("*").alias("accounts")
    )
    edges = join_dimension(
        account_keys, materialize(key_stats.filter("accounts > 1")), key_cols
    ).select("customer_id", "first")

    components = find_connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = join_dimension(components, cluster_sizes, "cluster_id").unionByName(
        cluster_sizes.withColumn("customer_id", col("cluster_id"))
    )
    return customers.join(clustered, "customer_id", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def revenue_by_person(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the total spend of each account cluster and the spend of its top account.

    The difference shows how much a per-account ranking understates a person's spend. Spend is null
    for clusters with no priced orders.
    """
    customer_totals = aggregate_sales(
        build_priced_lines(orders, products), "customer_id"
    ).withColumn("bought", lit(True))
    return (
        duplicate_account_clusters(customers)
        .join(customer_totals, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("accounts"),
            count("bought").alias("buying_accounts"),
            from_cents(F.sum("cents")).alias("total_spend"),
            from_cents(F.max("cents")).alias("top_account_spend"),
        )
    )
