"""Test synthetic tables for row counts, distributions and determinism under a fixed seed."""

import math
from collections import Counter
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.domain import CATEGORIES
from tallyhouse.jobs import quality, sales, synthesis
from tallyhouse.plans.quality import repair_order_times
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tallyhouse.synthesis import demand
from tallyhouse.synthesis.dimensions import make_customers, make_products
from tallyhouse.synthesis.fidelity import compare_stores
from tallyhouse.synthesis.settings import Settings, fit_parameters
from tallyhouse.synthesis.star import audit_star_schema
from tests.messy_store import WORDS
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    compute_scaled_ks_statistic,
    query_duckdb,
    collect_rows,
)

START = pd.Timestamp("2021-01-01")
END = pd.Timestamp("2026-01-01")


def table(df):
    return df.toArrow().to_pandas()


def assert_uniform_over(values, options):
    assert set(values) == set(options)
    assert (
        compute_scaled_ks_statistic(
            map(list(options).index, values), lambda index: (index + 1) / len(options)
        )
        < 3
    )


def assert_uniform_until_period_end(start, timestamps):
    remaining = (END - start).dt.total_seconds()
    elapsed = (timestamps - start).dt.total_seconds()
    assert ((timestamps - start).dt.microseconds == 0).all()
    assert ((elapsed >= 0) & ((elapsed < remaining) | (elapsed == 0))).all()
    assert compute_scaled_ks_statistic((elapsed / remaining)[remaining >= 86_400]) < 3


def test_customers_match_schema_and_distributions(spark, messy_store):
    result = synthesis.synth_customers(spark, messy_store, count=30_000)
    customers = table(result)
    assert result.schema == CUSTOMERS and customers.notna().all().all()
    assert sorted(customers.customer_id) == list(range(1, 30_001))
    identities = [
        f"{first} {last}|{first.lower()}.{last.lower()}@{domain}"
        for first in WORDS["first_name"]
        for last in WORDS["last_name"]
        for domain in WORDS["mail_domain"]
    ]
    assert_uniform_over(customers.name + "|" + customers.email, identities)
    assert_uniform_over(customers.city, WORDS["city"])
    assert_uniform_over(customers.country, WORDS["country"])
    assert_uniform_over(
        (customers.registration_date - START) / pd.Timedelta(days=1),
        range((END - START).days + 1),
    )
    assert customers.age.between(18, 90).all()
    assert (
        compute_scaled_ks_statistic(
            customers.age, np.vectorize(lambda age: NormalDist(35, 10).cdf(age + 1))
        )
        < 3
    )


def test_products_match_schema_and_distributions(spark, messy_store):
    result = synthesis.synth_products(spark, messy_store, count=30_000)
    products = table(result)
    assert result.schema == PRODUCTS and sorted(products.product_id) == list(
        range(1, 30_001)
    )
    names = [
        f"{word} {category.split()[0]}|{category}"
        for word in ("Ring", "Élan", "Tin can")
        for category in CATEGORIES
    ]
    assert_uniform_over(products.product_name + "|" + products.category, names)
    assert_uniform_over(products.stock, range(2001))
    assert (
        products.price.between(5, 1200).all()
        and (products.price == products.price.round(2)).all()
    )
    assert (
        compute_scaled_ks_statistic(products.price, lambda price: (price - 5) / 1195)
        < 3
    )
    assert set(products.rating) == {tenths / 10 for tenths in range(10, 51)}
    assert (
        compute_scaled_ks_statistic(
            products.rating, lambda rating: np.minimum((rating + 0.05 - 1) / 4, 1)
        )
        < 3
    )


def test_orders_match_schema_and_distributions(spark, store):
    raw = RawFolder(spark, store)
    result = synthesis.synth_orders(spark, store)
    orders = table(result).merge(table(raw.customers)).merge(table(raw.products))
    assert (
        result.schema == ORDERS
        and orders[[*ORDERS.names, "registration_date"]].notna().all().all()
    )
    assert sorted(orders.order_id) == list(range(1, raw.orders.count() + 1))
    assert_uniform_over(orders.quantity, range(1, 6))
    assert_uniform_until_period_end(orders.registration_date, orders.order_date)
    for key, dimension in (
        ("customer_id", raw.customers),
        ("product_id", raw.products),
    ):
        assert orders[key].value_counts().head(
            math.ceil(dimension.count() / 5)
        ).sum() >= 0.45 * len(orders)


def test_weekly_seasonality_changes_only_order_timestamps(spark, store):
    def get_hour_of_week(timestamps: pd.Series) -> pd.Series:
        return timestamps.dt.weekday * 24 + timestamps.dt.hour

    raw = RawFolder(spark, store)
    result = synthesis.synth_orders_with_rhythm(spark, store, count=20_000)
    assert_same_rows(
        result.drop("order_date"),
        synthesis.synth_orders(spark, store, count=20_000).drop("order_date"),
    )
    orders = table(result).merge(table(raw.customers))
    in_range = orders.order_date.between(
        orders.registration_date, END, inclusive="left"
    )
    assert (in_range | (orders.order_date == orders.registration_date)).all()

    real_dates = table(raw.orders).order_date
    real_hours = np.sort(get_hour_of_week(real_dates[real_dates.between(START, END)]))
    synthetic_hours = get_hour_of_week(
        orders.order_date[orders.registration_date <= END - pd.Timedelta(weeks=1)]
    )
    assert set(synthetic_hours) <= set(real_hours)
    assert (
        compute_scaled_ks_statistic(
            synthetic_hours,
            lambda hour: np.searchsorted(real_hours, hour, "right") / len(real_hours),
        )
        < 3
    )


def test_order_counts_match_customer_probabilities(spark, sample_store):
    raw = RawFolder(spark, sample_store)
    customers = raw.customers.where("registration_date IS NOT NULL")
    counts = Counter(
        table(demand.make_orders(customers, raw.products, 200_000)).customer_id
    )
    for customer_id, _, _, probability in collect_rows(
        demand.customer_pareto_weights(customers)
    ):
        assert counts[customer_id] == pytest.approx(
            200_000 * probability, abs=5 * math.sqrt(200_000 * probability) + 5
        )


def test_customer_weights_follow_pareto_distribution(spark, store):
    weights = table(synthesis.customer_pareto_weights(spark, store)).sort_values(
        "customer_id"
    )
    assert (
        list(weights.customer_id)
        == query_duckdb(store, "FROM store_customers ORDER BY customer_id")[
            0
        ].to_pylist()
    )
    assert compute_scaled_ks_statistic(weights.u) < 3 and abs(
        weights.u.autocorr()
    ) < 5 / math.sqrt(len(weights))
    np.testing.assert_allclose(
        weights.weight, (1 - weights.u) ** (-1 / 1.16), rtol=1e-9
    )
    np.testing.assert_allclose(
        weights.probability, weights.weight / weights.weight.sum(), rtol=1e-9
    )


def test_products_are_sampled_in_proportion_to_stock(spark, store):
    stock = query_duckdb(
        store, "SELECT product_id, stock FROM store_products WHERE stock > 0 ORDER BY 1"
    ).to_pandas()
    sample = table(synthesis.weighted_product_sample(spark, store))
    assert sorted(sample.draw_no) == list(
        range(1, RawFolder(spark, store).orders.count() + 1)
    )
    counts = stock.product_id.map(Counter(sample.product_id))
    expected = len(sample) * stock.stock / stock.stock.sum()
    assert counts.sum() == len(sample)
    assert ((counts - expected).abs() <= 5 * np.sqrt(expected) + 5).all()
    assert (counts - expected).cumsum().abs().max() < 3 * math.sqrt(len(sample))


def test_sample_is_empty_when_all_products_are_out_of_stock(spark, messy_store):
    assert demand.weighted_product_sample(
        RawFolder(spark, messy_store).products.where("stock <= 0"), 10
    ).isEmpty()


def test_timestamp_repair_changes_only_orders_before_registration(spark, store):
    sql = """SELECT DISTINCT order_id, customer_id, order_date, coalesce(order_date < registration_date, false)
             FROM store_orders LEFT JOIN store_customers USING (customer_id)"""
    result = quality.repair_order_times(spark, store)
    assert_same_rows(result.drop("new_order_date"), query_duckdb(store, sql))
    assert result.where("NOT repaired AND NOT new_order_date <=> order_date").isEmpty()
    repaired = table(
        result.where("repaired").join(RawFolder(spark, store).customers, "customer_id")
    )
    assert_uniform_until_period_end(repaired.registration_date, repaired.new_order_date)


SEEDED_GENERATORS = {
    "customers": lambda raw, repartition, seed: make_customers(
        repartition(raw.word_lists), 300, Settings(seed)
    ),
    "products": lambda raw, repartition, seed: make_products(
        repartition(raw.word_lists), 300, Settings(seed)
    ),
    "orders": lambda raw, repartition, seed: demand.make_orders(
        repartition(raw.customers), repartition(raw.products), 300, Settings(seed)
    ),
    "sample": lambda raw, repartition, seed: demand.weighted_product_sample(
        repartition(raw.products), 300, seed
    ),
    "repair": lambda raw, repartition, seed: repair_order_times(
        repartition(raw.orders), repartition(raw.customers), seed=seed
    ),
}


@pytest.mark.parametrize("name", SEEDED_GENERATORS)
def test_output_depends_on_seed_but_not_partitioning(spark, messy_store, request, name):
    raw = RawFolder(spark, messy_store)
    generate = SEEDED_GENERATORS[name]
    rows = collect_rows(generate(raw, lambda df: df.coalesce(1), 42))
    assert set(collect_rows(generate(raw, lambda df: df.coalesce(1), 43))) != set(rows)
    request.getfixturevalue("large_cluster")
    assert_same_rows(generate(raw, lambda df: df.repartition(7), 42), rows)


def test_star_schema_has_exact_row_counts_and_limits_rows_per_file(
    spark, messy_store, tmp_path
):
    audit = synthesis.synth_star_run(
        spark, messy_store, str(tmp_path), customers=700, products=60, orders=1_000_003
    )
    row_counts = {"customers": 700, "products": 60, "orders": 1_000_003}
    assert_same_rows(
        audit,
        [(dataset, count, count, 1, count, 0) for dataset, count in row_counts.items()],
    )
    files = Path(tmp_path, "store_orders.parquet").glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 1_000_000


def test_star_schema_overwrites_partial_output_and_feeds_reports(
    large_cluster, messy_store, tmp_path
):
    add_file(tmp_path, "store_orders", [(1, None, None, None, None)])
    reports = synthesis.synth_star_to_reports(large_cluster, messy_store, str(tmp_path))
    assert_matches_sql(reports, "sales_report_run", tmp_path)
    assert_same_rows(sales.sales_report_run(large_cluster, str(tmp_path)), reports)
    assert (
        audit_star_schema(RawFolder(large_cluster, str(tmp_path)))
        .where("bad_rows > 0")
        .isEmpty()
    )


def test_failed_synthesis_preserves_existing_tables(spark, messy_store, tmp_path):
    add_file(tmp_path, "store_customers", [(1, *[None] * 6)])
    with pytest.raises(ValueError, match="at least one"):
        synthesis.synth_star_run(
            spark, messy_store, str(tmp_path), customers=5, products=0, orders=5
        )
    assert [path.name for path in tmp_path.iterdir()] == ["store_customers.parquet"]
    assert RawFolder(spark, str(tmp_path)).customers.count() == 1


def test_audit_detects_every_type_of_invalid_row(spark, tmp_path):
    day = parse_ts("2025-01-01")
    add_file(
        tmp_path,
        "store_customers",
        [(1, "A", "a@b.example", 20, "C", "D", day), (2, *[None] * 6)],
    )
    add_file(tmp_path, "store_products", [(1, "P", "Toys", 5.0, 1, 1.0)])
    valid_rows = [
        (1, 1, 1, 1, day),
        (1, 1, 1, 1, day),
        (0, 1, 1, 1, parse_ts("2026-01-01")),
    ]
    invalid_rows = [
        (-1, 9, 1, 1, day),
        (4, 1, 9, 1, day),
        (5, 1, 1, None, day),
        (6, 1, 1, 1, parse_ts("2024-12-31")),
    ]
    add_file(
        tmp_path,
        "store_orders",
        [*valid_rows, *invalid_rows, (2**40, 1, 1, 1, parse_ts("2026-01-01 00:00:01"))],
    )
    expected = [
        ("customers", 2, 2, 1, 2, 1),
        ("products", 1, 1, 1, 1, 0),
        ("orders", 8, 7, -1, 2**40, 5),
    ]
    assert_same_rows(audit_star_schema(RawFolder(spark, str(tmp_path))), expected)


def test_fit_parameters_recovers_generator_settings(spark, messy_store):
    expected = Settings(
        age_mean=50,
        age_deviation=8,
        price_min=20,
        price_max=80,
        customer_shape=2,
        product_shape=1.5,
    )
    words = RawFolder(spark, messy_store).word_lists
    customers = make_customers(words, 10_000, expected)
    products = make_products(words, 10_000, expected)
    orders = demand.make_orders(customers, products, 1_000_000, expected)
    fitted = Settings().fitted(fit_parameters(customers, products, orders))
    for name in (
        "age_mean",
        "age_deviation",
        "price_min",
        "price_max",
        "customer_shape",
        "product_shape",
    ):
        assert getattr(fitted, name) == pytest.approx(getattr(expected, name), rel=0.1)


BIN_QUERIES = {
    "age": "SELECT CASE WHEN age < 18 THEN 18 WHEN age > 90 THEN 90 ELSE age END FROM store_customers",
    "registration_month": "SELECT strftime(registration_date, '%Y-%m-01') FROM store_customers",
    "category": f"SELECT CASE WHEN category IN {CATEGORIES} THEN category END FROM store_products",
    "price": "SELECT if(price < 1, 0, 1 << (length(bin(CAST(floor(price) AS BIGINT))) - 1)) FROM store_products",
    "stock": "SELECT if(stock < 1, 0, 1 << (length(bin(stock)) - 1)) FROM store_products",
    "rating": "SELECT CAST(CASE WHEN rating < 1 THEN 1 ELSE floor(rating) END AS INTEGER) FROM store_products",
    "quantity": "SELECT CASE WHEN quantity < 1 THEN 0 WHEN quantity > 5 THEN 6 ELSE quantity END FROM store_orders",
    "order_month": "SELECT strftime(order_date, '%Y-%m-01') FROM store_orders",
    "order_weekday": "SELECT isodow(order_date) - 1 FROM store_orders",
    "order_hour": "SELECT hour(order_date) FROM store_orders",
    **{
        f"orders_per_{entity}": f"""SELECT 1 << (length(bin(count(*))) - 1) FROM store_orders
                                    WHERE {entity}_id IS NOT NULL GROUP BY {entity}_id"""
        for entity in ("customer", "product")
    },
}


def test_fidelity_equals_total_variation_distance_between_histograms(
    spark, store, tmp_path
):
    def compute_histogram(folder, attribute: str) -> pd.Series:
        bins = [
            "missing" if value is None else str(value)
            for (value,) in collect_rows(query_duckdb(folder, BIN_QUERIES[attribute]))
        ]
        return pd.Series(bins).value_counts(normalize=True)

    fidelity_rows = collect_rows(synthesis.synth_fidelity(spark, store, str(tmp_path)))
    assert sorted(row[0] for row in fidelity_rows) == sorted(BIN_QUERIES)
    for attribute, distance, worst_bin, *worst_bin_shares in fidelity_rows:
        real, synthetic = compute_histogram(store, attribute).align(
            compute_histogram(tmp_path, attribute), fill_value=0
        )
        abs_diffs = (real - synthetic).abs()
        assert distance == pytest.approx(abs_diffs.sum() / 2) and abs_diffs[
            worst_bin
        ] == pytest.approx(abs_diffs.max())
        assert worst_bin_shares == pytest.approx(
            [real[worst_bin], synthetic[worst_bin]]
        )


def test_identical_stores_have_zero_distance(spark, messy_store):
    raw = RawFolder(spark, messy_store)
    assert set(collect_rows(compare_stores(raw, raw).select("distance"))) == {(0.0,)}


def test_rejects_word_list_missing_required_kind(spark, messy_store):
    with pytest.raises(ValueError, match="city"):
        make_customers(
            RawFolder(spark, messy_store).word_lists.where("kind != 'city'"), 5
        )


def test_heavy_tail_assigns_nearly_all_orders_to_highest_weight_customers(
    spark, sample_store
):
    weights = synthesis.customer_pareto_weights(spark, sample_store, customer_shape=0.2)
    orders = synthesis.synth_orders(
        spark, sample_store, count=1000, customer_shape=0.2
    ).join(weights, "customer_id")
    assert weights.agg(F.max("weight")).first()[0] > 2**63 / 1000
    assert orders.count() == 1000 and orders.where("probability > 0.001").count() > 980
