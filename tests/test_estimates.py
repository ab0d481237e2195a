"""Sketch-based, sampled and iterative estimates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tallyhouse.jobs import estimates, products, quality
from tallyhouse.plans.estimates import sampled_monthly_revenue
from tallyhouse.sources.raw import RawFolder
from tests.support import TABLE_SCHEMAS, assert_same_rows, query_duckdb, collect_rows
from tests.test_operators import solve_pagerank

LINES_SQL = """(
    SELECT *, strftime(order_date, '%Y-%m') AS month,
           CAST(quantity * CAST(price AS DECIMAL(24, 2)) AS DOUBLE) AS revenue
    FROM store_orders JOIN store_products USING (product_id)
)"""


def index_by_key(result, key_length: int) -> dict[tuple, tuple]:
    rows = collect_rows(result)
    by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_distinct_buyers(spark, store):
    sql = f"""
        SELECT ['month_category', 'month', 'category', 'all'][grouping(month, category) + 1],
               month, category, count(DISTINCT customer_id)
        FROM {LINES_SQL} WHERE customer_id IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (month, category)"""
    exact = index_by_key(query_duckdb(store, sql), 3)
    estimated = index_by_key(estimates.approx_distinct_buyers(spark, store), 3)
    assert estimated.keys() == exact.keys()
    for group, buyer_count in exact.items():
        assert estimated[group] == pytest.approx(buyer_count, rel=0.05)


def test_buyer_overlap(spark, store):
    sql = f"""SELECT category, list(DISTINCT customer_id) FROM {LINES_SQL}
              WHERE customer_id IS NOT NULL AND category IS NOT NULL GROUP BY category"""
    buyers = {
        category: set(ids) for category, ids in collect_rows(query_duckdb(store, sql))
    }
    estimated = index_by_key(estimates.approx_category_buyer_overlap(spark, store), 2)
    assert estimated.keys() == set(combinations(sorted(buyers), 2))
    for (category_a, category_b), (union_size, intersection_size) in estimated.items():
        exact = len(buyers[category_a] | buyers[category_b]), len(
            buyers[category_a] & buyers[category_b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.05 * exact[0]
        )
        assert 0 <= intersection_size <= union_size


def test_quantiles(spark, store):
    sql = f"""SELECT category, year(order_date), list(revenue ORDER BY revenue) FROM {LINES_SQL}
              WHERE revenue IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(query_duckdb(store, sql), 2)
    estimated = index_by_key(estimates.approx_line_revenue_quantiles(spark, store), 2)
    assert estimated.keys() == exact.keys()
    for group, (values,) in exact.items():
        count, *quantiles = estimated[group]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.001) * count + 1
            assert bisect_right(values, value) >= (probability - 0.001) * count - 1


def test_heavy_hitters(spark, store):
    sql = """SELECT 'customer', customer_id, count(*) FROM store_orders GROUP BY ALL
             UNION ALL SELECT 'product', product_id, count(*) FROM store_orders GROUP BY ALL"""
    exact = index_by_key(query_duckdb(store, sql), 2)
    estimated = index_by_key(estimates.approx_heavy_hitters(spark, store), 2)
    total = sum(count for (count,) in exact.values()) / 2
    assert {
        key
        for key, (count,) in exact.items()
        if key[1] is not None and count >= 0.005 * total
    } <= estimated.keys()
    for key, count in estimated.items():
        assert key[1] is not None and exact[key][0] >= 0.004 * total
        assert count == pytest.approx(exact[key], abs=0.001 * total)


def test_sampled_revenue(spark, store):
    sql = f"""SELECT month, count(*), sum(revenue), sum(revenue * revenue) FROM {LINES_SQL}
              WHERE revenue IS NOT NULL AND month IS NOT NULL GROUP BY month"""
    exact = index_by_key(query_duckdb(store, sql), 1)
    estimated = index_by_key(estimates.sampled_monthly_revenue(spark, store), 1)
    assert estimated.keys() == exact.keys()
    for month, (line_count, revenue, sum_of_squares) in exact.items():
        assert estimated[month][0] == pytest.approx(
            line_count / 10, abs=2 * math.sqrt(line_count) + 2
        )
        assert estimated[month][1] == pytest.approx(
            revenue, abs=20 * math.sqrt(sum_of_squares)
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, messy_store):
    raw = RawFolder(spark, messy_store)
    sample = collect_rows(sampled_monthly_revenue(raw.orders.coalesce(1), raw.products))
    assert_same_rows(
        sampled_monthly_revenue(raw.orders.repartition(7), raw.products), sample
    )
    assert set(
        collect_rows(sampled_monthly_revenue(raw.orders, raw.products, seed=1))
    ) != set(sample)


def test_column_profile(spark, store):
    sql = " UNION ALL ".join(
        f"SELECT '{table}', '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}) FROM {table}"
        for table in ("store_orders", "store_customers", "store_products")
        for name in TABLE_SCHEMAS[table].names
    )
    exact = index_by_key(query_duckdb(store, sql), 2)
    profile = index_by_key(quality.column_profile(spark, store), 2)
    assert profile.keys() == exact.keys()
    for column, (row_count, null_count, distinct_count) in exact.items():
        assert profile[column] == (
            row_count,
            null_count,
            pytest.approx(distinct_count, rel=0.05),
        )


def test_product_pagerank(spark, store):
    sql = """
        SELECT product_id, lead(product_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS later, 1
        FROM (SELECT DISTINCT * FROM store_orders) SEMI JOIN store_products USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL QUALIFY later <> product_id"""
    nodes = query_duckdb(store, "SELECT product_id FROM store_products")[0].to_pylist()
    scores = dict(collect_rows(products.product_pagerank(spark, store)))
    assert scores == pytest.approx(
        solve_pagerank(nodes, collect_rows(query_duckdb(store, sql))), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
