"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tallyhouse.cli import get_all_jobs
from tallyhouse.jobs import ingest, products, sales, synthesis
from tallyhouse.sources import scratch
from tallyhouse.sources.raw import RawFolder
from tallyhouse.statements import get_sql_statements
from tests.support import (
    assert_matches_sql,
    measured,
    get_physical_plan,
    get_sample_folder,
)


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_top_customers_shuffles_only_partial_sums_and_avoids_global_sort(
    spark, sample_store
):
    plan = get_physical_plan(sales.top_customers_by_revenue(spark, sample_store))
    assert "TakeOrderedAndProject" in plan and "Window" not in plan
    assert len(re.findall(r"\bExchange ", plan)) == 1 and "partial_sum" in plan


@pytest.mark.parametrize("session", ["spark", "large_cluster"])
def test_monthly_trend_prunes_unused_columns(request, sample_store, session):
    scans = get_scanned_columns(
        get_physical_plan(
            sales.monthly_revenue_trend(request.getfixturevalue(session), sample_store)
        )
    )
    assert {"product_id", "quantity", "order_date"} in scans and {
        "product_id",
        "price",
    } in scans


def test_catalogue_above_broadcast_threshold_uses_salted_join(
    large_cluster, sample_store
):
    plan = get_physical_plan(
        sales.top_customers_by_revenue(large_cluster, sample_store)
    )
    assert re.search(r"(SortMerge|ShuffledHash)Join \[product_id#\w+, _salt#", plan)


def test_monthly_sales_are_aggregated_before_joining_large_catalogue(
    large_cluster, sample_store
):
    plan = get_physical_plan(sales.monthly_revenue_trend(large_cluster, sample_store))
    assert (
        "Broadcast" not in plan and "partial_sum(quantity" in plan.partition("Join")[2]
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("daily_sales_by_category", 1),
        ("customer_order_history", 2),
        ("revenue_weighted_order_sample", 2),
    ],
)
def test_orders_are_joined_to_large_catalogue_only_once(
    large_cluster, tmp_path, job, shuffles
):
    folder = get_sample_folder("sf0.1")
    with measured(large_cluster, tmp_path) as metrics:
        get_all_jobs()[job](large_cluster, folder).write.format("noop").mode(
            "overwrite"
        ).save()
    assert (
        metrics["shuffled"]
        < (shuffles + 0.4) * RawFolder(large_cluster, folder).orders.count()
    )


def test_salted_join_does_not_require_shared_folder(
    large_cluster, messy_store, monkeypatch
):
    monkeypatch.delattr(scratch, "shared_folder")
    top_customers_df = sales.top_customers_by_revenue(large_cluster, messy_store)
    assert_matches_sql(top_customers_df, "top_customers_by_revenue", messy_store)


def test_sampled_revenue_does_not_explode_counts_into_rows(spark, sample_store):
    assert "Generate" not in get_physical_plan(
        get_all_jobs()["sampled_monthly_revenue"](spark, sample_store)
    )


def test_date_filter_is_pushed_down_to_scan(spark, sample_store):
    assert "LessThan(order_date" in get_physical_plan(
        products.stock_cover_days(spark, sample_store)
    )


def test_chunk_id_range_is_pushed_down_to_orders_scan(spark, sample_store):
    assert "GreaterThanOrEqual(order_id" in get_physical_plan(
        ingest.order_chunk_preview(spark, sample_store)
    )


def test_weighted_sampling_avoids_nested_loop_join(large_cluster, sample_store):
    plan = get_physical_plan(
        synthesis.weighted_product_sample(large_cluster, sample_store)
    )
    assert "NestedLoop" not in plan and re.search(r"Join \[_bin#", plan)


@pytest.mark.parametrize(
    "job", sorted(get_all_jobs().keys() - get_sql_statements().keys())
)
def test_jobs_without_reference_sql_run_on_empty_tables(spark, empty_store, job):
    expected_row_counts = {"column_profile": 18, "synth_star_run": 3}
    assert len(
        get_all_jobs()[job](spark, empty_store).collect()
    ) == expected_row_counts.get(job, 0)
