"""Test that every job with an exact SQL equivalent matches its reference query."""

import pytest

from tallyhouse.cli import get_all_jobs
from tallyhouse.statements import get_sql_statements
from tests.support import assert_matches_sql

pytestmark = pytest.mark.parametrize("job", sorted(get_sql_statements()))


def test_matches_sql_on_sample_data(spark, sample_store, job):
    assert_matches_sql(get_all_jobs()[job](spark, sample_store), job, sample_store)


def test_matches_sql_on_dirty_and_skewed_data(large_cluster, messy_store, job):
    assert_matches_sql(
        get_all_jobs()[job](large_cluster, messy_store), job, messy_store
    )


def test_matches_sql_on_empty_tables(spark, empty_store, job):
    assert_matches_sql(get_all_jobs()[job](spark, empty_store), job, empty_store)
