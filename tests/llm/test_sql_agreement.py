"""Test that queries with a plain SQL equivalent return the same schema and rows as that SQL."""

import duckdb
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, statements
from tests.support import assert_same_rows, get_sample_folder


@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_duplicates", "nearest_vectors"]
)
def test_query_matches_sql_on_smallest_sample(spark, name):
    folder = get_sample_folder("sf0.001")
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')"
            )
        expected = pa.table(connection.sql(getattr(statements, name.upper())))
    actual = getattr(queries, name)(spark, folder).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
