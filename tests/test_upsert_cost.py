"""The initial upsert scans the stored orders once and returns the table's contents."""

import pytest

from tallyhouse.ingest.upsert import OrderTable
from tallyhouse.jobs import ingest
from tests.support import add_file, assert_same_rows, parse_ts

HISTORY_ROW_COUNT = 100_000
DAY = parse_ts("2025-01-05")

# Order 3 has two conflicting rows, which violates the source data contract.
EXISTING_ROWS = [
    (1, 1, 1, 2, DAY),
    (2, None, None, None, None),
    (3, 1, 1, 2, DAY),
    (3, 2, 2, 2, DAY),
    (None, 1, 1, 2, DAY),
]
INCOMING_ROWS = [
    (1, None, None, None, None, 2),
    (4, 1, 1, 2**31, 0, 1),
    *((n, 5, 5, 5, 0, 1) for n in (1, 2, 3, 5, None)),
]


@pytest.mark.parametrize(
    ("stored", "delivered", "row_count"),
    [
        (EXISTING_ROWS, INCOMING_ROWS, 7),
        (EXISTING_ROWS, [], 5),
        ([], INCOMING_ROWS, 5),
        ([], [], 0),
    ],
)
def test_upsert_result_matches_stored_table_with_duplicates_and_nulls(
    large_cluster, tmp_path, stored, delivered, row_count
):
    add_file(tmp_path, "store_orders", stored * 2)
    add_file(tmp_path, "order_chunks", delivered * 2)
    result = ingest.upsert_order_chunks(
        large_cluster, str(tmp_path), str(tmp_path / "output")
    )
    table_df = OrderTable(large_cluster, str(tmp_path / "output")).table.read()
    assert result.schema == table_df.schema and result.count() == row_count
    assert_same_rows(result, table_df)
