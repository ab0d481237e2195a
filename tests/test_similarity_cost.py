"""Test that computing the similarity of a pair of sets does not shuffle one row per member."""

from itertools import combinations

from tallyhouse.operators.similarity import find_similar_sets
from tests.support import assert_same_rows, make_df, measured, collect_rows


def test_candidate_pairs_are_not_exploded_into_members(large_cluster, tmp_path):
    def make_members(set_id: int) -> list[int]:
        global_members = range(12)
        group_members = (100 + set_id // 50, 200 + set_id // 50)
        return [
            *global_members,
            *group_members,
            *range(1000 + 28 * set_id, 1028 + 28 * set_id),
        ]

    memberships = [
        (set_id, member) for set_id in range(200) for member in make_members(set_id)
    ]
    with measured(large_cluster, tmp_path) as metrics:
        actual = collect_rows(
            find_similar_sets(
                make_df(large_cluster, "set_id long, member long", memberships), 0.2
            )
        )
    assert_same_rows(
        actual,
        [(a, b, 0.2) for a, b in combinations(range(200), 2) if a // 50 == b // 50],
    )
    assert metrics["shuffled"] < len(actual) * len(make_members(0)) / 2
