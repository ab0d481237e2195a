"""Test tiled top-k search against a brute-force sort of all scores."""

import math
import random

from tallyhouse.llm import queries, search
from tests.llm.corpora import write_table, read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(
    query_ids, vectors: dict[int, list[int]], k: int = 10
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        neg_scores = (
            (-sum(map(math.prod, zip(vectors[query_id], v))), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return rows


def test_nearest_vectors_matches_reference_on_sample(spark, sample_store):
    rows = read_table_rows(sample_store, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    expected = reference_top_k(
        [vec_id for vec_id in vectors if vec_id % 100 == 0], vectors
    )
    assert_same_rows(queries.nearest_vectors(spark, sample_store), expected)


def test_handles_ties_and_duplicates_across_tiles_shards_and_merge_levels(
    large_cluster,
):
    rng = random.Random(15)
    vectors = {
        vec_id: [1, 1, 1] if vec_id % 3 == 0 else rng.choices([-1, 0, 1], k=3)
        for vec_id in range(-50, 250)
    }
    vectors_df = add_conflicting_columns(
        make_df(large_cluster, VECTORS_SCHEMA, [*vectors.items(), *vectors.items()])
    )
    tiling = search.TilingConfig(
        block_rows=16, shard_rows=40, tile_queries=5, tile_rows=16, fan_in=2
    )
    result_df = search.top_k(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 10, tiling
    )
    assert_same_rows(result_df, reference_top_k(range(-49, 250, 7), vectors))


def test_handles_scores_beyond_double_precision_ragged_vectors_and_fewer_than_k_candidates(
    spark,
):
    vectors = {1: [2**30 + 1, 3], 2: [2**30 + 3], 3: [2**30 + 3, 1], 4: []}
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [*vectors.items(), (6, None), (7, [1, None]), (None, [1])],
    )
    assert_same_rows(
        search.top_k(vectors_df, vectors_df), reference_top_k(vectors, vectors)
    )


def test_large_magnitude_vector_scores_saturate_instead_of_overflowing(spark):
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [3]), (3, [2**30]), (4, [-(2**30)])]
    )
    expected = [(1, 1, 3, 2**63 - 1), (1, 2, 2, 3 * 2**40), (1, 3, 4, 1 - 2**63)]
    assert_same_rows(
        search.top_k(vectors_df.filter("vec_id = 1"), vectors_df), expected
    )


def test_excludes_null_and_non_finite_vectors(spark, tmp_path):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0])]
    rows += [(2, [math.nan, 1.0]), (3, [math.inf, 1.0]), (100, [None, 1.0]), (4, None)]
    folder = write_table(
        tmp_path,
        "embeddings",
        make_df(spark, "vec_id long, embedding array<float>", rows),
    )
    assert_same_rows(
        queries.nearest_vectors(spark, folder), [(0, 1, 1, (512 - 2) * 1024)]
    )


def test_returns_no_rows_for_empty_input_or_no_candidates(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    single_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    assert [
        search.top_k(*dfs).collect()
        for dfs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[]] * 3
