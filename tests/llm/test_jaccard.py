"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import jaccard, queries
from tallyhouse.llm.jaccard import JaccardJoin, deduplicate_documents
from tallyhouse.llm.parity import Similarity, fold_shingles
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def shingle_sets(texts: dict[int, str | None], width: int = 5) -> dict[int, set]:
    words_by_id = {
        doc_id: corpora.split_words(corpora.ascii_lower(text))
        for doc_id, text in texts.items()
    }
    return {
        doc_id: {
            " ".join(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }


def reference_similar_pairs(
    shingles: dict[int, set], threshold_pct: int = 80
) -> list[tuple[int, int, float]]:
    candidates = (
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a]) + len(shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
        if 100 * min(len(shingles[a]), len(shingles[b]))
        >= threshold_pct * max(len(shingles[a]), len(shingles[b]), 1)
    )
    pair_sizes = (
        (a, b, overlap, total_size - overlap)
        for a, b, overlap, total_size in candidates
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pair_sizes
        if 100 * overlap >= threshold_pct * union
    ]


def reference_components(
    shingles: dict[int, set], threshold_pct: int = 80
) -> list[tuple[int, int, int]]:
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b, _ in reference_similar_pairs(shingles, threshold_pct):
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]


def families(seed: int) -> list[str | None]:
    """Generate near-threshold clusters across size bands, a long transitive chain, and texts sharing a long passage."""
    rng = random.Random(seed)
    originals = [
        generate_text(rng, num_words)
        for num_words in (5, 8, 9, 13, 20, 36, 68, 132, 260, 700)
    ]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 180))
        for text in originals
        for _ in range(14)
    ]
    chain_words = generate_text(rng, 600).split()
    passage = generate_text(rng, 80)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(50)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two  Words", "two\nwords", "É", "é"]
    rng.shuffle(texts)
    return texts


def test_sample_components_match_reference(spark, sample_store):
    expected = reference_components(
        shingle_sets(corpora.read_texts_by_id(sample_store))
    )
    assert_same_rows(queries.near_duplicates(spark, sample_store), expected)


def test_near_threshold_components_match_reference_with_small_tiles(large_cluster):
    texts = families(8)
    join = JaccardJoin(documents(large_cluster, texts), tile=4)
    assert_same_rows(
        join.components(), reference_components(shingle_sets(dict(enumerate(texts))))
    )


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (45, 2)])
def test_duplicates_pairs_and_link_counts_match_reference(spark, percent, width):
    texts = families(9)
    shingles = shingle_sets(dict(enumerate(texts)), width)
    canonical_ids = {
        doc_id: min(
            other_id for other_id in shingles if shingles[other_id] == doc_shingles
        )
        for doc_id, doc_shingles in shingles.items()
        if doc_shingles
    }
    join = JaccardJoin(documents(spark, texts), Similarity(percent, width), tile=8)
    assert_same_rows(
        join.copies(), [pair for pair in canonical_ids.items() if pair[0] != pair[1]]
    )
    assert_same_rows(
        join.pairs(),
        reference_similar_pairs(
            {doc_id: shingles[doc_id] for doc_id in set(canonical_ids.values())},
            percent,
        ),
    )
    link_counts = Counter(
        doc_id
        for *doc_ids, _ in reference_similar_pairs(shingles, percent)
        for doc_id in doc_ids
    )
    assert_same_rows(
        join.link_counts(), [(doc_id, link_counts[doc_id]) for doc_id in shingles]
    )


def test_sketch_distance_is_bounded_by_set_difference():
    rng = np.random.default_rng(10)
    for size in [*range(4, 140), 1000, 4000]:
        superset = np.unique(
            rng.integers(2**64, size=size + size // 4, dtype=np.uint64)
        )
        subset = np.sort(rng.choice(superset, size, replace=False))
        subset_sketch = Similarity().sketches(subset)[-1]
        (superset_sketch,) = (
            sketch
            for sketch in Similarity().sketches(superset)
            if sketch.band == subset_sketch.band
        )
        for left, right in (
            (subset_sketch, superset_sketch),
            (superset_sketch, subset_sketch),
        ):
            assert (
                len(set(left.blocks) - set(right.blocks))
                <= left.slack
                < len(left.blocks)
            )
        assert (
            np.unpackbits(
                (fold_shingles(subset) ^ fold_shingles(superset)).view(np.uint8)
            ).sum()
            <= size // 4
        )


def test_large_near_duplicate_cluster_verifies_linear_number_of_pairs(
    spark, monkeypatch
):
    rng = random.Random(11)
    candidate_counts = []
    original_verified = JaccardJoin._verified
    base_text = generate_text(rng, 200)

    def spy_on_verified(self, candidates_df):
        candidate_counts.append(candidates_df.distinct().count())
        return original_verified(self, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_on_verified)
    components_df = JaccardJoin(
        documents(spark, [apply_random_edits(rng, base_text, 2) for _ in range(3000)])
    ).components()
    assert collect_rows(components_df.select("component_id").distinct()) == [(0,)]
    assert sum(candidate_counts) < 4 * 3000


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(12)
    comparison_counts = []
    original_searches = jaccard._searches
    template = generate_text(rng, 100)

    def spy_on_searches(keys_df):
        comparison_counts.extend(
            collect_rows(
                original_searches(keys_df)
                .selectExpr("inline(searches)")
                .selectExpr("sum(seekers * members)")
            )
        )
        return original_searches(keys_df)

    monkeypatch.setattr(jaccard, "_searches", spy_on_searches)
    pages = [f"{template} page{i} {generate_text(rng, 15)}" for i in range(2000)]
    components_df = JaccardJoin(
        documents(spark, [*pages, f"{pages[0]} again"])
    ).components()
    assert collect_rows(
        components_df.filter("doc_id != component_id").drop("n_shingles")
    ) == [(2000, 0)]
    assert (comparison_counts[0][0] or 0) < 50 * len(pages)


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    exactly_at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    rows = [
        (4, exactly_at_threshold[0]),
        *[(3, exactly_at_threshold[1])] * 2,
        (5, None),
        (6, None),
    ]
    rows += [
        (None, "same"),
        (None, "same"),
        (7, "one text"),
        (7, "another text"),
        (8, "one text"),
    ]
    docs_df = corpora.add_conflicting_columns(
        documents(spark, [(*row, None) for row in rows])
    )
    deduplicated_df = deduplicate_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[i] for i in (1, 3, 4, 5, 6, 8)]
    )


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.link_counts().collect() == []
