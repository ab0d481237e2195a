"""Test token IDs against the reference tokenizer, and sequence packing against its invariants and best-fit decreasing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import packing, queries, tokens
from tallyhouse.llm.evolution import Island
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_texts_by_id,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

VOCABULARY_FILE = tokens.resolve_vocabulary_path(queries.WORD_VOCABULARY)


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(
            (capacity if best_fit is None else best_fit) - length
        )
    return len(remaining_capacities)


def count_sequences(packed_df, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length").fillna(0))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_packing_preserves_tokens_and_is_no_worse_than_best_fit_decreasing(
    spark, sample_store
):
    tokenizer, expected = Tokenizer.from_file(VOCABULARY_FILE), []
    for doc_id, text in read_texts_by_id(sample_store).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (doc_id, i, 2048 * i, len(piece), zlib.crc32(serialize_token_ids(piece)))
            for i, piece in enumerate(pieces)
        ]
    packed_df = queries.packed_sequences(spark, sample_store)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert count_sequences(packed_df, 2048) <= best_fit_decreasing(
        [row[3] for row in expected], 2048
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_token_ids_match_reference_tokenizer(spark, by_word):
    tokenizer = Tokenizer.from_file(VOCABULARY_FILE)
    texts = [
        *EDGE_CASE_TEXTS,
        "it 's ΟΔΟΣ \u0301a \u00a0 a<|endoftext|>b",
        "^ x^2 ^^",
        "\u2003",
    ]
    rows = [(doc_id, text, None) for text in texts for doc_id in (None, 1, 1)]
    expected = [
        (
            doc_id,
            serialize_token_ids(
                tokenizer.encode(text or "", add_special_tokens=False).ids
            ),
        )
        for doc_id, text, _ in rows
    ]
    assert_same_rows(
        tokens.tokenize(
            add_conflicting_columns(documents(spark, rows)), VOCABULARY_FILE, by_word
        ),
        expected,
    )


def test_splits_only_long_documents_and_preserves_all_tokens(large_cluster):
    rows = [
        (1, serialize_token_ids([5, 6, 7])),
        (2, serialize_token_ids([1, 2, 3, 4])),
        (3, None),
        (None, serialize_token_ids([9])),
    ]
    pieces_df = packing.split_into_pieces(
        make_df(large_cluster, "doc_id long, ids binary", rows), capacity=4
    )
    expected = [(1, 0, 0, 4), (2, 0, 0, 4), (2, 1, 4, 1), (3, 0, 0, 1), (None, 0, 0, 2)]
    assert_same_rows(pieces_df.drop("ids"), expected)
    sequences_df = packing.assemble_sequences(packing.pack(pieces_df, capacity=4))
    assert sorted(
        sorted(np.frombuffer(ids, "<u4"))
        for (ids,) in collect_rows(sequences_df.select("ids"))
    ) == [
        [0, 0, 0, 9],
        [0, 5, 6, 7],
        [1, 2, 3, 4],
    ]


def test_evolutionary_search_beats_best_fit_decreasing_across_shards(large_cluster):
    rng = random.Random(12)
    lengths = [rng.randint(250, 500) for _ in range(900)]
    pieces_df = make_df(large_cluster, "length long", [(length,) for length in lengths])
    packed_df = packing.pack(pieces_df, 1000, packing.SearchConfig(shard_size=400))
    assert packed_df.count() == len(lengths)
    assert count_sequences(packed_df, 1000) < best_fit_decreasing(lengths, 1000)


def test_island_retains_migrant_with_better_fitness():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    island = Island(lengths, 10, 1, (1,))
    island.found()
    assert island.packings()[0].max() == 2
    island.admit(np.array([0, 1, 0, 0, 1, 1]))
    island.evolve(5)
    assert [assignment.tolist() for assignment in island.packings()] == [
        [0, 1, 0, 0, 1, 1]
    ]


def test_pack_accepts_duplicate_and_null_lengths_and_rejects_oversized_pieces(spark):
    pieces_df = add_conflicting_columns(
        make_df(spark, "length long", [(5,)] * 6 + [(None,), (0,)])
    )
    packed_df = packing.pack(pieces_df, 10)
    assert packed_df.columns == pieces_df.columns
    assert (packed_df.count(), count_sequences(packed_df, 10)) == (8, 3)
    with pytest.raises(ValueError, match="6 lengths"):
        packing.pack(pieces_df, 4)


def test_empty_input_returns_no_rows(spark):
    assert packing.pack(queries.document_pieces(documents(spark, []))).collect() == []
