"""Test the backtracking BPE encoder against tiktoken, and the decoder with round trips."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken

from tallyhouse.llm import bpe, queries, tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_texts_by_id,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

BPE_RANKS_FILE = tokens.resolve_vocabulary_path(queries.BYTE_VOCABULARY)


def build_tiktoken_encoding(
    ranks_path: str, pattern: str = bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def packed_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_sample_matches_tiktoken_and_round_trips(spark, sample_store):
    encoding = build_tiktoken_encoding(BPE_RANKS_FILE)
    expected = []
    for doc_id, text in read_texts_by_id(sample_store).items():
        ids = encoding.encode_ordinary(text or "")
        digests = (
            sha256(data).hexdigest()
            for data in (packed_ids(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_pair_round_trip(spark, sample_store), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_piece_matches_tiktoken(name):
    ranks_path = tokens.resolve_vocabulary_path(name)
    rng = random.Random(13)
    vocabulary = bpe.Vocabulary(Path(ranks_path).read_bytes())
    encoding = build_tiktoken_encoding(ranks_path, r"(?s).+")
    alphabets = ["a", "ab", "-=", "0", ". ", "aeinrst ", "привет", "日本語😀"]
    pieces = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 90)))
        for alphabet in alphabets * 400
    ]
    pieces += [
        encoding.decode(rng.choices(range(50_000), k=3)) for _ in range(5000)
    ] + ["-" * 5001]
    assert [vocabulary.encode_piece(piece.encode()) for piece in pieces] == list(
        map(encoding.encode_ordinary, pieces)
    )


def test_edge_case_rows_round_trip(spark):
    encoding = build_tiktoken_encoding(BPE_RANKS_FILE)
    texts = [*EDGE_CASE_TEXTS, "I'll say  it's <|endoftext|>\r\n\r\n  12345 ½ "]
    rows = [(doc_id, text, None) for text in texts for doc_id in (None, 1, 1)]
    encoded_df = bpe.encode(
        add_conflicting_columns(documents(spark, rows)), BPE_RANKS_FILE
    )
    assert_same_rows(
        encoded_df,
        [
            (doc_id, packed_ids(encoding.encode_ordinary(text or "")))
            for doc_id, text, _ in rows
        ],
    )
    assert_same_rows(
        bpe.decode(encoded_df, BPE_RANKS_FILE),
        [(doc_id, (text or "").encode()) for doc_id, text, _ in rows],
    )


def test_pretokenization_matches_tiktoken_for_all_letters_digits_and_whitespace(spark):
    characters = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    texts = [
        "'s ".join(characters[start : start + 100]) + "'s"
        for start in range(0, len(characters), 100)
    ]
    expected = map(
        packed_ids, map(build_tiktoken_encoding(BPE_RANKS_FILE).encode_ordinary, texts)
    )
    assert_same_rows(
        bpe.encode(documents(spark, texts), BPE_RANKS_FILE), list(enumerate(expected))
    )


def test_split_pattern_with_capture_groups_uses_full_matches(spark):
    pattern = r"'(s|ll)| ?(\p{L})+|\s+|."
    text = "We'll see what it's worth: 12"
    expected = packed_ids(
        build_tiktoken_encoding(BPE_RANKS_FILE, pattern).encode_ordinary(text)
    )
    assert_same_rows(
        bpe.encode(documents(spark, [text]), BPE_RANKS_FILE, pattern), [(0, expected)]
    )


def test_million_byte_word_round_trips(spark):
    word = "".join(random.Random(14).choices("aet", k=1_000_000))
    assert (
        bpe.encode(documents(spark, [word]), BPE_RANKS_FILE, round_trip=True)
        .first()
        .decoded
        == word.encode()
    )


def test_invalid_token_ids_decode_to_null(spark):
    rows = [
        (1, b"\x01\x00\x00"),
        (2, packed_ids([0, 70_000])),
        (3, None),
        (4, packed_ids([0])),
    ]
    decoded_df = bpe.decode(
        make_df(spark, "doc_id long, ids binary", rows), BPE_RANKS_FILE
    )
    assert_same_rows(decoded_df, [(1, None), (2, None), (3, b""), (4, b"!")])


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode(documents(spark, []), BPE_RANKS_FILE).collect() == []
