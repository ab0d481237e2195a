"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes in isolation yields the same two tokens. The encoder therefore
never simulates merges. An Aho-Corasick automaton finds the longest token at each position; the encoder
tries it first, falls back to shorter prefixes until one is compatible with the previous token, and
backtracks if none is. Only one token can end an encoding at a position, so no position is tried twice.
"""

import base64
import math
import struct
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyhouse.llm.batches import Columns, kept, to_list_array, map_slices
from tallyhouse.llm.columns import doc_id, sanitized_text
from tallyhouse.llm.splitting import split_texts
from tallyhouse.llm.tokens import ID_TYPE, TokenCache

# Standard pre-tokenization pattern for byte-level BPE: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18


def encode(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``ids``, plus the ``decoded`` bytes if ``round_trip`` is set.

    ``ranks_file`` has one base64-encoded token and its rank per line, and only needs to be readable by the driver.
    Each match of ``pattern`` is encoded independently, and there are no special tokens.

    Null text is treated as empty. Rows are encoded independently and without truncation, so null and duplicate
    document ids pass through. Other columns are ignored, and empty input produces an empty result.
    """
    encode_fn = partial(
        _encode_slice, _broadcast_ranks(docs, ranks_file), pattern, round_trip
    )
    schema = "doc_id long, ids binary" + (", decoded binary" if round_trip else "")
    return map_slices(docs.select(doc_id(), sanitized_text()), encode_fn, schema)


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and the ``decoded`` bytes.

    Null ``ids`` are treated as empty. Truncated or out-of-vocabulary ids decode to null.
    """
    ids = encoded.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return map_slices(
        ids,
        partial(_decode_slice, _broadcast_ranks(encoded, ranks_file)),
        "doc_id long, decoded binary",
    )


class Vocabulary:
    """A BPE vocabulary parsed from a ranks file. Tokens are stored as Latin-1 because the automaton needs strings."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line.strip())
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self._bytes = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary()
        )
        self._rank = {
            tokens[rank].decode("latin-1"): rank
            for rank in sorted(tokens)
            if tokens[rank]
        }
        self._length = {rank: len(token) for rank, token in tokens.items()}
        if not all(chr(code) in self._rank for code in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

        self._automaton = ahocorasick.Automaton()
        self._shorter: dict[int, int | None] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for token, rank in self._rank.items():
            self._automaton.add_word(token, (len(token) - 1, rank))
            self._learn(token, rank)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self.memo = TokenCache(lambda pieces: [self._packed(piece) for piece in pieces])

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token ids for ``piece``, equivalent to applying BPE merges in rank order."""
        text = piece.decode("latin-1")
        longest_match = [0] * (len(text) + 1)
        for end_index, (offset, rank) in self._automaton.iter(text):
            longest_match[end_index - offset] = rank

        tokens, position, token = [], 0, longest_match[0]
        while position < len(text):
            if token is None:
                position -= self._length[tokens[-1]]
                token = self._shorter[tokens.pop()]
            elif not tokens or self._compatible(tokens[-1], token):
                tokens.append(token)
                position += self._length[token]
                token = longest_match[position]
            else:
                token = self._shorter[token]
        return tokens

    def decode(self, packed_ids: list[bytes]) -> pa.Array:
        """Decode each packed id sequence to bytes, or to null if it is malformed."""
        unknown_id = len(self._bytes) - 1
        aligned = [
            struct.pack("<I", unknown_id) if len(ids) % ID_TYPE.itemsize else ids
            for ids in packed_ids
        ]
        tokens = self._bytes.take(
            np.minimum(np.frombuffer(b"".join(aligned), ID_TYPE), unknown_id)
        )
        return pc.binary_join(
            to_list_array(tokens, [len(ids) // ID_TYPE.itemsize for ids in aligned]),
            b"",
        )

    def _packed(self, piece: bytes) -> bytes:
        tokens = self.encode_piece(piece)
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _learn(self, token: str, rank: int) -> None:
        """Record a token's longest proper prefix and the merge that produces it. Must be called in rank order."""
        splits = [
            (self._rank.get(token[:i]), self._rank.get(token[i:]))
            for i in range(len(token) - 1, 0, -1)
        ]
        self._shorter[rank] = next(
            (left for left, _ in splits if left is not None), None
        )
        for pair in splits:
            parts_known = all(
                part in self._halves or self._length.get(part) == 1 for part in pair
            )
            if parts_known and self._stay_apart(*pair):
                self._halves[rank], self._merged[pair] = pair, rank
                return
        if splits:
            raise ValueError(f"token {rank} is no merge of two tokens of lower rank")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, and check that no cross-boundary merge takes priority."""
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            left_merge_rank, right_merge_rank = (
                rank if rank in self._halves else -1 for rank in (left, right)
            )
            if left_merge_rank > right_merge_rank:
                rank_limit, left = left, self._halves[left][1]
            elif right_merge_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right + 1, self._halves[right][0]
            else:
                return True
        return False


def _broadcast_ranks(df: DataFrame, ranks_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())


def _encode_slice(
    ranks: Broadcast, pattern: str, round_trip: bool, piece: pa.RecordBatch
) -> Columns:
    vocabulary = kept(Vocabulary, ranks.value)
    ids = vocabulary.memo.ids_of(split_texts(piece["text"], pattern))
    return (
        (piece["doc_id"], ids, vocabulary.decode(ids.to_pylist()))
        if round_trip
        else (piece["doc_id"], ids)
    )


def _decode_slice(ranks: Broadcast, piece: pa.RecordBatch) -> Columns:
    return piece["doc_id"], kept(Vocabulary, ranks.value).decode(
        piece["ids"].to_pylist()
    )
