"""Token ids of documents. They are kept as bytes: little-endian unsigned 32-bit integers, as trainers load them."""

import os
from collections.abc import Callable, Sequence
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    Columns,
    kept,
    to_list_array,
    map_slices,
    to_utf8_bytes,
)
from tallyhouse.llm.columns import doc_id, sanitized_text

ID_TYPE = np.dtype("<u4")

# Larger slices share more words.
_SLICE_BYTES = 6 << 20

# A full memo takes about 100 MB.
_MAX_CACHE_ENTRIES = 650_000
_MAX_CACHED_PIECE_LENGTH = 40

_WORDS_PER_CALL = 128
_WORD_SEPARATOR = b" ^ "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer_file: str, by_word: bool = False) -> DataFrame:
    """The ``doc_id`` and ``ids`` of every row, by a file of the ``tokenizers`` library, with nothing added.

    Only the calling process needs to reach the file. ``by_word`` encodes each different word once, which is
    several times faster; it is right for tokenizers that drop white space and do not look across it.

    A null text is empty. Each row is encoded whole and on its own, so null and repeated ids are passed on.
    Other columns are ignored, and an empty table gives an empty result.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(doc_id(), sanitized_text())
    return map_slices(
        texts,
        partial(_tokenize_slice, definition, by_word),
        "doc_id long, ids binary",
        _SLICE_BYTES,
    )


class TokenCache:
    """The ids of pieces of text, each worked out once by ``encode``.

    A full memo forgets its newer half, since frequent pieces are met early.
    """

    def __init__(self, encode: Callable[[list[bytes]], Sequence[bytes]]):
        self._encode = encode
        self._ids: dict[bytes, bytes] = {}

    def ids_of(self, texts: pa.ListArray) -> pa.Array:
        """The ids of texts that are split into pieces. Only the different pieces pass through Python."""
        pieces = texts.flatten().cast(pa.binary()).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._ids.get, distinct))
        new = [place for place, known in enumerate(ids) if known is None]
        for place, encoded in zip(
            new, self._encode([distinct[place] for place in new]), strict=True
        ):
            ids[place] = encoded
            if len(distinct[place]) <= _MAX_CACHED_PIECE_LENGTH:
                self._ids[distinct[place]] = encoded
        if len(self._ids) > _MAX_CACHE_ENTRIES:
            self._ids = dict(islice(self._ids.items(), _MAX_CACHE_ENTRIES // 2))
        in_order = pa.array(ids, pa.binary()).take(pieces.indices)
        return pc.binary_join(
            to_list_array(in_order, pc.list_value_length(texts).to_numpy()), b""
        )


def _load_tokenizer(definition: str) -> tuple[Tokenizer, TokenCache]:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, TokenCache(partial(_encode_words, tokenizer))


def _tokenize_slice(
    definition: Broadcast, by_word: bool, piece: pa.RecordBatch
) -> Columns:
    tokenizer, memo = kept(_load_tokenizer, definition.value)
    if by_word:
        return piece["doc_id"], memo.ids_of(pc.ascii_split_whitespace(piece["text"]))
    return piece["doc_id"], [
        _encode(tokenizer, text).tobytes() for text in to_utf8_bytes(piece["text"])
    ]


def _encode(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode many words per call, with a mark between them; one by one where the marks cannot be told apart."""
    mark = _encode(tokenizer, _WORD_SEPARATOR)
    encoded = []
    for first in range(0, len(words), _WORDS_PER_CALL):
        some = words[first : first + _WORDS_PER_CALL]
        ids = _encode(tokenizer, _WORD_SEPARATOR.join([b"", *some, b""]))
        marks = (
            np.flatnonzero(ids == mark[0]) * ID_TYPE.itemsize if len(mark) == 1 else []
        )
        if len(marks) == len(some) + 1:
            packed = ids.tobytes()
            starts, ends = (marks + ID_TYPE.itemsize).tolist(), marks[1:].tolist()
            encoded += [packed[start:end] for start, end in zip(starts, ends)]
        else:
            encoded += [_encode(tokenizer, word).tobytes() for word in some]
    return encoded
