"""Vectorized tokenization of text batches into arrays of word offsets and 64-bit hashes."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

_IS_WORD_BYTE = np.array([not bytes([code]).isspace() for code in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian integer."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


class WordIndex:
    """Index of the words in ``texts``, numbered consecutively across the batch.

    Words are delimited by ASCII whitespace. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t``
    contains the words from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join(texts)
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.starts, self.ends = find_runs(
            _IS_WORD_BYTE[np.frombuffer(self.data, np.uint8)]
        )
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed by summing the hashes of its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        first_chunk_idx = np.cumsum(chunk_counts) - chunk_counts
        word_idx = np.repeat(np.arange(len(self)), chunk_counts)
        offsets_in_word = 8 * (np.arange(len(word_idx)) - first_chunk_idx[word_idx])
        chunk_starts = self.starts[word_idx] + offsets_in_word
        chunk_sizes = np.minimum(self.ends[word_idx] - chunk_starts, 8)
        chunks = sliding_uint64(self.data)[chunk_starts] & _LOW_BYTE_MASKS[chunk_sizes]
        return mix64(
            np.add.reduceat(
                mix64(chunks + mix64(offsets_in_word + chunk_sizes)), first_chunk_idx
            )
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + width <= self.bounds[1:][self.text_of]
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word. Only hashes at ``window_starts`` are valid."""
        total = np.zeros(len(self), np.uint64)
        for offset, multiplier in enumerate(
            mix64(np.arange(min(width, len(self)))) | np.uint64(1)
        ):
            total[: len(self) - offset] += self.hashes[offset:] * multiplier
        return mix64(total)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])
