"""Parity sketches of shingle sets.

Each shingle is XOR-ed into a bucket determined by its hash. Shingles common to two sets cancel out, so the
number of differing buckets is at most the size of the sets' symmetric difference. This holds for both the
wide sketch, whose buckets are 64-bit blocks, and the folded sketch, whose buckets are single bits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, get, greatest
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.words import WordIndex, mix64

_FOLDED_BITS = 1024


class Sketch(NamedTuple):
    """The non-empty ``blocks`` of a set's sketch in one size ``band``, each hashed with its bucket index.

    The sketch of a similar set differs in at most ``slack`` blocks, so any ``slack + 1`` of these blocks
    include at least one that both sketches share.
    """

    band: int
    slack: int
    blocks: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` (inclusive) over shingles of ``width`` words."""

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width positive")

    def shingle_sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's sorted distinct shingle hashes, after lowercasing ASCII letters.

        A text shorter than ``width`` words forms a single shingle, and a text without words has none.
        """
        words = WordIndex([text.lower() for text in texts])
        hashes = words.window_hashes(self.width)
        for text, start, n_words in zip(
            texts, words.bounds.tolist(), words.counts.tolist()
        ):
            if 0 < n_words < self.width:
                yield np.array(
                    [xxh3_64_intdigest(b" ".join(text.lower().split()))], np.uint64
                )
            else:
                sorted_hashes = np.sort(
                    hashes[start : start + max(n_words - self.width + 1, 0)]
                )
                yield np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )

    def sketches(self, shingles: np.ndarray) -> list[Sketch]:
        """Return the set's sketch for every size band that could contain a match.

        Band ``b`` covers set sizes with bit length ``b``. Two sets are compared in the band of the smaller one.
        """
        min_match_size = -(-len(shingles) * self.percent // 100)
        bands = range(
            max(min_match_size.bit_length(), 1), len(shingles).bit_length() + 1
        )
        return [self._sketch(shingles, band) for band in bands]

    def may_hold(self, left: Column, right: Column) -> Column:
        """Return whether two sets, each a struct of ``size`` and ``folded`` sketch, could meet the threshold."""
        indices = range(_FOLDED_BITS // 64)
        distance = sum(
            bit_count(get(left["folded"], i).bitwiseXOR(get(right["folded"], i)))
            for i in indices
        )
        min_difference = greatest(distance, F.abs(left["size"] - right["size"]))
        return min_difference * (100 + self.percent) <= (
            left["size"] + right["size"]
        ) * (100 - self.percent)

    def _sketch(self, shingles: np.ndarray, band: int) -> Sketch:
        max_size = 2**band - 1
        slack = self._most_different(min(len(shingles), max_size))
        # Use 50% more blocks than the pigeonhole principle requires, so empty and frequent ones can be skipped.
        n_blocks = np.uint64(self._most_different(max_size) * 3 // 2 + 8)
        buckets = ((shingles >> np.uint64(32)) * n_blocks) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
        blocks = np.bitwise_xor.reduceat(shingles, starts) ^ mix64(
            buckets[starts] + np.uint64(band << 40)
        )
        if len(blocks) <= slack:
            # Two sketches this sparse may share only empty blocks, so add a sentinel block to represent those.
            blocks = np.append(blocks, mix64(np.array([band])))
        return Sketch(band, slack, blocks.view(np.int64))

    def _most_different(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent


def fold_shingles(shingles: np.ndarray) -> np.ndarray:
    """Build a 1,024-bit parity sketch in which each shingle flips one bit."""
    flips = np.bincount(
        (shingles % np.uint64(_FOLDED_BITS)).view(np.int64), minlength=_FOLDED_BITS
    )
    return np.packbits(flips % 2).view(np.int64)
