"""Exact substring deduplication using seed-and-extend.

*Seed.* Each window selects its word n-gram with the smallest hash as its anchor (winnowing; Schleimer
et al., SIGMOD 2003). Identical windows select the same anchor, and adjacent windows usually do too, so
there are far fewer anchors than words. Documents are joined on their anchors, and only the passages
around shared anchors are shuffled.

*Extend.* An anchor's passages are compared with the longest one, the reference, word by word in both
directions. A match of at least one window is a duplicate in both locations. This takes one comparison per
passage rather than one per pair, and hot anchors are salted across tasks.

Windows that do not match the reference may still match another passage. These few unresolved windows
are compared by digest, which makes the result exact.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    get,
    inline,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tallyhouse.llm.batches import (
    Columns,
    rows_to_columns,
    to_list_array,
    map_partitions,
    map_slices,
    iter_rows,
    to_utf8_bytes,
)
from tallyhouse.llm.columns import ROW_KEY_TYPE, row_key, sanitized_text
from tallyhouse.llm.words import WordIndex, coverage_mask, mix64, find_runs
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    delete_materialized,
)

_PASSAGE_SCHEMA = f"anchor long, times long, key {ROW_KEY_TYPE}, starts array<int>, lead int, passage binary"
_MATCH_SCHEMA = (
    f"key {ROW_KEY_TYPE}, starts array<int>, offset int, length int, digest binary"
)
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: bigint, end: bigint>>"


def remove_repeats(
    docs: DataFrame, window: int = 35, group_size: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in ``docs``.

    All occurrences are removed, including those within a single document. Duplicates are detected on the original
    input, and whitespace between retained words is preserved. Adds ``n_words``, ``n_removed`` and ``repeats``, the
    maximal repeated spans as ``start`` and exclusive ``end`` word offsets. These overwrite columns of the same
    names; other columns pass through. ``group_size`` is the approximate number of occurrences of an anchor
    processed in one task and does not affect the result.

    Null text has no words and stays null. Ids may be null or duplicated; each row is a separate document, so
    identical rows are duplicates of each other. Texts are never truncated. Empty input produces an empty result.
    """
    if window < 1 or group_size < 2:
        raise ValueError("window must be positive and group_size at least 2")
    winnowing = _Winnowing(window, anchor_words=(window + 3) // 4)
    texts = docs.select(row_key(), sanitized_text())
    return _remove_spans(
        docs,
        materialize_with_cleanup(
            docs.sparkSession,
            lambda: _collect_repeat_spans(_find_matches(texts, winnowing, group_size)),
        ),
    )


@dataclass(frozen=True)
class _Winnowing:
    window: int
    anchor_words: int

    def stretches(
        self, words: WordIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's hash and word position, and the start and end of the windows that selected it."""
        hashes = words.window_hashes(self.anchor_words)
        min_hashes = hashes
        min_positions = np.arange(len(words), dtype=np.int32)
        width = 1
        while step := min(width, self.window - self.anchor_words + 1 - width):
            right_is_smaller = min_hashes[step:] < min_hashes[:-step]
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
            min_positions = np.where(
                right_is_smaller, min_positions[step:], min_positions[:-step]
            )
            width += step
        windows = words.window_starts(self.window)
        anchors, first_idx, counts = np.unique(
            min_positions[windows], return_index=True, return_counts=True
        )
        return (
            hashes[anchors].view(np.int64),
            anchors,
            windows[first_idx],
            windows[first_idx] + counts - 1 + self.window,
        )


def _find_matches(
    texts: DataFrame, winnowing: _Winnowing, group_size: int
) -> DataFrame:
    """Return the duplicates confirmed by extension, plus the unresolved windows with their ``digest``."""
    seeded = texts.join(_find_shared_anchors(texts, winnowing), "key")
    salt = pmod(xxhash64("key", get("starts", 0)), ceil(col("times") / group_size))
    passages = (
        map_slices(seeded, partial(_extract_passages, winnowing), _PASSAGE_SCHEMA)
        .select(
            "anchor", salt.alias("group"), "times", "lead", "passage", "key", "starts"
        )
        .repartition(get_shuffle_partitions(texts), "anchor", "group")
        .sortWithinPartitions("anchor", "group")
    )
    return materialize(
        map_partitions(
            passages,
            partial(_extend_groups, winnowing.window, group_size),
            _MATCH_SCHEMA,
        )
    )


def _find_shared_anchors(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return the ``shared`` anchors for each ``key``, with their corpus-wide occurrence counts in ``times``."""
    schema = f"key {ROW_KEY_TYPE}, anchors array<struct<anchor: bigint, times: bigint>>"
    doc_anchors = materialize(
        map_slices(texts, partial(_list_anchors, winnowing), schema)
    )
    anchors = doc_anchors.select("key", inline("anchors"))
    repeated = (
        anchors.groupBy("anchor").agg(F.sum("times").alias("times")).filter("times > 1")
    )
    seeds = join_dimension(anchors.drop("times"), repeated, "anchor")
    shared = materialize(
        seeds.groupBy("key").agg(collect_set(struct("anchor", "times")).alias("shared"))
    )
    delete_materialized(doc_anchors)
    return shared


def _list_anchors(winnowing: _Winnowing, piece: pa.RecordBatch) -> Columns:
    words = WordIndex(to_utf8_bytes(piece["text"]))
    hashes, anchors, _, _ = winnowing.stretches(words)
    row_indices = words.text_of[anchors]
    _, first_idx, counts = np.unique(
        hashes ^ mix64(row_indices).view(np.int64),
        return_index=True,
        return_counts=True,
    )
    order = np.argsort(first_idx)
    distinct = pa.StructArray.from_arrays(
        [hashes[first_idx[order]], counts[order]], ["anchor", "times"]
    )
    return piece["key"], to_list_array(
        distinct, np.bincount(row_indices[first_idx], minlength=len(piece))
    )


def _extract_passages(winnowing: _Winnowing, piece: pa.RecordBatch) -> Columns:
    """Extract the passage around each shared anchor.

    Identical passages within a document are collapsed into one row that lists all their ``starts``.
    """
    words = WordIndex(
        [b" ".join(text.split()) for text in to_utf8_bytes(piece["text"])]
    )
    anchor_counts = dict(
        zip(*(column.to_pylist() for column in piece["shared"].flatten().flatten()))
    )
    hashes, anchors, starts, ends = winnowing.stretches(words)
    passage_columns = [
        words.text_of[starts],
        hashes,
        anchors - starts,
        words.starts[starts],
        words.ends[ends - 1],
    ]
    passage_columns.append(starts - words.bounds[words.text_of[starts]])

    occurrences = defaultdict(list)
    for row, anchor, anchor_offset, byte_start, byte_end, word_start in zip(
        *(values.tolist() for values in passage_columns)
    ):
        if anchor in anchor_counts:
            occurrences[
                row, anchor, anchor_offset, words.data[byte_start:byte_end]
            ].append(word_start)
    if not occurrences:
        return []
    rows, anchor_hashes, anchor_offsets, passages = zip(*occurrences)
    totals = [anchor_counts[anchor] for anchor in anchor_hashes]
    return (
        anchor_hashes,
        totals,
        piece["key"].take(list(rows)),
        list(occurrences.values()),
        anchor_offsets,
        passages,
    )


class _Passage(NamedTuple):
    """The words around an anchor.

    ``lead`` is the number of words before the anchor. ``places`` lists the occurrences as ``(key, starts)`` pairs.
    """

    words: list[bytes]
    lead: int
    places: list[tuple[dict, list[int]]]

    def report(
        self, start: int, end: int, digest: bytes | None = None
    ) -> Iterator[tuple]:
        return (
            (key, starts, start, end - start, digest) for key, starts in self.places
        )

    def is_repeated(self) -> bool:
        return len(self.places) > 1 or len(self.places[0][1]) > 1


def _extend_groups(
    window: int, group_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def iter_matches() -> Iterator[tuple]:
        for (_, _, anchor_count), rows in groupby(
            iter_rows(batches), itemgetter(0, 1, 2)
        ):
            occurrences = defaultdict(list)
            for *_, anchor_offset, text, key, starts in rows:
                occurrences[text, anchor_offset].append((key, starts))
            passages = [
                _Passage(text.split(), anchor_offset, locations)
                for (text, anchor_offset), locations in occurrences.items()
            ]
            yield from _extend_matches(
                passages, window, is_whole=anchor_count <= group_size
            )

    return rows_to_columns(iter_matches())


def _extend_matches(
    passages: list[_Passage], window: int, is_whole: bool
) -> Iterator[tuple]:
    """Yield the duplicate spans among one anchor's distinct passages, and the digests of unresolved windows.

    ``is_whole`` means that ``passages`` holds all of the anchor's passages.
    """
    reference, *candidates = sorted(
        passages, key=lambda p: (-len(p.words), p.words, p.lead)
    )
    for passage in filter(_Passage.is_repeated, passages):
        yield from passage.report(0, len(passage.words))
    if not is_whole:
        yield from _hash_unresolved_windows(
            reference, range(len(reference.words) - window + 1), window
        )

    match_extents = set()
    for passage in candidates:
        left = len(
            commonprefix(
                [
                    reference.words[: reference.lead][::-1],
                    passage.words[: passage.lead][::-1],
                ]
            )
        )
        right = len(
            commonprefix(
                [reference.words[reference.lead :], passage.words[passage.lead :]]
            )
        )
        matched = range(passage.lead - left, passage.lead + right - window + 1)
        if matched:
            match_extents.add((left, right))
            if not passage.is_repeated():
                yield from passage.report(passage.lead - left, passage.lead + right)
        if len(candidates) > 1 or not is_whole:
            unmatched = (
                start
                for start in range(len(passage.words) - window + 1)
                if start not in matched
            )
            yield from _hash_unresolved_windows(passage, unmatched, window)
    if not reference.is_repeated():
        for left, right in match_extents:
            yield from reference.report(reference.lead - left, reference.lead + right)


def _hash_unresolved_windows(
    passage: _Passage, starts: Iterable[int], window: int
) -> Iterator[tuple]:
    """Yield a digest row for each window in ``starts``, at the passage's first occurrence only.

    A passage with multiple occurrences is already a duplicate, so its digests only serve to confirm other matches.
    """
    key, (first_start, *_) = passage.places[0]
    for start in starts:
        yield key, [first_start], start, window, xxh3_128_digest(
            b" ".join(passage.words[start : start + window])
        )


def _collect_repeat_spans(matches: DataFrame) -> DataFrame:
    """Collect the repeated word ``spans`` for each ``key``. Spans may overlap."""
    unresolved = matches.filter("digest IS NOT NULL")
    confirmed = join_dimension(
        unresolved,
        unresolved.groupBy("digest").count().filter("count > 1").drop("count"),
        "digest",
    )
    repeats = (
        matches.filter("digest IS NULL")
        .unionByName(confirmed)
        .withColumn("start", explode("starts"))
    )
    start = col("start") + col("offset")
    span = struct(start.alias("start"), (start + col("length")).alias("end"))
    return repeats.groupBy("key").agg(collect_set(span).alias("spans"))


def _remove_spans(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    passthrough = struct("*").withField("text", col("text").isNotNull()).alias("row")
    joined = (
        docs.select(row_key(), passthrough, sanitized_text())
        .join(repeats, "key", "left")
        .drop("key")
    )
    result_schema = StructType.fromDDL(_REMOVAL_RESULT_SCHEMA)
    row = col("row").withField("text", when(col("row.text"), col("text")))
    for name in result_schema.names[1:]:
        row = row.withField(name, col(name))
    deduplicated = map_slices(
        joined,
        _remove_spans_from_slice,
        StructType([joined.schema["row"], *result_schema]),
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _remove_spans_from_slice(piece: pa.RecordBatch) -> Columns:
    texts = to_utf8_bytes(piece["text"])
    words = WordIndex(texts)
    spans_per_text = pc.list_value_length(piece["spans"]).fill_null(0).to_numpy()
    base_offsets = np.repeat(words.bounds[:-1], spans_per_text)
    removed = coverage_mask(
        *(
            base_offsets + column.to_numpy()
            for column in piece["spans"].flatten().flatten()
        ),
        len(words),
    )

    repeats = [[] for _ in texts]
    for row in np.flatnonzero(spans_per_text):
        start, end = words.bounds[row : row + 2]
        repeats[row] = list(
            zip(*(bounds.tolist() for bounds in find_runs(removed[start:end])))
        )
        # Each retained run of words keeps its trailing whitespace.
        byte_starts = np.append(words.starts[start:end], words.offsets[row + 1] - 1)
        texts[row] = b"".join(
            words.data[byte_starts[a] : byte_starts[b]]
            for a, b in zip(*find_runs(~removed[start:end]))
        ).rstrip()
    return piece["row"], texts, words.counts, words.per_text(removed), repeats
