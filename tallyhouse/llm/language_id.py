"""Compression-based language identification.

Each language has a raw-text dictionary. Zstandard finds more and longer matches in the dictionary for
a text's own language, so the language with the smallest compressed output is predicted. Dictionaries are
trained on a bounded sample, and classification requires no shuffle.
"""

import string
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import Columns, rows_to_columns, map_partitions, iter_rows
from tallyhouse.llm.columns import doc_id, sanitized_text
from tallyhouse.sources.scratch import materialize, delete_materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Compress in blocks, since a long text would otherwise match mostly against itself instead of the dictionary.
_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 6

_LETTER_PATTERN = regex.compile(r"\p{L}")
_IGNORED_BYTES = (string.digits + string.punctuation).encode()


def train_dictionaries(
    labeled_docs: DataFrame, sample_rows: int = 400, excerpt_chars: int = 400
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from ``text`` excerpts of up to ``sample_rows`` rows.

    Excerpts have at most ``excerpt_chars`` characters. Texts are hashed into ``sample_rows`` buckets, keeping the
    smallest hash in each, so the sample is independent of row order and duplicates count once. Rows with a null
    language or no letters are skipped. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    texts = labeled_docs.select(
        col("lang").cast("string"), sanitized_text(), xxhash64("text").alias("draw")
    )
    start = (
        pmod(F.hash("draw"), greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    )
    sample = materialize(
        texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select(
            "lang", "draw", substring("text", start, excerpt_chars).alias("excerpt")
        )
        .groupBy("lang", pmod("draw", lit(sample_rows)).alias("slot"))
        .agg(min_by("excerpt", "draw").alias("excerpt"))
    )
    if (n_languages := sample.select("lang").distinct().count()) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values; at most {MAX_LANGUAGES} languages can be learned"
        )
    by_language = groupby(sorted(sample.collect()), attrgetter("lang"))
    delete_materialized(sample)
    return {
        lang: _normalize_text(" ".join(row.excerpt for row in rows))
        for lang, rows in by_language
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each row by its full ``text`` and return ``doc_id``, ``best_language``, ``margin`` and ``language``.

    The margin, from 0 to 1, is the fraction of bytes the best dictionary saves over the second best, or over no
    dictionary if there is only one. ``language`` is the best language, or ``und`` if the margin is below
    ``min_margin``. Ties go to the language that sorts first, with margin 0.

    If the text is null or has no letters, or there are no dictionaries, both language columns are ``und`` and the
    margin is 0. Null and duplicate ids pass through, other columns are ignored, and empty input produces an empty
    result.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    schema = "doc_id long, best_language string, margin double"
    predictions = map_partitions(
        docs.select(doc_id(), sanitized_text()),
        partial(_classify, dictionaries_bc),
        schema,
    )
    is_confident = col("margin") >= min_margin
    return predictions.withColumn(
        "language", when(is_confident, col("best_language")).otherwise(UNDETERMINED)
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase, collapse whitespace and strip ASCII digits and punctuation, which are common to all languages."""
    return b" ".join(text.lower().encode().translate(None, _IGNORED_BYTES).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = (
        zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        if content
        else None
    )
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False, write_dict_id=False
    )


def _classify(
    dictionaries_bc: Broadcast, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    languages = list(dictionaries_bc.value)
    contents = list(dictionaries_bc.value.values())
    compressors = [
        _build_compressor(content)
        for content in (contents + [b""] if len(contents) == 1 else contents)
    ]

    def predict_language(text: str) -> tuple[str, float]:
        if not languages or not _LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0
        data = _normalize_text(text)
        blocks = [
            data[start : start + _BLOCK_BYTES]
            for start in range(0, len(data), _BLOCK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in compressors
        ]
        best_index = int(np.argmin(sizes[: len(languages)]))
        best_size = sizes.pop(best_index)
        return languages[best_index], max(0.0, 1 - best_size / min(sizes))

    return rows_to_columns(
        (document_id, *predict_language(text))
        for document_id, text in iter_rows(slices)
    )
