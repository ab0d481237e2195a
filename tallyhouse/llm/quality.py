"""Quality filtering with two base rules (word count and repetition) and a per-language perplexity band.

Text far above its language's typical perplexity is noise, markup or another language. Text far below it is
boilerplate that the model predicts too well. To avoid data leakage, each language is split into two folds by
text hash, and each fold is scored by the model trained on the other.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    lit,
    log,
    regexp_replace,
    rint,
    struct,
    xxhash64,
)

from tallyhouse.llm import language_model
from tallyhouse.llm.batches import Columns, map_slices, to_utf8_bytes
from tallyhouse.llm.columns import ROW_KEY_TYPE, row_key, sanitized_text
from tallyhouse.llm.words import WordIndex, coverage_mask, mix64
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    delete_materialized,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Stripped from the training data so that junk keeps a high perplexity however common it is in the corpus.
_MARKUP_PATTERN = f"[{SYMBOLS}]+|[!?]{{2,}}"

# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assess_quality(
    docs: DataFrame, band: Sequence[float] = (0.6, 2.0), order: int = 4
) -> DataFrame:
    """Compute quality metrics and flags for each row of ``docs``, which has ``doc_id``, ``text`` and ``lang``.

    ``base_failed`` is true if a document has fewer than 20 words, or if more than 30% of them are in 8-grams
    repeated within it. ``kept`` is true if it passes both rules and its ``perplexity`` is between
    ``lowest_perplexity`` and ``highest_perplexity``: the bounds of ``band`` times the median for its language
    and fold. Models and medians are computed from all of ``docs``; exact duplicates count once.

    Null text is treated as empty and fails. A null language forms its own group. Ids may be null or duplicated,
    and identical rows get identical results. Texts are never truncated, other columns are ignored, and empty
    input produces an empty result.
    """
    return _apply_quality_rules(docs, band, order).drop("key")


def filter_by_quality(
    docs: DataFrame, band: Sequence[float] = (0.6, 2.0), order: int = 4
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns.

    The join shuffles only rejected rows and Bloom filter false positives.
    """
    join_key = struct("key", "lang").alias("which")
    rejected = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _apply_quality_rules(docs, band, order)
        .filter("NOT kept")
        .select(join_key),
    )
    rows = docs.select(_build_join_key(), struct("*").alias("row"))
    bloom_filter = BloomFilter(rejected, xxhash64("which"))
    # Use a left join: the optimizer would push an anti join below the filter and shuffle every text.
    flagged = bloom_filter.maybe(rows).join(
        rejected.withColumn("rejected", lit(True)), "which", "left"
    )
    return (
        bloom_filter.others(rows)
        .union(flagged.filter("rejected IS NULL").drop("rejected"))
        .select("row.*")
    )


def _build_join_key() -> Column:
    return struct(row_key(), col("lang").cast("string").alias("lang")).alias("which")


def _apply_quality_rules(
    docs: DataFrame, band: Sequence[float], order: int
) -> DataFrame:
    lower, upper = band
    if not 0 <= lower <= 1 <= upper:
        raise ValueError(f"the band must hold 1, got {lower} to {upper}")
    docs = docs.select("doc_id", "text", "lang", (xxhash64("text") < 0).alias("half"))
    model = language_model.train_ngram_model(
        _prepare_training_texts(docs), order, by=struct("lang", "half")
    )
    scores = language_model.compute_perplexities(
        docs, model, order, by=struct("lang", ~col("half"))
    )
    delete_materialized(model)

    scores = scores.withColumn("which", struct("key", "lang"))
    scores_with_bounds = join_dimension(
        scores, materialize(_compute_median_perplexities(scores)), "language"
    ).withColumns(
        {
            "lowest_perplexity": col("median") * lower,
            "highest_perplexity": col("median") * upper,
        }
    )
    schema = f"which struct<key: {ROW_KEY_TYPE}, lang: string>, " + ", ".join(
        f"{name} long" for name in _MEASURES
    )
    metrics = map_slices(
        docs.select(_build_join_key(), sanitized_text()), _measure_slice, schema
    )
    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    in_band = col("perplexity").between(
        col("lowest_perplexity"), col("highest_perplexity")
    )
    return metrics.join(scores_with_bounds, "which").select(
        "key.doc_id",
        *_MEASURES,
        failed.alias("base_failed"),
        (~failed & in_band).alias("kept"),
        "lang",
        "perplexity",
        "lowest_perplexity",
        "highest_perplexity",
        "key",
    )


def _prepare_training_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate texts per language, so that duplicates do not dominate the model, and strip markup.

    Only potential duplicates are shuffled, and each task deduplicates its own rows before the shuffle.
    """
    texts = docs.select(
        "text", "lang", "half", xxhash64("text", "lang").alias("content")
    )
    duplicate_filter = BloomFilter(
        materialize(texts.groupBy("content").count().filter("count > 1")), "content"
    )
    deduplicated = duplicate_filter.others(texts).union(
        duplicate_filter.maybe(texts).distinct()
    )
    return deduplicated.withColumn("text", regexp_replace("text", _MARKUP_PATTERN, ""))


def _compute_median_perplexities(scores: DataFrame) -> DataFrame:
    """Estimate each language's ``median`` perplexity to within 0.1% from a log-scale histogram of distinct scores."""
    bucket = rint(log("perplexity") * 1000).alias("step")
    histogram = (
        scores.select("language", "perplexity")
        .distinct()
        .groupBy("language", bucket)
        .count()
    )
    language_window = Window.partitionBy("language")
    reaches_median = 2 * F.sum("count").over(language_window.orderBy("step")) >= F.sum(
        "count"
    ).over(language_window)
    upper_half = histogram.withColumn("reached", reaches_median).filter("reached")
    return upper_half.groupBy("language").agg(exp(F.min("step") / 1000).alias("median"))


def _measure_slice(piece: pa.RecordBatch) -> Columns:
    texts = to_utf8_bytes(piece["text"])
    words = WordIndex(texts)
    return (
        piece["which"],
        words.counts,
        [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        [len(text) - len(text.translate(None, SYMBOLS.encode())) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordIndex) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    doc_scoped_hashes = words.window_hashes(REPEAT_WINDOW)[starts] ^ mix64(
        words.text_of[starts]
    )
    _, inverse, counts = np.unique(
        doc_scoped_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[inverse] > 1]
    return words.per_text(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
    )
