"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). Byte-level
models need no word segmentation or vocabulary, so the same approach works for every script.

The model is a table of hashed entries with additive weights. Each observed context stores its log backoff
weight, and each observed n-gram stores its log gain over backing off. A byte's log probability is the uniform
log probability plus the weights of all matching entries, wherever they are stored. Frequent entries can
therefore be broadcast as sorted arrays and rare ones fetched with a join, without any pruning.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    get,
    least,
    lit,
    log,
    rint,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.batches import Columns, to_list_array, map_partitions, to_utf8_bytes
from tallyhouse.llm.columns import ROW_KEY_TYPE, row_key, sanitized_text
from tallyhouse.llm.words import sliding_uint64, mix64
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize, delete_materialized

# Start-of-text and end-of-text markers. Neither byte occurs in UTF-8.
_START, _END = b"\xfe", b"\xff"

# Weights are fixed-point integers (millionths of a nat), so their sum does not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_UNIFORM_PROBABILITY = 1 / 256

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Larger slices have a higher share of duplicate n-grams, so per-slice deduplication saves more work.
_SLICE_BYTES = 6 << 20


def train_ngram_model(
    docs: DataFrame, order: int = 4, by: ColumnOrName = "lang"
) -> DataFrame:
    """Train on all ``docs`` and return a materialized table of model entries: ``hash``, ``weight`` and ``count``.

    Each value of ``by``, including null, is a language with its own model. Null text is treated as empty.
    """
    if not 1 <= order <= 7:
        raise ValueError(f"order must be from 1 to 7, got {order}")
    texts = docs.select(xxhash64(by).alias("language"), sanitized_text())
    counts = map_partitions(
        texts,
        partial(_count_ngrams, order),
        "language long, gram long, count long",
        _SLICE_BYTES,
    )
    ngrams = materialize(
        _count_all_ngram_orders(
            counts.groupBy("language", "gram").agg(F.sum("count").alias("count")), order
        )
    )
    discounted = materialize(_apply_discounts(ngrams))
    entries = materialize(
        map_partitions(
            _compute_weights(discounted, order),
            _hash_entries,
            "hash long, weight long, count long",
        )
    )
    delete_materialized(ngrams, discounted)
    return entries


def compute_perplexities(
    docs: DataFrame,
    model: DataFrame,
    order: int = 4,
    resident_entries: int = 2_000_000,
    by: ColumnOrName = "lang",
) -> DataFrame:
    """Return a materialized table with ``key``, ``lang`` and per-byte ``perplexity`` for each distinct row.

    ``model`` must come from ``train_ngram_model`` with the same ``order``. ``by`` selects each row's language, whose
    hash is returned as ``language``. Each Python worker holds at most ``resident_entries`` 16-byte entries in memory;
    this limit affects the query plan but not the result.
    """
    min_count = _find_min_resident_count(model, resident_entries)
    frequent = (
        model.filter(col("count") >= min_count)
        .select("hash", "weight")
        .toArrow()
        .sort_by("hash")
    )
    # Append a zero-weight sentinel so that binary search always returns a valid index.
    hashes = np.append(frequent["hash"].to_numpy(), np.iinfo(np.int64).max)
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        (hashes, np.append(frequent["weight"].to_numpy(), 0))
    )
    scored = map_partitions(
        docs.select(
            xxhash64(by).alias("language"),
            sanitized_text(),
            row_key(),
            col("lang").cast("string"),
        ),
        partial(_score_slices, lookup_bc, order, min_count > 1),
        f"key {ROW_KEY_TYPE}, lang string, language long, predicted long, weight long, missed array<long>",
        _SLICE_BYTES,
    ).distinct()
    if min_count > 1:
        scored = _add_rare_weights(
            materialize(scored), model.filter(col("count") < min_count)
        )
    perplexity = (
        exp(-col("weight") / col("predicted") / _FIXED_POINT_SCALE)
        / _UNIFORM_PROBABILITY
    )
    result = materialize(
        scored.select("key", "lang", "language", perplexity.alias("perplexity"))
    )
    lookup_bc.unpersist()
    return result


def _extract_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, packed little-endian, and their count per text."""
    data = b"".join(_START * (order - 1) + text + _END for text in texts)
    is_target = np.frombuffer(data, np.uint8)[order - 1 :] != _START[0]
    ngrams = sliding_uint64(data)[: len(is_target)] & np.uint64(256**order - 1)
    return ngrams[is_target].view(np.int64), np.array([len(text) + 1 for text in texts])


def _group_by_language(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in slices:
        indices_by_language = defaultdict(list)
        for i, language in enumerate(batch["language"].to_pylist()):
            indices_by_language[language].append(i)
        yield from (
            (language, batch.take(indices))
            for language, indices in indices_by_language.items()
        )


def _count_ngrams(order: int, slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for language, batch in _group_by_language(slices):
        ngrams, counts = pc.value_counts(
            _extract_ngrams(to_utf8_bytes(batch["text"]), order)[0]
        ).flatten()
        yield np.full(len(ngrams), language), ngrams, counts


def _count_all_ngram_orders(counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every ``length`` with their raw ``count`` and the ``adjusted`` count used for smoothing.

    Lower-order n-grams use the continuation count (distinct preceding bytes), unless they start a text.
    """
    exploded = counts.withColumn("length", explode(sequence(lit(1), lit(order))))
    suffix = expr(f"shiftright(gram, 8 * ({order} - length))").alias("suffix")
    extended_suffix = expr(f"shiftright(gram, 8 * greatest({order} - length - 1, 0))")
    ngrams = exploded.groupBy("language", "length", suffix).agg(
        F.sum("count").alias("count"),
        count_distinct(extended_suffix).alias("extensions"),
    )
    use_raw_count = (col("length") == order) | (col("suffix") % 256 == _START[0])
    adjusted = when(use_raw_count, col("count")).otherwise(col("extensions"))
    return ngrams.select(
        "language",
        "length",
        col("suffix").alias("gram"),
        "count",
        adjusted.alias("adjusted"),
    )


def _apply_discounts(ngrams: DataFrame) -> DataFrame:
    """Add each n-gram's ``context``, discounted probability (``share``) and backoff weight (``back_off``)."""
    count_of_counts = {k: count_if(col("adjusted") == k) for k in (1, 2, 3, 4)}
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = {
        k: k - (k + 1) * ratio * try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    is_valid = reduce(
        and_, ((value > 0) & (value < k) for k, value in estimates.items())
    )
    discounts_expr = when(is_valid, array(*estimates.values())).otherwise(
        lit(list(_FALLBACK_DISCOUNTS))
    )
    discounts = materialize(
        ngrams.groupBy("language", "length").agg(discounts_expr.alias("discounts"))
    )

    # A context has at most 256 continuations, so window partitions stay small.
    context_window = Window.partitionBy("language", "length", "context")
    discount = get("discounts", (least("adjusted", lit(3)) - 1).cast("int"))
    total = F.sum("adjusted").over(context_window)
    return (
        join_dimension(ngrams, discounts, ["language", "length"])
        .withColumn("context", expr("gram % shiftleft(1L, 8 * (length - 1))"))
        .withColumns(
            {
                "share": (col("adjusted") - discount) / total,
                "back_off": F.sum(discount).over(context_window) / total,
            }
        )
        .drop("discounts", "adjusted")
    )


def _compute_weights(discounted: DataFrame, order: int) -> DataFrame:
    """Compute the unhashed model entries. ``role`` is the n-gram length, negated for context entries."""
    levels = []
    for length in range(1, order + 1):
        level = discounted.filter(col("length") == length).withColumn(
            "suffix", shiftright("gram", 8)
        )
        if levels:
            lower_order = levels[-1].select(
                "language", col("gram").alias("suffix"), col("chance").alias("lower")
            )
            level = level.join(lower_order, ["language", "suffix"])
        else:
            level = level.withColumn("lower", lit(_UNIFORM_PROBABILITY))
        levels.append(
            level.withColumn("chance", col("share") + col("back_off") * col("lower"))
        )

    log_gain = log(col("chance") / (col("back_off") * col("lower")))
    ngrams = reduce(DataFrame.unionByName, levels).select(
        "language", "length", "gram", log_gain, "count"
    )
    contexts = discounted.groupBy("language", -col("length"), "context").agg(
        log(F.max("back_off")), F.sum("count")
    )
    entries = ngrams.union(contexts).toDF("language", "role", "gram", "weight", "count")
    return entries.withColumn(
        "weight", rint(col("weight") * _FIXED_POINT_SCALE).cast("bigint")
    )


def _entry_hashes(
    language: np.ndarray | int, role: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    return mix64(
        mix64(ngrams | np.left_shift(role, 56, dtype=np.int64)).view(np.int64)
        ^ language
    ).view(np.int64)


def _hash_entries(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slices:
        hashes = _entry_hashes(
            *(batch[name].to_numpy() for name in ("language", "role", "gram"))
        )
        yield hashes, batch["weight"], batch["count"]


def _find_min_resident_count(model: DataFrame, capacity: int) -> int:
    """Return a power-of-two count threshold that at most ``capacity`` entries reach, or 1 if all entries fit."""
    for bit_length, n_entries in sorted(
        model.groupBy(F.length(F.bin("count"))).count().collect(), reverse=True
    ):
        capacity -= n_entries
        if capacity < 0:
            return 2**bit_length
    return 1


def _score_slices(
    lookup_bc: Broadcast,
    order: int,
    report_missed: bool,
    slices: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Sum the broadcast weights for each text, looking up each distinct n-gram once per slice and language."""
    hashes, weights = lookup_bc.value
    for language, batch in _group_by_language(slices):
        ngrams, ngram_counts = _extract_ngrams(to_utf8_bytes(batch["text"]), order)
        encoded = pc.dictionary_encode(ngrams)
        distinct = encoded.dictionary.to_numpy()
        ngram_idx = encoded.indices.to_numpy()
        role_hashes = []
        for length in range(1, order + 1):
            suffix = distinct >> 8 * (order - length)
            context = suffix % 256 ** (length - 1)
            role_hashes += [
                _entry_hashes(language, length, suffix),
                _entry_hashes(language, -length, context),
            ]
        lookup_keys = np.stack(role_hashes, axis=1)
        # Search in ascending order for better CPU cache locality.
        sorted_keys, inverse = np.unique(lookup_keys, return_inverse=True)
        positions = np.searchsorted(hashes, sorted_keys)[inverse].reshape(
            lookup_keys.shape
        )
        is_miss = hashes[positions] != lookup_keys

        offsets = np.cumsum(ngram_counts) - ngram_counts
        totals = np.add.reduceat(
            np.where(is_miss, 0, weights[positions]).sum(axis=1)[ngram_idx], offsets
        )
        missed = [[]] * len(batch)
        if report_missed:
            miss_counts = is_miss.sum(axis=1)[ngram_idx]
            missed_idx = ngram_idx[miss_counts > 0]
            missed = to_list_array(
                lookup_keys[missed_idx][is_miss[missed_idx]],
                np.add.reduceat(miss_counts, offsets),
            )
        yield batch["key"], batch["lang"], batch[
            "language"
        ], ngram_counts, totals, missed


def _add_rare_weights(scored: DataFrame, rare_entries: DataFrame) -> DataFrame:
    """Join in and add the weights of the entries that each text ``missed`` in the broadcast lookup."""
    scored = scored.withColumn("row", struct("key", "lang"))
    missed = scored.select("row", explode("missed").alias("hash"))
    rare_weights = (
        join_dimension(missed, rare_entries.select("hash", "weight"), "hash")
        .groupBy("row")
        .agg(F.sum("weight").alias("rest"))
    )
    joined = scored.drop("missed").join(rare_weights, "row", "left")
    return joined.withColumn("weight", col("weight") + coalesce("rest", lit(0)))
