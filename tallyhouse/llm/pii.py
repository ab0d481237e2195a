"""Detect and redact PII by bootstrapped contextual extraction, using only built-in Spark functions.

Strict formats match the seeds: email addresses, IP addresses, card numbers and phone numbers. Every
identifier-like string is an instance, and its surrounding words are its patterns. In the bipartite graph of the
two, a pattern's confidence comes from its instances, and an instance's from its best pattern (Agichtein and
Gravano, "Snowball", 2000). For example, "call" is learned from international phone numbers and then matches a
local one, which adds support to the other contexts it appears in. Look-alikes, such as card numbers with an
invalid check digit, are negative examples: they lower their patterns' confidence and are never reported.

Two other types of instance start at full confidence and support patterns as the seeds do: known PII values
supplied by the caller, and long values assigned to a credential name such as ``password`` in any text.
"""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    exists,
    explode,
    floor,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import evaluate_once, row_key, sanitized_text
from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.sources.scratch import materialize_with_cleanup, materialize

# Seed regexes. The lookbehinds and possessive quantifiers do not change the matches; they keep matching
# linear-time and the stack depth bounded on very long runs.
SEED_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# The seed regexes merge adjacent numbers into one match, which then fails validation. These common phone and
# card formats have bounded lengths, so they match each number separately.
_ADJOINING_PATTERN = (
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
    r"|(?<![0-9])[3-6](?:[0-9]{13,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])"
)

# The kind for credentials, and the fallback for identifiers whose patterns have no majority kind.
SECRET, OTHER = "secret", "id"
KINDS = (*SEED_FORMATS, SECRET, OTHER)

# The context of a credential assignment, and the minimum length at which its value always counts as a secret.
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?:token|secret|password|passwd|api.?key|access.?key)["']? ?[=:] ?["']?\t"""
)
_MIN_SECRET_LENGTH = 16

# An instance that matches this pattern but contains no seed has failed format validation.
_LOOKALIKE_PATTERN = rf"^(?:[0-9](?:[ -]?[0-9]){{13,18}}|{SEED_FORMATS['ip']})$"

# An instance is a token of six or more characters with a letter and either a digit or an at sign, a run of
# seven or more digits with optional separators, or an IP address.
_INSTANCE_PATTERN = (
    r"(?<![\p{L}0-9._%+@-])(?:"
    r"(?=[A-Za-z._%+-]*+[0-9@])(?=[0-9._%+@-]*+[A-Za-z])[A-Za-z0-9][A-Za-z0-9._%+@-]{4,}[A-Za-z0-9]"
    r"|\+?\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"
    rf"|{SEED_FORMATS['ip']})"
)
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARACTERS = 48

# Confidences are stored as integer millionths so that their sums do not depend on row order.
_MAX_CONFIDENCE = 1_000_000

_SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, seed: boolean>>"


def find_pii_spans(
    docs: DataFrame,
    min_confidence: float = 0.7,
    iterations: int = 3,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` for each row of ``docs``.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``seed`` flag. Spans are
    sorted by start, then by kind in ``KINDS`` order, and may overlap. A pattern is trusted if the mean confidence
    of its distinct instances, smoothed with one zero-confidence instance, is at least ``min_confidence``.

    ``known`` is a table of any size whose ``value`` column lists identifiers with no fixed format, such as customer
    numbers. They are reported as kind ``id`` and help discover others. Nulls and non-instance values are ignored.

    Null or empty text has no spans. Ids may be null or duplicated, identical rows get identical results, and
    duplicates do not affect confidence. Texts are never truncated, other columns are ignored, and empty input
    produces an empty result.
    """
    detected = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_spans_per_text(docs, min_confidence, iterations, known),
    )
    spans = coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    return (
        docs.select(row_key()).join(detected, "key", "left").select("key.doc_id", spans)
    )


def redact(
    docs: DataFrame,
    min_confidence: float = 0.7,
    iterations: int = 3,
    known: DataFrame | None = None,
) -> DataFrame:
    """Replace each span from ``find_pii_spans`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Texts without spans, including nulls, and all other
    columns are unchanged.
    """
    detected = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_spans_per_text(docs, min_confidence, iterations, known).drop(
            "spans"
        ),
    )
    rows = docs.select(row_key(), struct("*").alias("row"))
    bloom_filter = BloomFilter(detected, xxhash64("key"))
    text = when(isnull("gaps"), col("row.text")).otherwise(
        _build_redacted_text(col("row.text"), col("gaps"))
    )
    redacted = (
        bloom_filter.maybe(rows)
        .join(detected, "key", "left")
        .select(col("row").withField("text", text))
    )
    return bloom_filter.others(rows).select("row").union(redacted).select("row.*")


def _find_spans_per_text(
    docs: DataFrame, min_confidence: float, iterations: int, known: DataFrame | None
) -> DataFrame:
    """Return the PII ``spans`` and the ``gaps`` around them for each ``key`` with at least one span."""
    if not 0 < min_confidence <= 1 or iterations < 1:
        raise ValueError(
            "min_confidence must be above 0 and at most 1, and iterations positive"
        )
    mentions = materialize(_extract_mentions(docs))
    validated = mentions.filter(
        (col("format") != "instance") & col("kind").isin(*SEED_FORMATS)
    )
    instances = mentions.filter("format = 'instance'")
    discovered = _bootstrap(
        instances, known, round(min_confidence * _MAX_CONFIDENCE), iterations
    )
    inferred = join_dimension(
        instances.filter("kind IS NULL").drop("kind"), discovered, "value"
    )
    is_seed = col("format") == col("kind")
    max_seed_end = F.max(when(is_seed, col("end")).otherwise(0)).over(
        Window.partitionBy("key").orderBy("start")
    )
    candidates = validated.unionByName(inferred).withColumns(
        {"seed": is_seed, "seeded_to": max_seed_end}
    )

    doc_window = Window.partitionBy("key").orderBy(
        "start", array_position(lit(list(KINDS)), col("kind")), "end"
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = candidates.filter("seed OR end > seeded_to").withColumns(
        {
            "place": row_number().over(doc_window),
            "gap_start": coalesce(prev_max_end, lit(0)),
        }
    )
    sorted_spans = sort_array(
        collect_list(
            struct("place", struct("start", "end", "kind", "seed").alias("span"))
        )
    )
    gap = when(
        col("gap_start") <= col("start"),
        struct("gap_start", col("start").alias("gap_end"), "kind"),
    )
    gaps = struct(
        sort_array(collect_list(gap)).alias("before_spans"),
        F.max("end").alias("rest_start"),
    )
    return spans.groupBy("key").agg(
        sorted_spans["span"].alias("spans"), gaps.alias("gaps")
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract each ``format`` match with its offsets, context ``patterns``, and ``kind`` if a format determines it.

    Spark returns regex matches without their offsets, so these are computed as a running sum of the lengths
    of the matches and the text between them.
    """
    text, value = col("text"), col("value")

    def extract_matches(name: str, regex: str) -> Column:
        matches = regexp_extract_all(text, lit(regex), 0).alias("value")
        gaps = split(text, regex).alias("gap")
        return when(text.rlike(regex), struct(lit(name).alias("format"), matches, gaps))

    regexes = SEED_FORMATS | {
        "adjoining": _ADJOINING_PATTERN,
        "instance": _INSTANCE_PATTERN,
    }
    format_matches = array(
        *(extract_matches(name, regex) for name, regex in regexes.items())
    )
    next_gaps = F.slice("gap", 2, size("value")).alias("next_gap")
    end = F.sum("advance").over(Window.partitionBy("key", "format").orderBy("pos"))
    is_seed = col("format").isin(*SEED_FORMATS)
    is_instance = col("format") == "instance"
    seed_kinds = (
        when((col("format") == kind) & _is_valid(kind, value), kind)
        for kind in SEED_FORMATS
    )
    return (
        docs.filter(text.rlike("[0-9@]"))
        .select(row_key(), sanitized_text())
        .select("key", inline(array_compact(format_matches)))
        .select("key", "format", posexplode(arrays_zip("value", "gap", next_gaps)))
        .select("key", "format", "pos", "col.*")
        .filter(value.isNotNull())
        .select(
            "key",
            "format",
            "pos",
            "value",
            (length("gap") + length(value)).alias("advance"),
            when(is_seed, coalesce(*seed_kinds))
            .otherwise(_detect_contained_kind(value))
            .alias("kind"),
            when(
                is_instance, _extract_context_patterns(col("gap"), col("next_gap"))
            ).alias("patterns"),
        )
        .repartition("key")
        .distinct()
        .withColumn("end", end)
        .select(
            "key",
            "format",
            (col("end") - length(value)).alias("start"),
            "end",
            "value",
            "kind",
            "patterns",
        )
    )


def _is_valid(kind: str, match: Column) -> Column:
    """Return whether a seed regex match passes validation for its kind."""
    digits = regexp_replace(match, "[^0-9]", "")
    return {
        "email": lit(True),
        "ip": match.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        "card": length(digits).between(14, 19) & _passes_luhn(digits),
        "phone": length(digits).between(10, 15),
    }[kind]


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _detect_contained_kind(instance: Column) -> Column:
    def contains_seed(kind: str) -> Column:
        return exists(
            regexp_extract_all(instance, lit(SEED_FORMATS[kind]), 0),
            lambda m: _is_valid(kind, m),
        )

    look_alike = when(instance.rlike(_LOOKALIKE_PATTERN), "look-alike")
    return coalesce(
        *(when(contains_seed(kind), kind) for kind in SEED_FORMATS), look_alike
    )


def _extract_context_patterns(gap_before: Column, gap_after: Column) -> Column:
    """Return an instance's context patterns: the previous word, the previous two words, and one word on each side."""

    def normalize(context: Column) -> Column:
        return regexp_replace(
            regexp_replace(lower(context), r"\s+", " "), "[0-9]+", "0"
        )

    context_size = lit(_CONTEXT_CHARACTERS)
    before = normalize(right(gap_before, context_size))
    after = normalize(left(gap_after, context_size))
    unigram, bigram = (
        regexp_substr(before, lit(rf"(?:\p{{L}}++\P{{L}}++){{{count}}}$"))
        for count in (1, 2)
    )
    next_word = regexp_substr(after, lit(r"^\P{L}++\p{L}++"))
    slot = lit("\t")
    return array_compact(
        array(
            concat(unigram, slot),
            concat(bigram, slot),
            concat(unigram, slot, next_word),
        )
    )


def _get_seed_instances(
    unlabeled_edges: DataFrame, known: DataFrame | None
) -> DataFrame:
    """Return ``value``, ``confidence`` and ``kind`` for the instances accepted without a trusted pattern."""
    is_secret = (length("value") >= _MIN_SECRET_LENGTH) & col("pattern").rlike(
        _SECRET_ASSIGNMENT_PATTERN
    )
    values = unlabeled_edges.filter(is_secret).select(
        "value", lit(SECRET).alias("kind")
    )
    if known is not None:
        values = values.union(known.select(col("value").cast("string"), lit(OTHER)))
    return values.groupBy("value").agg(
        lit(_MAX_CONFIDENCE).cast("bigint").alias("confidence"),
        F.max("kind").alias("kind"),
    )


def _bootstrap(
    instances: DataFrame, known: DataFrame | None, threshold: int, iterations: int
) -> DataFrame:
    """Return ``value`` and ``kind`` for unlabeled instances that are known, are secrets or match a trusted pattern."""
    edges = materialize(
        instances.select(
            explode("patterns").alias("pattern"), "value", "kind"
        ).distinct()
    )
    votes = [
        F.sum(when(col("kind") == kind, col("confidence")).otherwise(0)).alias(kind)
        for kind in KINDS
    ]
    seed_votes = (
        edges.withColumn("confidence", lit(_MAX_CONFIDENCE))
        .groupBy("pattern")
        .agg(F.count("*").alias("size"), *votes)
    )
    seed_votes = materialize(seed_votes)
    unlabeled_edges = edges.filter("kind IS NULL").drop("kind")
    hot_patterns = HotKeys(unlabeled_edges, "pattern")
    hot_values = HotKeys(unlabeled_edges, "value")

    support = sum(map(col, KINDS))
    majority_kind = coalesce(
        *(when(2 * col(kind) > support, kind) for kind in KINDS), lit(OTHER)
    )
    confidence = floor(support / (col("size") + 1))
    totals = [F.sum(name).alias(name) for name in ("size", *KINDS)]
    best_label = F.max(struct("confidence", "kind")).alias("best")

    labeled = seed_instances = materialize(_get_seed_instances(unlabeled_edges, known))
    for _ in range(iterations):
        new_votes = (
            join_dimension(unlabeled_edges, labeled, "value", hot_keys=hot_values)
            .groupBy("pattern")
            .agg(*votes)
        )
        scored = (
            seed_votes.unionByName(new_votes, allowMissingColumns=True)
            .groupBy("pattern")
            .agg(*totals)
        )
        trusted = scored.filter(confidence >= threshold).select(
            "pattern", confidence, majority_kind
        )
        matched = join_dimension(
            unlabeled_edges,
            trusted.toDF("pattern", "confidence", "kind"),
            "pattern",
            hot_keys=hot_patterns,
        )
        candidates = matched.drop("pattern").unionByName(seed_instances)
        labeled = materialize(
            candidates.groupBy("value").agg(best_label).select("value", "best.*")
        )
    return labeled.select("value", "kind")


def _build_redacted_text(text: Column, gaps: Column) -> Column:
    """Join the non-PII gaps with placeholders. Fixed-width UTF-32 allows slicing without scanning from the start."""

    def rebuild(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            chunk = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(BOM_UTF32_BE), chunk), "UTF-32")

        def append_placeholder(gap: Column) -> Column:
            return concat(
                decode_slice(gap["gap_start"], gap["gap_end"]),
                lit("["),
                upper(gap["kind"]),
                lit("]"),
            )

        suffix = decode_slice(gaps["rest_start"], length(utf32_bytes) / 4)
        return concat(
            array_join(transform(gaps["before_spans"], append_placeholder), ""), suffix
        )

    return evaluate_once(encode(make_valid_utf8(text), "UTF-32"), rebuild)
