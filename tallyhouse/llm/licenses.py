"""Detect licence notices and SPDX tags in text with a single Aho-Corasick automaton.

The scan needs no shuffle, and its cost does not depend on the number of phrases.
"""

import re
from functools import cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    flatten,
    lit,
    sort_array,
)

from tallyhouse.llm.batches import Columns, map_slices, to_utf8_bytes
from tallyhouse.llm.columns import doc_id, sanitized_text
from tallyhouse.llm.license_terms import (
    RESTRICTION_BY_FAMILY,
    UNKNOWN,
    LicenseTerms,
    evaluate_expression,
)
from tallyhouse.llm.words import WordIndex

# Map each notice phrase, normalized to lowercase words, to its licence family.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
PHRASES = BASE_PHRASES | {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1 0": "cc0",
    "eclipse public license": "epl",
    "gnu free documentation license": "gfdl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
}

# The SPDX tag requires an expression. After a cue phrase it is optional and counts only if all its licences are known.
SPDX_TAG = "spdx license identifier"
CUE_PHRASES = ("licensed under", "released under", "distributed under")

# A word is a run of ASCII letters, digits and non-ASCII bytes.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_COLON_PATTERN = re.compile(r"[ \t]*:?")

_NOTICES_TYPE = """array<struct<
    word: bigint, phrase: string, families: array<string>, restriction: double, within_longer: boolean>>"""


def scan(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``notices``, ``labels`` and ``restriction`` for each row of ``docs``.

    Each notice has the zero-based ``word`` index of its ``phrase``, its licence ``families``, and a ``restriction``
    score from 0 to 1. An SPDX tag with a malformed expression gets the family ``unknown``. ``labels`` holds the
    sorted distinct families. A document's score is the maximum over its notices, or 0 if it has none. Phrases
    nested in a longer match (``within_longer``), such as the GPL phrase in the LGPL one, do not affect the score.

    Null text is treated as empty. Each row is scanned independently and in full, so null and duplicate ids pass
    through. Other columns are ignored, and empty input produces an empty result.
    """
    schema = f"doc_id long, n_words long, notices {_NOTICES_TYPE}"
    top_level_notices = F.filter("notices", lambda notice: ~notice["within_longer"])
    return map_slices(
        docs.select(doc_id(), sanitized_text()), _scan_slice, schema
    ).withColumns(
        {
            "labels": get_license_labels(col("notices")),
            "restriction": coalesce(
                array_max(top_level_notices["restriction"]), lit(0.0)
            ),
        }
    )


def get_license_labels(notices: Column) -> Column:
    """Return the sorted distinct licence families in ``notices``."""
    return sort_array(array_distinct(flatten(notices["families"])))


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*PHRASES, SPDX_TAG, *CUE_PHRASES):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _scan_slice(piece: pa.RecordBatch) -> Columns:
    return piece["doc_id"], *zip(
        *(_scan_text(text.lower()) for text in to_utf8_bytes(piece["text"]))
    )


def _scan_text(text: bytes) -> tuple[int, list[tuple]]:
    normalized = text.translate(_TO_SPACES)
    words = normalized.split()
    search_text = b" ".join([b"", *words, b""]).decode("latin-1")

    matches, word_count, prev_end = [], 0, 0
    for end, phrase in _automaton().iter(search_text):
        word_count = word_count + search_text.count(" ", prev_end, end)
        prev_end = end
        matches.append((word_count - len(phrase.split()), word_count, phrase))
    matches.sort(key=lambda match: (match[0], -match[1]))

    notices, max_end = [], 0
    for start, end, phrase in matches:
        if phrase in PHRASES:
            notices.append(
                (
                    start,
                    phrase,
                    [PHRASES[phrase]],
                    RESTRICTION_BY_FAMILY[PHRASES[phrase]],
                    end <= max_end,
                )
            )
            max_end = max(max_end, end)
    if tags := [match for match in matches if match[2] not in PHRASES]:
        notices += _parse_expression_notices(text, WordIndex([normalized]), tags)
    return len(words), sorted(notices)


def _parse_expression_notices(
    text: bytes, words: WordIndex, tags: list[tuple[int, int, str]]
) -> list[tuple]:
    """Parse notices from the expression after each SPDX tag or cue phrase, reading no further than the next one."""
    notices = []
    for (start, end, phrase), next_tag in pairwise([*tags, None]):
        rest = text[
            words.ends[end - 1] : next_tag and words.starts[next_tag[0]]
        ].decode("latin-1")
        terms = evaluate_expression(
            rest[_COLON_PATTERN.match(rest).end() :]
        ) or LicenseTerms(frozenset(["unknown"]), UNKNOWN)
        if phrase == SPDX_TAG or "unknown" not in terms.families:
            notices.append(
                (start, phrase, sorted(terms.families), terms.restriction, False)
            )
    return notices
