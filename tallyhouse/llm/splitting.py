"""Regex pre-tokenization that splits text at the same boundaries as the tokenizer libraries.

The ``regex`` module supports a newer Unicode version than those libraries. They treat recently added letters as
unassigned code points, so those characters are masked here before the pattern is applied.
"""

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

# Matches characters missing from Arrow's Unicode tables, which are older than those of regex and tokenizers
# and the fastest to search.
_UNKNOWN_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
_NONCHARACTER = "\uffff"


def split_texts(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Return all matches of ``pattern`` in each text, ignoring capture groups. ``texts`` must not contain nulls."""
    compiled = regex.compile(pattern)
    mask_unassigned = Replace(Regex(r"\p{Cn}"), _NONCHARACTER).normalize_str

    def find_matches(text: str, has_unknown: bool) -> list[str]:
        if not has_unknown and not compiled.groups:
            return compiled.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(
                mask_unassigned(text) if has_unknown else text
            )
        ]

    unknown_flags = pc.match_substring_regex(texts, _UNKNOWN_CHAR_PATTERN).to_pylist()
    return pa.array(
        list(map(find_matches, texts.to_pylist(), unknown_flags)), pa.list_(pa.string())
    )
