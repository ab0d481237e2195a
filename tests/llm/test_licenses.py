"""Test license phrase matching against a naive search, and SPDX expressions against known examples."""

import random
import re

import pytest

from tallyhouse.llm import licenses, queries
from tallyhouse.llm.license_terms import evaluate_expression
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    write_table,
    read_texts_by_id,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_license_matches(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_base_phrases_match_reference_search(spark, sample_store, tmp_path):
    rng = random.Random(5)
    fragments = [
        "CC",
        "by",
        "cc by",
        "General\nPublic",
        "license",
        "ALL rights",
        "reserved",
        "nc",
        *" -._é\x00 1  ",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
        + ["cc by " * 5000]
    )
    for data_dir in (
        sample_store,
        write_table(tmp_path, "documents", documents(spark, texts)),
    ):
        notices = queries.license_notices(spark, data_dir).toArrow()
        assert_same_rows(
            notices.select(range(6)),
            [
                (doc_id, *reference_license_matches(text))
                for doc_id, text in read_texts_by_id(data_dir).items()
            ],
        )
        for row in notices.to_pylist():
            assert (
                set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
                and 0 <= row["score"] <= 1
            )


@pytest.mark.parametrize(
    ("expression", "families", "restriction"),
    [
        ("mit", "mit", 0.2),
        ("gpl-2.0+ or mit */", "gpl mit", 0.2),
        ("cc0-1.0 or mit and gpl-3.0-only", "cc0 gpl mit", 0.0),
        ("(cc0-1.0 or mit) and gpl-3.0-or-later", "cc0 gpl mit", 0.6),
        ("mit and gpl-2.0 with classpath-exception-2.0", "gpl mit", 0.4),
        ("agpl-3.0 and gpl-2.0 with classpath-exception-2.0", "agpl gpl", 0.6),
        ("cc-by-nc-sa-4.0. or so", "cc-by-nc", 0.8),
        ("licenseref-mine or mitten\nand gpl", "unknown", 0.7),
        ("(" * 5000 + "isc" + ")" * 5000, "isc", 0.2),
    ],
    ids=lambda value: str(value)[:30],
)
def test_expression_returns_license_families_and_restriction(
    expression, families, restriction
):
    assert evaluate_expression(expression) == (set(families.split()), restriction)


@pytest.mark.parametrize(
    "expression", ["", "mit or", "(mit", "()", "and mit", "mit or or isc"]
)
def test_malformed_expression_returns_none(expression):
    assert evaluate_expression(expression) is None


def test_restriction_uses_spdx_tags_context_cues_and_longest_match(spark):
    expected = {
        "é // SPDX-License-Identifier: (MIT OR GPL-3.0)\ncode": (["gpl", "mit"], 0.2),
        "SPDX-License-Identifier: MIT AND": (["unknown"], 0.7),
        "Dual licensed under Apache-2.0 or MPL-2.0, released under pressure.": (
            ["apache", "mpl"],
            0.2,
        ),
        "the GNU Lesser General Public License": (["gpl", "lgpl"], 0.4),
        "CC BY-NC 4.0; MIT License": (["cc-by", "cc-by-nc", "mit"], 0.8),
        None: ([], 0.0),
    }
    rows = [(doc_id, text, None) for text in expected for doc_id in (None, 1, 1)]
    notices_df = licenses.scan(add_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        notices_df.select("doc_id", "labels", "restriction"),
        [(doc_id, *expected[text]) for doc_id, text, _ in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan(documents(spark, [])).collect() == []
