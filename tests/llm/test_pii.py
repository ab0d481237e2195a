"""Test seed PII detection against reference regexes, and pattern bootstrapping against known examples.

All addresses, numbers and credentials are synthetic test data.
"""

import random
import re
from hashlib import sha256

from tallyhouse.llm import pii, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    write_table,
    read_texts_by_id,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_pii(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.sub("[^0-9]", "", match)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, regex in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_pii(kind, match[0])
        ),
        key=lambda span: span[1],
    )


def assert_pii_spans_match_reference(spark, data_dir):
    actual = queries.personal_data(spark, data_dir).toArrow()
    expected = []
    spans_by_id = dict(collect_rows(actual.select(["doc_id", "spans"])))
    for doc_id, text in read_texts_by_id(data_dir).items():
        seed_spans = reference_pii_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in seed_spans]
        counts = (
            sum(span[0] == kind for span in seed_spans) for kind in REFERENCE_PATTERNS
        )
        expected.append(
            (doc_id, *counts, sha256(",".join(serialized_spans).encode()).hexdigest())
        )
        assert set(serialized_spans) <= set(spans_by_id[doc_id].split(","))
    assert_same_rows(actual.select(range(6)), expected)


def test_sample_seed_spans_match_reference(spark, sample_store):
    assert_pii_spans_match_reference(spark, sample_store)


def test_edge_case_seed_spans_match_reference(large_cluster, tmp_path):
    rng = random.Random(4)
    numbers = [
        "255",
        "256",
        "007.",
        "1.2.",
        "+49 30 ",
        "1234567",
        "4111 1111 1111 1111",
    ]
    fragments = [*"a@.-+ _(😀é\n09", "b.c", *numbers, "x@y.z"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "300.1.1.1.1",
        "4111111111111112",
        *EDGE_CASE_TEXTS[:6],
    ]
    assert_pii_spans_match_reference(
        large_cluster,
        write_table(tmp_path, "documents", documents(large_cluster, texts)),
    )


def test_redact_handles_long_character_runs_and_many_spans(spark):
    texts = ["1" * 300_000, "1 " * 200_000 + "1a", "a" * 300_000 + " @"]
    texts += ["a@b" + ".c" * 100_000, "é 10.0.0.1 " * 20_000]
    redacted = dict(
        collect_rows(pii.redact(documents(spark, texts)).select("doc_id", "text"))
    )
    assert redacted == dict(enumerate([*texts[:3], "[EMAIL]", "é [IP] " * 20_000]))


def test_discovered_values_bootstrap_new_patterns(large_cluster):
    seed_texts = [f"Please call +1 202 555 01{n:02} today" for n in range(60)]
    local_numbers = [f"555-01{n:02}" for n in range(10)]
    first_hop_texts = [f"Please call {number} today" for number in local_numbers]
    new_context_texts = [f"Hotline: {number}" for number in local_numbers]
    second_hop_text = "Hotline: 555-0199"
    distractor_texts = [f"Order 20240{n:03} shipped" for n in range(20)] + [
        "Order +1 202 555 0100 shipped"
    ]
    docs_df = documents(
        large_cluster,
        [
            second_hop_text,
            first_hop_texts[0],
            *distractor_texts,
            *seed_texts,
            *first_hop_texts,
            *new_context_texts,
            *[second_hop_text] * 50,
        ],
    )

    def collect_spans(iterations: int) -> list[list[tuple]]:
        return [
            list(map(tuple, row.spans))
            for row in pii.find_pii_spans(docs_df, iterations=iterations)
            .orderBy("doc_id")
            .take(22)
        ]

    assert collect_spans(1) == [[], [(12, 20, "phone", False)], *[[]] * 20]
    assert collect_spans(3) == [
        [(9, 17, "phone", False)],
        [(12, 20, "phone", False)],
        *[[]] * 20,
    ]


def test_invalid_values_are_not_redacted_even_in_trusted_context(spark):
    seed_texts = [f"Host 10.0.0.{octet}" for octet in range(30)]
    docs_df = documents(
        spark,
        [
            "Host 300.100.100.1",
            "Host 4111 1111 1111 1112",
            "Host db-07.lan",
            *seed_texts,
        ],
    )
    redacted = [row.text for row in pii.redact(docs_df).orderBy("doc_id").take(3)]
    assert redacted == ["Host 300.100.100.1", "Host 4111 1111 1111 1112", "Host [IP]"]


def test_adjacent_numbers_are_each_detected_once(spark):
    expected_spans = {
        "+1 (202) 555-0143 10.20.30.40": [
            (0, 17, "phone", False),
            (18, 29, "ip", True),
        ],
        "4111111111111112 4111111111111111": [(17, 33, "card", False)],
        "4111-1111-1111-1111 2031 123": [(0, 19, "card", False)],
        "+1 202 555 0143 or 4111111111111111": [
            (0, 15, "phone", True),
            (19, 35, "card", True),
        ],
        "2016 2017 2018 2019 2020 2021": [],
    }
    actual = (
        pii.find_pii_spans(documents(spark, expected_spans)).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.spans)) for row in actual] == list(
        expected_spans.values()
    )


def test_bootstraps_from_credential_assignments_and_known_identifiers(large_cluster):
    # These API keys are fake and grant no access.
    api_keys = [f"made-up-key-{n:06}" for n in range(9)]
    customer_ids = [f"K-{n:06}" for n in range(9)]
    redactions = {
        **{f'API_KEY = "{key}"': 'API_KEY = "[SECRET]"' for key in api_keys[:-1]},
        **{f"Bearer {key}": "Bearer [SECRET]" for key in api_keys},
        **{f"Customer {customer_id}": "Customer [ID]" for customer_id in customer_ids},
        **{
            text: text
            for text in (
                "token = lexer2.next",
                "commit 0123456789abcdef0123",
                "Shelf K-999999",
            )
        },
    }
    known_df = make_df(
        large_cluster,
        "value string",
        [(value,) for value in [*customer_ids[:-1], customer_ids[0], None, "Shelf"]],
    )
    redacted_df = pii.redact(
        documents(large_cluster, redactions), iterations=1, known=known_df
    )
    assert_same_rows(
        redacted_df.select("doc_id", "text"), list(enumerate(redactions.values()))
    )


def test_redact_changes_only_pii_spans(large_cluster):
    redactions = {
        "😀 a@b.example,\ufeff10.1.2.3\ufeff!": "😀 [EMAIL],\ufeff[IP]\ufeff!",
        "root@10.0.0.1 twice": "[EMAIL] twice",
        "4111 1111 1111 1111": "[CARD]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = [(doc_id, text, None) for text in redactions for doc_id in (None, 1, 1)]
    docs_df = add_conflicting_columns(documents(large_cluster, rows))
    redacted_df = pii.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(redacted_df))
    expected = [(doc_id, redactions[text], "my spans") for doc_id, text, _ in rows]
    assert_same_rows(redacted_df.select("doc_id", "text", "spans"), expected)


def test_empty_input_returns_no_rows(spark):
    assert pii.find_pii_spans(documents(spark, [])).collect() == []
