"""Test the language model against textbook modified Kneser-Ney, and the quality rules against reference counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import language_model, quality, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    read_texts_by_id,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_perplexity(training_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(sample: str) -> list[tuple]:
        symbols = ["<s>"] * (order - 1) + list(sample.encode()) + ["</s>"]
        return [
            tuple(symbols[end - order : end]) for end in range(order, len(symbols) + 1)
        ]

    raw_counts = Counter(
        ngram[start:]
        for sample in training_texts
        for ngram in extract_ngrams(sample)
        for start in range(order)
    )
    continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
    counts_by_context = defaultdict(dict)
    for ngram, count in raw_counts.items():
        counts_by_context[ngram[:-1]][ngram[-1]] = (
            count
            if len(ngram) == order or ngram[0] == "<s>"
            else continuation_counts[ngram]
        )

    def estimate_discounts(length: int) -> list[float]:
        n = Counter(
            c
            for context, counts in counts_by_context.items()
            if len(context) == length - 1
            for c in counts.values()
        )
        if n[1] and n[2] and n[3]:
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(0 < value < k for k, value in enumerate(estimates, 1)):
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    discounts_by_length = {
        length: estimate_discounts(length) for length in range(1, order + 1)
    }

    def compute_probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / 256
        counts = counts_by_context.get(ngram[:-1])
        discounts = discounts_by_length[len(ngram)]
        if not counts:
            return compute_probability(ngram[1:])
        ngram_count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + backoff_mass * compute_probability(ngram[1:])
        ) / sum(counts.values())

    return math.exp(
        -sum(math.log(compute_probability(ngram)) for ngram in extract_ngrams(text))
        / len(extract_ngrams(text))
    )


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


@pytest.mark.parametrize(
    ("order", "resident"), [(1, 10**6), (4, 10**6), (4, 300), (7, 0)]
)
def test_perplexities_match_reference_for_any_resident_entry_limit(
    spark, order, resident
):
    rng = random.Random(1)
    training_rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 8)
    ] + [(16, "ab", None)]
    unseen_rows = [
        (20, generate_text(rng, 30), "en"),
        (21, generate_text(rng, 9, "ru"), "de"),
        (22, "", "en"),
        (23, "abc", "new"),
    ]
    model = language_model.train_ngram_model(documents(spark, training_rows), order)
    scored_df = language_model.compute_perplexities(
        documents(spark, training_rows[-3:] + unseen_rows * 2), model, order, resident
    )
    expected = {
        doc_id: reference_perplexity(
            [row[1] for row in training_rows if row[2] == lang], text, order
        )
        for doc_id, text, lang in training_rows[-3:] + unseen_rows
    }
    assert dict(
        collect_rows(scored_df.select("key.doc_id", "perplexity"))
    ) == pytest.approx(expected, rel=1e-4)


def test_edge_case_metrics_match_reference_and_filter_preserves_columns(large_cluster):
    rng = random.Random(2)
    repeated_passage = generate_text(rng, 15)
    boundary_texts = [
        f"{repeated_passage} {generate_text(rng, num_words)} {repeated_passage}"
        for num_words in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a\n\na\na \n \n \n<b>#\na",
        generate_text(rng, 19),
        generate_text(rng, 20),
    ]
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    rows += [(None, generate_text(rng, 50), None)] * 2 + [(3, "two", "en")]
    docs_df = add_conflicting_columns(documents(large_cluster, rows))
    assessments = quality.assess_quality(docs_df).toArrow()
    assert_same_rows(
        assessments.select(range(7)),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows],
    )
    assert [reference_quality_metrics(text)[-1] for text in boundary_texts] == [
        True,
        False,
    ]

    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "key"),
        [(row[0], "my key") for row in collect_rows(assessments) if row[7]],
    )


def test_rejects_documents_outside_per_language_perplexity_bounds(spark):
    rng = random.Random(3)
    clean_docs = [(generate_text(rng, 120, lang), lang) for lang in ["en", "ru"] * 60]
    duplicates = [clean_docs[0]] * 60
    low_quality_docs = {
        "other language": (generate_text(rng, 60, "de"), "ru"),
        "noise": (
            " ".join("".join(rng.choices("qwxzjkvbpy0123", k=6)) for _ in range(40)),
            "en",
        ),
        "markup": (generate_text(rng, 60).replace(" ", " | "), "en"),
        **{
            f"filler {n}": (" ".join("a" * length for length in range(n, 90)), "en")
            for n in range(30, 38)
        },
    }
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*low_quality_docs.values(), *clean_docs, *duplicates]
        )
    ]
    assessments = (
        quality.assess_quality(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in assessments if not row.kept] == list(
        range(len(low_quality_docs))
    )
    assert not any(row.base_failed for row in assessments)
    assert [
        row.perplexity < row.lowest_perplexity
        for row in assessments[: len(low_quality_docs)]
    ] == [False] * 3 + [True] * 8
    assert (
        assessments[len(low_quality_docs)].highest_perplexity
        > 1.5 * assessments[len(low_quality_docs) + 1].highest_perplexity
    )


def test_duplicates_do_not_change_assessments_in_large_corpus(spark):
    rng = random.Random(20)
    rows = [(doc_id, generate_text(rng, 60), "en") for doc_id in range(30)]
    duplicates = [rows[0], (None, *rows[1][1:]), (30, *rows[2][1:])]
    filler_rows = [(doc_id, "kurz", "de") for doc_id in range(100, 40_000)]

    def collect_assessments(corpus: list[tuple]) -> set[tuple]:
        return set(
            collect_rows(
                quality.assess_quality(documents(spark, corpus)).filter("doc_id < 30")
            )
        )

    assert collect_assessments(rows + duplicates + filler_rows) == collect_assessments(
        rows
    )


def test_sample_metrics_match_reference_and_predictions_agree_with_labels(
    spark, sample_store
):
    assessments = queries.document_quality(spark, sample_store).toArrow()
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in read_texts_by_id(sample_store).items()
    ]
    assert_same_rows(assessments.select(range(7)), expected)
    predictions = {
        row["doc_id"]: row["kept"]
        for row in assessments.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row
        for row in read_table_rows(sample_store, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.95 * len(labels)


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(documents(spark, [])).collect() == []
