"""Test seed-and-extend substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.substrings import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_texts_by_id,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_deduplicated_words(
    texts: list[str | None], window: int = 35
) -> list[list[str]]:
    tokenized = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    repeat_starts = [
        [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        for ngrams in ngrams_by_doc
    ]
    removed_by_doc = [
        {start + offset for start in starts for offset in range(window)}
        for starts in repeat_starts
    ]
    return [
        [word for i, word in enumerate(words) if i not in removed]
        for words, removed in zip(tokenized, removed_by_doc)
    ]


def assert_dedup_matches_reference(spark, texts, **options):
    actual = (
        remove_repeats(documents(spark, texts), **options).orderBy("doc_id").collect()
    )
    expected = reference_deduplicated_words(texts, options.get("window", 35))
    assert [split_words(row.text) for row in actual] == expected
    assert [row.n_words - row.n_removed for row in actual] == [
        len(words) for words in expected
    ]


def test_repeated_passages_matches_reference_on_sample(spark, sample_store):
    texts = read_texts_by_id(sample_store)
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(deduped_words),
            sha256(" ".join(deduped_words).encode()).hexdigest(),
        )
        for (doc_id, text), deduped_words in zip(
            texts.items(), reference_deduplicated_words(list(texts.values()))
        )
    ]
    assert_same_rows(
        queries.repeated_passages(spark, sample_store).drop("n_repeats"), expected
    )


@pytest.mark.parametrize("group_size", [2, 256])
def test_deduplicates_shared_passages_and_near_duplicates_with_and_without_group_splitting(
    large_cluster, group_size
):
    rng = random.Random(6)
    passages = [
        generate_text(rng, num_words) for num_words in (20, 34, 35, 36, 90, 200)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 9))}\n{apply_random_edits(rng, rng.choice(passages), rng.randint(0, 3))} end"
        for _ in range(200)
    ]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:40]] + [
        "a b c " * 12,
        "d " * 35,
        "e " * 36,
    ]
    assert_dedup_matches_reference(
        large_cluster, texts + EDGE_CASE_TEXTS, group_size=group_size
    )


@pytest.mark.parametrize(("window", "group_size"), [(1, 256), (9, 5), (14, 10_000)])
def test_handles_two_word_vocabulary_where_every_anchor_is_frequent(
    spark, window, group_size
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", k=rng.randint(0, 2 * window))) for _ in range(60)
    ] + ["c"]
    assert_dedup_matches_reference(spark, texts, window=window, group_size=group_size)


def test_preserves_whitespace_extra_columns_and_null_or_duplicate_ids(spark):
    rows = [
        (1, " keep\tthis\nx y z\n\nand  this ", None),
        (None, "x y z", "en"),
        (None, " untouched \n", "en"),
        (2, "p q r", "en"),
        (2, "p q r", "en"),
        (2, None, "en"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    deduped_df = remove_repeats(docs_df, window=3)
    assert deduped_df.columns == docs_df.columns
    full_span = [{"start": 0, "end": 3}]
    middle_span = [{"start": 2, "end": 5}]
    expected = [
        (1, "keep\tthis\nand  this", middle_span),
        (None, " untouched \n", []),
        (2, None, []),
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "repeats"),
        expected + [(doc_id, "", full_span) for doc_id in (None, 2, 2)],
    )
    assert set(collect_rows(deduped_df.select("key", "row", "spans"))) == {
        ("my key", "my row", "my spans")
    }


def test_handles_text_longer_than_one_slice(spark):
    long_text = generate_text(random.Random(7), 250_000)
    assert_dedup_matches_reference(
        spark, [long_text, " ".join(long_text.split()[-50:])]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
