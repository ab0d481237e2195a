"""Test language identification accuracy on held-out documents."""

import random
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from tallyhouse.llm import language_id, queries
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    write_table,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(16)
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 40)
    ]
    return language_id.train_dictionaries(
        documents(
            spark, rows + [(None, "no label", None), (1, None, "xx"), (2, "123", "yy")]
        )
    )


def test_sample_held_out_accuracy(spark, sample_store):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_store, "documents")
    }
    predictions = queries.document_languages(spark, sample_store).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, sample_store, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs_df = queries.read_table(spark, sample_store, "documents")
    relabeled_df = docs_df.withColumn(
        "lang", when(is_held_out, "zz").otherwise(col("lang"))
    ).orderBy(F.hash("doc_id"))
    predictions_df = queries.document_languages(
        spark, write_table(tmp_path, "documents", relabeled_df)
    )
    assert_same_rows(predictions_df, queries.document_languages(spark, sample_store))


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    rng = random.Random(17)
    assert list(dictionaries) == ["de", "en", "ru"]
    expected = {
        f"{generate_text(rng, 2000)} {generate_text(rng, 200_000, 'de')}": ("de", "de"),
        generate_text(rng, 30, "ru").upper(): ("ru", "ru"),
        "日本語のテキスト": ("de", "und"),
        **dict.fromkeys([None, "", "12 + 3 😀"], ("und", "und")),
    }
    rows = [(doc_id, text, "en") for text in expected for doc_id in (None, 1, 1)]
    predictions_df = language_id.identify_languages(
        add_conflicting_columns(documents(spark, rows)), dictionaries
    )
    assert_same_rows(
        predictions_df.drop("margin"),
        [(doc_id, *expected[text]) for doc_id, text, _ in rows],
    )


def test_handles_single_language_no_dictionaries_and_empty_input(spark, dictionaries):
    docs_df = documents(spark, [generate_text(random.Random(18), 60)])
    assert (
        language_id.identify_languages(docs_df, {"en": dictionaries["en"]})
        .first()
        .language
        == "en"
    )
    assert language_id.identify_languages(
        docs_df, language_id.train_dictionaries(documents(spark, []))
    ).first() == (0, "und", 0.0, "und")
    assert (
        language_id.identify_languages(documents(spark, []), dictionaries).collect()
        == []
    )
