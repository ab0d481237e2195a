"""Test the pipeline end to end on a corpus with injected test cases. All texts and addresses are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    write_table,
    add_conflicting_columns,
)
from tests.support import crash_before_rename_to, collect_rows


def test_pipeline_applies_all_stages_and_resumes_after_crash(spark, tmp_path):
    rng = random.Random(19)
    clean_texts = [generate_text(rng, 150) for _ in range(40)]
    shared_passage = generate_text(rng, 60)
    unique_texts = [generate_text(rng, 100) for _ in range(3)]
    injected_texts = {
        40: generate_text(rng, 80).replace(" ", "### "),
        41: clean_texts[0],
        42: apply_random_edits(rng, clean_texts[1], 1),
        43: f"{unique_texts[0]} {shared_passage}",
        44: f"{shared_passage}\n{unique_texts[1]}",
        45: shared_passage,
        46: f"{unique_texts[2]} ann@mail.example",
    }
    texts = (
        dict(enumerate(clean_texts))
        | injected_texts
        | dict(enumerate(EDGE_CASE_TEXTS, 50))
    )
    rows = [(doc_id, text, "en") for doc_id, text in texts.items()] + [
        (2, clean_texts[2], "en"),
        (None, None, None),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    input_dir = write_table(tmp_path, "documents", docs_df)
    output_dir = tmp_path / "stages"

    with crash_before_rename_to("3_substring_dedup"):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    files_before_resume = sorted((output_dir / "1_quality_rules").iterdir())
    packed_df = corpus_pipeline.run(spark, input_dir, str(output_dir), resume=True)
    assert sorted((output_dir / "1_quality_rules").iterdir()) == files_before_resume

    def read_and_validate_stage(stage: str) -> list[tuple]:
        stage_df = spark.read.parquet(str(output_dir / stage))
        assert (
            stage_df.dtypes == docs_df.dtypes
            and stage_df.filter(
                "n_chars != length(text) OR n_words != 'my n_words'"
            ).isEmpty()
        )
        return sorted(collect_rows(stage_df.select("doc_id", "text")))

    assert [
        doc_id for doc_id, _ in read_and_validate_stage("1_quality_rules")
    ] == sorted([2, *range(40), *range(41, 47)])
    assert [doc_id for doc_id, _ in read_and_validate_stage("2_jaccard_join")] == [
        *range(40),
        *range(43, 47),
    ]
    assert read_and_validate_stage("3_substring_dedup") == [
        *enumerate(clean_texts),
        (43, unique_texts[0]),
        (44, unique_texts[1]),
        (46, injected_texts[46]),
    ]
    assert read_and_validate_stage("4_pii") == [
        *enumerate(clean_texts),
        (43, unique_texts[0]),
        (44, unique_texts[1]),
        (46, f"{unique_texts[2]} [EMAIL]"),
    ]
    assert sorted(row.doc_id for row in packed_df.collect()) == [*range(40), 43, 44, 46]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_and_null_input(spark, tmp_path, name, stage):
    assert stage(spark, documents(spark, []), str(tmp_path)).collect() == []
    nulls_df = documents(spark, [(None, None, None)] * 2)
    assert stage(spark, nulls_df, str(tmp_path)).count() == (
        0 if name == "quality_rules" else 2
    )
