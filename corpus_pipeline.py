"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the raw table directory.
All but the last preserve the input schema and keep ``n_chars`` in sync with the text. See each stage's
underlying operator for how it handles nulls, duplicate rows and other edge cases.
"""

import argparse
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit, struct

from tallyhouse.llm import jaccard, packing, pii, quality, substrings
from tallyhouse.llm.queries import document_pieces, read_table
from tallyhouse.session import get_or_create_session
from tallyhouse.sources import folders
from tallyhouse.sources.scratch import resolve_output_folder, scratch_scope
from tallyhouse.sources.sinks import publish


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and fall within their language's perplexity range."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return jaccard.deduplicate_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop any document that loses all its words as a result."""
    other_columns = struct("*").withField("text", lit("")).alias("row")
    deduped = substrings.remove_repeats(docs.select("doc_id", "text", other_columns))
    retained = deduped.filter("n_removed = 0 OR n_removed < n_words")
    return _recompute_n_chars(
        retained.select(col("row").withField("text", col("text")).alias("row")).select(
            "row.*"
        )
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``."""
    return _recompute_n_chars(pii.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document pieces into sequences, returning each piece with its token IDs and position."""
    return packing.pack(document_pieces(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table. Each writes a Parquet dataset that the next one reads.

    Datasets are written under ``output``, or to a new shared folder by default. With ``resume``, stage outputs
    completed by an interrupted run are reused as is. That run must have had the same input documents.
    """
    output = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = join(output, f"{stage_number}_{name}")
        resume = resume and folders.exists(spark, path)
        if not resume:
            with scratch_scope(spark):
                publish(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where the stages write their datasets")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run finished",
    )
    args = parser.parse_args()
    packed = run(
        get_or_create_session("tallyhouse corpus pipeline"),
        args.folder,
        args.output,
        args.resume,
    )
    totals = count_distinct("doc_id"), count_distinct("sequence_id"), F.sum("length")
    packed.agg(*totals).toDF("documents", "sequences", "tokens").show()


if __name__ == "__main__":
    main()
