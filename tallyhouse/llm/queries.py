"""Queries that run each operator on a full input table and return compact results for easy comparison.

The folder contains ``documents``, ``embeddings`` and ``pages`` as Parquet files or datasets named ``NAME.parquet``.
"""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.llm import (
    bpe,
    language_id,
    licenses,
    packing,
    pii,
    quality,
    search,
    substrings,
    tokens,
    warc,
)
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.sources.scratch import resolve_output_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word metrics, perplexity, and whether it passes the quality filter."""
    return quality.assess_quality(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its seed spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_seeds(kind: str) -> Column:
        return (
            size(F.filter(seeds, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    seeds = F.filter("spans", lambda span: span["seed"])
    return pii.find_pii_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_seeds, pii.SEED_FORMATS),
        sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(seeds)).cast("bigint").alias("n_discovered"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base phrase positions, licence labels and restriction ``score``."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*licenses.BASE_PHRASES)
    )
    return licenses.scan(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("bigint").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(licenses.get_license_labels(base_notices), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return substrings.remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        size("repeats").cast("bigint").alias("n_repeats"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and its connected component of near-duplicates."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


def packed_sequences(
    spark: SparkSession, folder: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its position in a training sequence."""
    pieces = document_pieces(read_table(spark, folder, "documents"), vocabulary_dir)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_pieces(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Tokenize documents with the word vocabulary and split them into pieces that each fit in a sequence."""
    encoded = tokens.tokenize(
        docs,
        tokens.resolve_vocabulary_path(WORD_VOCABULARY, vocabulary_dir),
        by_word=True,
    )
    return packing.split_into_pieces(encoded)


def byte_pair_round_trip(
    spark: SparkSession, folder: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    ranks_path = tokens.resolve_vocabulary_path(BYTE_VOCABULARY, vocabulary_dir)
    return bpe.encode(
        read_table(spark, folder, "documents"), ranks_path, round_trip=True
    ).select(
        "doc_id",
        integer_divide(length("ids"), tokens.ID_TYPE.itemsize).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(
    spark: SparkSession, folder: str, query_stride: int = 100, k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest other vectors for each embedding whose id is divisible by ``query_stride``."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize_embedding(col("embedding")).alias("vector")
    )
    return search.top_k(vectors.filter(col("vec_id") % query_stride == 0), vectors, k)


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and index them."""
    archive_dir = join(resolve_output_folder(spark, output), "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on all but the 20% of documents marked ``held_out``.

    ``score`` is the margin over the second-best language, and ``rejected`` flags margins too small to be reliable.
    """
    docs = read_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    return language_id.identify_languages(
        docs, language_id.train_dictionaries(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") == language_id.UNDETERMINED).alias("rejected"),
    )
