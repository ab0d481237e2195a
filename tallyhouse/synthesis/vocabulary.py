"""Vocabulary for sampling synthetic names, locations and email domains."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    initcap,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.operators.spans import generate_sequential_ids

TERM_KINDS = ("first_name", "last_name", "city", "country", "mail_domain", "word")

_SYNTHETIC_TERM_COUNTS = {
    "first_name": 700,
    "last_name": 1000,
    "city": 2000,
    "country": 200,
    "mail_domain": 3,
    "word": 1000,
}
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


class Vocabulary:
    """Lookup table of ``term_id``, ``kind`` and ``term``. Its size is independent of the dataset size."""

    def __init__(self, word_lists: DataFrame):
        self._terms = word_lists.filter(col("kind").isin(*TERM_KINDS))
        self._sizes = dict(self._terms.groupBy("kind").count().collect())

    def pick(self, df: DataFrame, rng: KeyedRandom, *kinds: str) -> DataFrame:
        """Add one column per kind, sampled uniformly from the terms of that kind."""
        term_number = row_number().over(Window.partitionBy("kind").orderBy("term_id"))
        terms_df = self._terms.select(
            _encode_term_key(term_number, col("kind")).alias("slot"), "term"
        )
        result_df = df
        for kind in kinds:
            if kind not in self._sizes:
                raise ValueError(f"the word list has no term of kind {kind!r}")
            join_key = _encode_term_key(
                rng.integer(kind, 1, self._sizes[kind]), lit(kind)
            ).alias("slot")
            result_df = join_dimension(
                result_df.select("*", join_key),
                terms_df,
                "slot",
                "left",
                HotKeys(df.select(join_key), "slot"),
            )
            result_df = result_df.drop("slot").withColumnRenamed("term", kind)
        return result_df


def make_word_lists(spark: SparkSession, seed: int) -> DataFrame:
    """Generate word lists from random syllables, so that synthesis needs no input data."""
    term_counts = map_from_arrays(
        lit(list(_SYNTHETIC_TERM_COUNTS)), lit(list(_SYNTHETIC_TERM_COUNTS.values()))
    )
    numbers_df = generate_sequential_ids(
        spark, max(_SYNTHETIC_TERM_COUNTS.values()), "number"
    )
    rng = KeyedRandom(seed, "kind", "number")
    stem = concat(
        *(rng.choice(f"syllable/{position}", _SYLLABLES) for position in range(3))
    )
    term = when(col("kind") == "mail_domain", concat(stem, lit(".example"))).otherwise(
        initcap(stem)
    )
    return (
        numbers_df.select("number", explode(term_counts).alias("kind", "size"))
        .filter("number <= size")
        .select(
            _encode_term_key(col("number"), col("kind")).alias("term_id"),
            "kind",
            term.alias("term"),
        )
    )


def _encode_term_key(term_number: Column, kind: Column) -> Column:
    """Encode ``term_number`` and ``kind`` as a single key, so that all kinds can share one lookup table."""
    return term_number * len(TERM_KINDS) + array_position(lit(list(TERM_KINDS)), kind)
