"""Column expressions shared by the operators, mainly for reading and identifying documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def row_key() -> Column:
    """Return a ``key`` for joining results back to input rows, even when ids are null or duplicated."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("key")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row rather than once per array element."""
    return transform(array(value), func)[0]
