"""Cast incoming order chunks to the declared schema and quarantine out-of-range rows."""

from datetime import date
from posixpath import join

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.functions.dates import EPOCH, timestamp_ntz_literal, add_seconds
from tallyhouse.sources.schemas import (
    ORDER_CHUNKS,
    ORDERS,
    conform_to_schema,
    require_columns,
)
from tallyhouse.sources.sinks import publish

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_RANGE = (
    (date.min - EPOCH).days * 86_400,
    (date.max - EPOCH).days * 86_400 + 86_399,
)
_INT_RANGE = (-(2**31), 2**31 - 1)


def _reject_reason() -> Column:
    return (
        when(~col("quantity").between(*_INT_RANGE), "quantity_overflow")
        .when(~col("order_epoch").between(*_EPOCH_RANGE), "epoch_out_of_range")
        .alias("reject_reason")
    )


def conform_chunks(chunks: DataFrame) -> DataFrame:
    """Cast all chunk rows to the order schema, keeping ``chunk_no`` and adding ``reject_reason``.

    Out-of-range values become null. Quantities never wrap on overflow, and epochs are always
    interpreted as seconds, with no unit inference. Null inputs are valid.
    """
    require_columns(chunks, ORDER_CHUNKS, "order chunks")
    epoch_seconds = when(col("order_epoch").between(*_EPOCH_RANGE), col("order_epoch"))
    return chunks.select(
        "order_id",
        "customer_id",
        "product_id",
        col("quantity").try_cast("int").alias("quantity"),
        add_seconds(timestamp_ntz_literal(EPOCH), epoch_seconds).alias("order_date"),
        "chunk_no",
        _reject_reason(),
    )


def get_accepted_rows(chunks: DataFrame) -> DataFrame:
    """Return valid rows in the order schema, plus ``chunk_no``."""
    return conform_chunks(chunks).filter("reject_reason IS NULL").drop("reject_reason")


def get_rejected_rows(chunks: DataFrame) -> DataFrame:
    """Return invalid rows with their original values and a ``reject_reason``."""
    require_columns(chunks, ORDER_CHUNKS, "order chunks")
    return chunks.select(*ORDER_CHUNKS.names, _reject_reason()).filter(
        "reject_reason IS NOT NULL"
    )


def write_conformed(chunks: DataFrame, folder: str) -> None:
    """Write conformed rows to ``orders`` and rejected rows to ``quarantine`` under ``folder``."""
    publish(
        conform_to_schema(get_accepted_rows(chunks), ORDERS), join(folder, "orders")
    )
    publish(get_rejected_rows(chunks), join(folder, "quarantine"))
