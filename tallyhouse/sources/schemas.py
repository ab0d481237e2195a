"""Schemas of the raw tables. Timestamps have microsecond precision and no time zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

ORDERS = (
    StructType()
    .add("order_id", "long")
    .add("customer_id", "long")
    .add("product_id", "long")
    .add("quantity", "integer")
    .add("order_date", "timestamp_ntz")
)

CUSTOMERS = (
    StructType()
    .add("customer_id", "long")
    .add("name", "string")
    .add("email", "string")
    .add("age", "long")
    .add("city", "string")
    .add("country", "string")
    .add("registration_date", "timestamp_ntz")
)

PRODUCTS = (
    StructType()
    .add("product_id", "long")
    .add("product_name", "string")
    .add("category", "string")
    .add("price", "double")
    .add("stock", "long")
    .add("rating", "double")
)

ORDER_CHUNKS = (
    StructType()
    .add("order_id", "long")
    .add("customer_id", "long")
    .add("product_id", "long")
    .add("quantity", "long")
    .add("order_epoch", "long")
    .add("chunk_no", "integer")
)

ORDER_RETURNS = (
    StructType()
    .add("return_id", "long")
    .add("order_id", "long")
    .add("quantity", "integer")
    .add("return_date", "timestamp_ntz")
)

WORD_LISTS = (
    StructType().add("term_id", "long").add("kind", "string").add("term", "string")
)


def require_columns(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing the ``schema`` columns it is missing."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{source_name}: missing required columns {', '.join(missing)}"
        )
    return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the ``schema`` columns in order and cast them to their declared types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))
