"""Dry-run preview of how pending chunks would change the stored orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lag, struct, when

from tallyhouse.ingest.chunks import conform_chunks
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.sources.schemas import ORDERS, conform_to_schema


def order_chunk_preview(orders: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count rejected rows, duplicate rows, and new, corrected and resent orders per chunk.

    Each chunk is compared with the state of the orders after all earlier chunks. The five counts sum to
    ``delivered_rows``. Duplicates are aggregated first, so an order's window has at most one row per chunk.
    """
    conformed = conform_chunks(chunks)
    incoming = conformed.groupBy(*conformed.columns).agg(count("*").alias("copies"))
    candidate_orders = BloomFilter(chunks, "order_id").maybe(
        conform_to_schema(orders, ORDERS)
    )
    existing = candidate_orders.distinct()
    current_row = struct(*ORDERS.names)
    previous_row = lag(current_row).over(
        Window.partitionBy("order_id", "reject_reason").orderBy("chunk_no")
    )
    is_valid = isnull("reject_reason")
    change_type = (
        when(previous_row.isNull(), "new")
        .when(previous_row == current_row, "resent")
        .otherwise("corrected")
    )
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .withColumn("effect", when(is_valid, change_type))
        .filter("chunk_no IS NOT NULL")
        .groupBy("chunk_no")
        .agg(
            F.sum("copies").alias("delivered_rows"),
            F.sum(when(is_valid, 0).otherwise(col("copies"))).alias("rejected_rows"),
            F.sum(when(is_valid, col("copies") - 1).otherwise(0)).alias(
                "repeated_rows"
            ),
            *(
                count_if(col("effect") == name).alias(f"{name}_orders")
                for name in ("new", "corrected", "resent")
            ),
        )
    )
