"""FIFO allocation of available stock to pending orders in incoming chunks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, least, lit

from tallyhouse.ingest.upsert import get_latest_chunk_orders
from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.operators.ordering import OrderedRows
from tallyhouse.sources.scratch import materialize


def allocate_stock_to_orders(
    chunks: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute ``allocated``, ``backordered`` and ``stock_left`` for each new order of a known product.

    Uses each order's version from its latest chunk, and only if the quantity is positive. Orders are filled by
    timestamp and ID, with null timestamps last. Null or negative stock is treated as zero. The running total
    for a high-volume product can span multiple tasks.
    """
    new_orders = get_latest_chunk_orders(chunks).join(
        BloomFilter(chunks, "order_id").maybe(orders), "order_id", "anti"
    )
    inventory = products.select("product_id", greatest("stock", lit(0)).alias("stock"))
    pending = join_dimension(
        new_orders.filter("quantity > 0"),
        inventory,
        "product_id",
        hot_keys=HotKeys(chunks, "product_id"),
    )
    pending = materialize(
        pending.drop("customer_id", "source_chunk").withColumn(
            "undated", isnull("order_date")
        )
    )
    fifo_orders = OrderedRows(
        pending, ["undated", "order_date", "order_id"], per=["product_id"]
    )

    balance = col("stock") - col("demand")
    backordered = least(greatest(-balance, lit(0)), col("quantity")).cast("int")
    return fifo_orders.scan(sums={"demand": "quantity"}).select(
        "order_id",
        "product_id",
        "quantity",
        (col("quantity") - backordered).alias("allocated"),
        backordered.alias("backordered"),
        greatest(balance, lit(0)).alias("stock_left"),
    )
