"""Order lines: orders enriched with catalogue prices, the shared input for all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.dates import day_of, format_year_month, month_of
from tallyhouse.functions.numbers import to_cents
from tallyhouse.operators.blocks import Derivation
from tallyhouse.operators.joins import HotKeys, join_dimension
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.sources.scratch import materialize

_PERIODS = {"order_day": day_of, "month": month_of}


def build_priced_lines(
    orders: DataFrame,
    products: DataFrame,
    how: str = "inner",
    stored_orders: DataFrame | None = None,
) -> DataFrame:
    """Add ``category``, ``price``, the revenue in ``cents``, ``order_day`` and ``month`` to orders.

    Orders of unknown products are dropped unless ``how`` is ``"left"``, which keeps them with a null
    ``known_product``. If ``orders`` is a stream or the result of a shuffle, pass ``stored_orders``
    to use for hot key detection instead.
    """
    catalogue = products.select(
        "product_id", "category", "price", lit(True).alias("known_product")
    )
    hot_keys = HotKeys(orders if stored_orders is None else stored_orders, "product_id")
    period_cols = {
        name: period_fn("order_date") for name, period_fn in _PERIODS.items()
    }
    return join_dimension(orders, catalogue, "product_id", how, hot_keys).withColumns(
        {"cents": _compute_revenue_cents(), **period_cols}
    )


def aggregate_sales_by_period(
    orders: DataFrame, products: DataFrame, period: str, *product_keys: str
) -> DataFrame:
    """Sum ``cents`` and ``quantity`` by ``period`` ("order_day" or "month") and the given catalogue columns.

    If the catalogue is too large to broadcast, monthly quantities are pre-aggregated per product before the
    join. Only the aggregates are shuffled, so best sellers cause no skew. Daily pre-aggregation would
    barely reduce the row count, so at that grain a single salted join shuffles less data.
    """
    sales = orders.select(
        "product_id", _PERIODS[period]("order_date").alias(period), "quantity"
    )
    catalogue = products.select(*dict.fromkeys(["product_id", "price", *product_keys]))
    if period == "month" and not fits_broadcast(catalogue):
        monthly_units = sales.groupBy("product_id", period).agg(
            F.sum("quantity").alias("quantity")
        )
        priced_sales = monthly_units.join(catalogue, "product_id")
    else:
        priced_sales = join_dimension(sales, catalogue, "product_id")
    return aggregate_sales(
        priced_sales.withColumn("cents", _compute_revenue_cents()),
        period,
        *product_keys
    )


def filter_catalogued_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return orders whose product is in the catalogue, without adding prices."""
    return build_catalogue_filter(orders, products)(orders)


def build_catalogue_filter(orders: DataFrame, products: DataFrame) -> Derivation:
    """Build a function that filters ``orders``, or any subset of it, to rows with a catalogued product.

    If the catalogue is too large to broadcast, the unmatched product IDs may still fit in a broadcast
    anti join. Orders are shuffled only if neither can be broadcast.
    """
    catalogue = products.select("product_id")
    if not fits_broadcast(catalogue) and fits_broadcast(catalogue, row_count=1):
        unmatched_ids = materialize(
            orders.select("product_id").distinct().join(catalogue, "product_id", "anti")
        )
        if fits_broadcast(unmatched_ids):
            return lambda df: df.filter("product_id IS NOT NULL").join(
                broadcast(unmatched_ids), "product_id", "anti"
            )
    return lambda df: join_dimension(df, catalogue, "product_id")


def join_registration(
    orders: DataFrame,
    customers: DataFrame,
    how: str,
    stored_orders: DataFrame | None = None,
) -> DataFrame:
    """Add the customer's ``registration_date`` and a ``known_customer`` flag to orders."""
    registrations = customers.select(
        "customer_id", "registration_date", lit(True).alias("known_customer")
    )
    hot_keys = HotKeys(
        orders if stored_orders is None else stored_orders, "customer_id"
    )
    return join_dimension(orders, registrations, "customer_id", how, hot_keys).fillna(
        {"known_customer": False}
    )


def aggregate_sales(lines: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum ``cents`` and ``quantity`` by ``keys``, preserving column names so the result can be re-aggregated."""
    return lines.groupBy(*keys).agg(
        F.sum("cents").alias("cents"), F.sum("quantity").alias("quantity")
    )


def unpivot_customer_and_product(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot the ID columns into ``entity`` ('customer' or 'product') and ``entity_id``, dropping null IDs."""
    entity_ids = df.select(
        *passthrough_cols,
        col("customer_id").alias("customer"),
        col("product_id").alias("product")
    )
    unpivoted = entity_ids.unpivot(
        list(passthrough_cols), ["customer", "product"], "entity", "entity_id"
    )
    return unpivoted.filter("entity_id IS NOT NULL")


def revenue_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return every order of a known product with its category, price, day, month and revenue."""
    return build_priced_lines(orders, products).select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "category",
        "price",
        "order_day",
        format_year_month("order_day").alias("year_month"),
        (col("quantity") * col("price")).alias("line_revenue"),
    )


def _compute_revenue_cents() -> Column:
    return col("quantity") * to_cents("price")
