"""Streaming jobs that emit individual orders exactly once."""

from datetime import timedelta
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.membership import BloomFilter
from tallyhouse.plans.lines import join_registration
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.schemas import CUSTOMERS, ORDERS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import AppendOnlyTable
from tallyhouse.streaming.base import StreamJob

_REGISTRATIONS_SCHEMA = "customer_id long, registration_date timestamp_ntz"
_PENDING_ORDERS_SCHEMA = "order_id long, customer_id long, order_date timestamp_ntz"
_MATCHED_ORDERS_SCHEMA = "order_id long, customer_id long, registration_date timestamp_ntz, order_date timestamp_ntz"


def _append_new_orders(
    table: AppendOnlyTable, batch_id: int, orders: DataFrame
) -> None:
    """Append the distinct ``orders`` not already in the table, which also serves as the deduplication state."""
    new_orders = orders.distinct()
    if table.versions():
        new_orders = new_orders.join(
            BloomFilter(orders, "order_id").maybe(table.read()), "order_id", "anti"
        )
    table.append(batch_id, new_orders)


class OrderIngest(StreamJob):
    """Ingest orders into a Parquet dataset, dropping duplicates no matter how late they arrive."""

    def __init__(self, raw: RawFolder, folder: str, **options):
        super().__init__(raw, folder, **options)
        self.orders = AppendOnlyTable(self.spark, join(folder, "orders"), ORDERS)

    def read(self) -> DataFrame:
        return self.orders.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        _append_new_orders(self.orders, batch_id, batch_df)


class SignupOrders(StreamJob):
    """Find orders placed within ``days`` of registration, regardless of which record arrives first.

    A stream-stream join without a watermark would keep every order in state indefinitely. Customers
    register only once, so an order can be resolved as soon as its customer is known. Only orders with
    unknown customers are buffered as pending, and only new registrations are joined against them.
    """

    def __init__(self, raw: RawFolder, folder: str, days: int = 7, **options):
        super().__init__(raw, folder, **options)
        self._period = timedelta(days)
        self.registrations = AppendOnlyTable(
            self.spark, join(folder, "registrations"), _REGISTRATIONS_SCHEMA
        )
        self.waiting = AppendOnlyTable(
            self.spark, join(folder, "waiting"), _PENDING_ORDERS_SCHEMA
        )
        self.matches = AppendOnlyTable(
            self.spark, join(folder, "matches"), _MATCHED_ORDERS_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.matches.read()

    def _stream(self) -> DataFrame:
        orders = (
            self._arriving("orders", ORDERS)
            .select("order_id", "customer_id", "order_date")
            .dropna()
        )
        customers = self._arriving("customers", CUSTOMERS).select(
            "customer_id", "registration_date"
        )
        return orders.unionByName(customers, allowMissingColumns=True)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.registrations.append(batch_id, batch_df.filter("order_id IS NULL"))
        new_customers = self.registrations.read(batch_id)
        orders = batch_df.filter("order_id IS NOT NULL").drop("registration_date")
        candidate_customers = BloomFilter(orders, "customer_id").maybe(
            self.registrations.read()
        )
        joined_orders = join_registration(
            orders, materialize(candidate_customers), "left"
        )
        if self.waiting.versions():
            pending_orders = BloomFilter(new_customers, "customer_id").maybe(
                self.waiting.read()
            )
            joined_orders = joined_orders.unionByName(
                join_registration(pending_orders, new_customers, "inner")
            )

        order_date = col("order_date")
        registration_date = col("registration_date")
        in_signup_period = (order_date >= registration_date) & (
            order_date - registration_date < lit(self._period)
        )
        matched_or_pending = materialize(
            joined_orders.filter(in_signup_period | ~col("known_customer"))
        )
        _append_new_orders(
            self.matches, batch_id, matched_or_pending.filter("known_customer")
        )
        self.waiting.append(
            batch_id, matched_or_pending.filter("NOT known_customer").distinct()
        )
