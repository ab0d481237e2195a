"""Raw input tables: one Parquet file or dataset per table, located by table name."""

from dataclasses import dataclass
from functools import cached_property
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import folders, schemas

_DEFAULT_TABLE_PREFIX = "store_"


@dataclass(frozen=True)
class RawFolder:
    """The raw tables under ``folder``, each loaded lazily with its stored schema.

    The three main tables are named like ``store_orders.parquet``, or like ``orders.parquet`` if the
    products table has no prefix. Pass ``prefix`` to override this detection. A missing table or
    column raises an error on first access.
    """

    spark: SparkSession
    folder: str
    prefix: str | None = None

    def name(self, table: str) -> str:
        """Return the prefixed table name for ``"orders"``, ``"customers"`` or ``"products"``."""
        return (self._found_prefix if self.prefix is None else self.prefix) + table

    def path(self, table: str) -> str:
        """Return the Parquet path for ``"orders"``, ``"customers"`` or ``"products"``."""
        return join(self.folder, f"{self.name(table)}.parquet")

    @cached_property
    def orders(self) -> DataFrame:
        """One row per single-product order. Rows with the same ``order_id`` are duplicates."""
        return self._open(self.path("orders"), schemas.ORDERS)

    @cached_property
    def customers(self) -> DataFrame:
        """One row per ``customer_id``."""
        return self._open(self.path("customers"), schemas.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        """One row per ``product_id``. Prices have no fractional cents."""
        return self._open(self.path("products"), schemas.PRODUCTS)

    @cached_property
    def order_chunks(self) -> DataFrame:
        """Numbered batches of orders that have not yet been cast to the orders schema."""
        return self._open(
            join(self.folder, "order_chunks.parquet"), schemas.ORDER_CHUNKS
        )

    @cached_property
    def returns(self) -> DataFrame:
        """One row per return. Rows with the same ``return_id`` are duplicates."""
        return self._open(
            join(self.folder, "order_returns.parquet"), schemas.ORDER_RETURNS
        )

    @cached_property
    def word_lists(self) -> DataFrame:
        """The vocabulary used to generate synthetic names and locations."""
        return self._open(join(self.folder, "word_lists.parquet"), schemas.WORD_LISTS)

    @cached_property
    def _found_prefix(self) -> str:
        for prefix in (_DEFAULT_TABLE_PREFIX, ""):
            if folders.exists(
                self.spark, join(self.folder, f"{prefix}products.parquet")
            ):
                return prefix
        return _DEFAULT_TABLE_PREFIX

    def _open(self, path: str, schema: StructType) -> DataFrame:
        if not folders.exists(self.spark, path):
            raise FileNotFoundError(f"there is no table at {path}")
        return schemas.require_columns(self.spark.read.parquet(path), schema, path)
