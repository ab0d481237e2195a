"""Incremental refresh of the daily sales report by category."""

from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tallyhouse.ingest.append import quarantine_rejects
from tallyhouse.ingest.upsert import (
    ORDER_VERSION_SCHEMA,
    compute_order_changes,
    to_base_versions,
)
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.plans.lines import build_priced_lines
from tallyhouse.plans.sales import format_daily_sales
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import (
    AppendOnlyTable,
    PartitionOverwriteTable,
    partition_by_month,
)

_CHANGES_SCHEMA = StructType(list(ORDER_VERSION_SCHEMA)).add("sign", "integer")

# Each sum is stored with its count of non-null values. This distinguishes a sum of 0 from a sum whose
# values have all been retracted, which must revert to null.
_MEASURES = ("orders", "cents", "with_cents", "quantity", "with_quantity")
_TOTALS_SCHEMA = "order_day date, category string, " + ", ".join(
    f"{name} long" for name in _MEASURES
)


class DailySalesReport:
    """A materialized daily report over ``orders`` and all subsequent chunks, counting each order once.

    A refresh first writes the order versions to insert and retract to a changelog, then applies
    the resulting deltas to the affected month partitions. The base orders are neither copied nor
    shuffled: they are only scanned for the versions that the chunks supersede.

    Retractions are valued at catalogue prices, so use a new ``folder`` if ``orders`` or
    ``products`` change.
    """

    def __init__(self, orders: DataFrame, products: DataFrame, folder: str):
        spark = orders.sparkSession
        self._originals = to_base_versions(orders)
        self._products = products
        self._folder = folder
        self.changes = AppendOnlyTable(spark, join(folder, "changes"), _CHANGES_SCHEMA)
        self.totals = PartitionOverwriteTable(
            spark,
            join(folder, "totals"),
            _TOTALS_SCHEMA,
            partition_by_month("order_day"),
        )

    def build(self) -> None:
        """Write the initial report from the base orders if it does not exist yet."""
        if not self.totals.has(0):
            inserts = self._originals.distinct().withColumn("sign", lit(1))
            self.totals.replace(
                0, _aggregate_totals(self._differences(inserts, self._originals))
            )

    def refresh(self, chunks: DataFrame) -> None:
        """Apply ``chunks``, along with any changes that an interrupted run logged but did not apply."""
        self.build()
        quarantine_rejects(chunks, self._folder)
        existing_versions = self._originals.unionByName(
            self.changes.read().filter("sign > 0").drop("sign")
        )
        changes = compute_order_changes(
            BloomFilter(chunks, "order_id").maybe(existing_versions), chunks
        )
        self.changes.append(max(self.changes.versions(), default=0) + 1, changes)
        for version in sorted(
            set(self.changes.versions()) - set(self.totals.versions())
        ):
            pending = self.changes.read(version)
            self.totals.merge(
                version,
                materialize(_aggregate_totals(self._differences(pending, pending))),
                _apply_deltas,
            )

    def read(self) -> DataFrame:
        """Return the report as of the last refresh."""
        sums = {
            name: when(col(f"with_{name}") > 0, col(name))
            for name in ("cents", "quantity")
        }
        return format_daily_sales(self.totals.read().withColumns(sums))

    def _differences(self, changes: DataFrame, stored_orders: DataFrame) -> DataFrame:
        sign = col("sign").cast("long")
        return build_priced_lines(
            changes, self._products, stored_orders=stored_orders
        ).select(
            "order_day",
            "category",
            sign.alias("orders"),
            (sign * col("cents")).alias("cents"),
            when(col("cents").isNotNull(), sign).alias("with_cents"),
            (sign * col("quantity")).alias("quantity"),
            when(col("quantity").isNotNull(), sign).alias("with_quantity"),
        )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("order_day", "category").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )


def _apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    return _aggregate_totals(stored.unionByName(deltas)).filter("orders > 0")
