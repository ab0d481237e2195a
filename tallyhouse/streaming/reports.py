"""Streaming versions of the three core sales reports. Once caught up, each matches its batch version exactly."""

from posixpath import join

from pyspark.sql import DataFrame

from tallyhouse.plans.lines import aggregate_sales
from tallyhouse.plans.sales import (
    get_customer_sort_order,
    format_daily_sales,
    format_monthly_trend,
    format_top_customers,
)
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.versioned import PartitionOverwriteTable, partition_by_month
from tallyhouse.streaming.base import AggregatingJob

_DAILY_SALES_SCHEMA = (
    "order_day date, category string, daily_revenue double, units_sold long"
)
_MONTHLY_TREND_SCHEMA = "year_month string, monthly_revenue double, previous_month_revenue double, mom_growth_pct double"
_LEADERBOARD_SCHEMA = "position int, customer_id long, total_spend double"


class DailySales(AggregatingJob):
    """Maintain daily sales by category. Each batch overwrites only the month partitions with changed totals."""

    output_mode = "update"

    def __init__(self, raw: RawFolder, folder: str, **options):
        super().__init__(raw, folder, **options)
        self.report = PartitionOverwriteTable(
            self.spark,
            join(folder, "report"),
            _DAILY_SALES_SCHEMA,
            partition_by_month("order_day"),
        )

    def read(self) -> DataFrame:
        return self.report.read()

    def _stream(self) -> DataFrame:
        return format_daily_sales(
            aggregate_sales(self._lines(), "order_day", "category")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.merge(batch_id, batch_df, _upsert_totals)


def _upsert_totals(stored: DataFrame, updates: DataFrame) -> DataFrame:
    join_condition = [
        stored[key].eqNullSafe(updates[key]) for key in ("order_day", "category")
    ]
    return stored.join(updates, join_condition, "anti").unionByName(updates)


class MonthlyTrend(AggregatingJob):
    """Maintain the monthly trend. Each batch overwrites it in full, so late orders also correct subsequent growth."""

    output_mode = "complete"

    def __init__(self, raw: RawFolder, folder: str, **options):
        super().__init__(raw, folder, **options)
        self.report = PartitionOverwriteTable(
            self.spark, join(folder, "report"), _MONTHLY_TREND_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.report.read().orderBy("year_month")

    def _stream(self) -> DataFrame:
        return aggregate_sales(self._lines(), "month").drop("quantity")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.replace(batch_id, format_monthly_trend(batch_df))


class TopCustomers(AggregatingJob):
    """Maintain a leaderboard of the top ``n`` customers by total spend.

    Returns can lower a total and move any other customer up, so the state holds every customer's total.
    """

    output_mode = "complete"

    def __init__(self, raw: RawFolder, folder: str, n: int = 10, **options):
        super().__init__(raw, folder, **options)
        self._n = n
        self.board = PartitionOverwriteTable(
            self.spark, join(folder, "board"), _LEADERBOARD_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.board.read().orderBy("position")

    def _stream(self) -> DataFrame:
        totals = aggregate_sales(self._lines(), "customer_id").drop("quantity")
        # With limit(0), the optimizer would remove the aggregation along with its state.
        return totals.orderBy(*get_customer_sort_order()).limit(max(self._n, 1))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.board.replace(batch_id, format_top_customers(batch_df, self._n))
