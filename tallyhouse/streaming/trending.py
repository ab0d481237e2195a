"""Best-selling products over a sliding window that advances weekly."""

from posixpath import join

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    lit,
    spark_partition_id,
    trunc,
)

from tallyhouse.functions.dates import day_of
from tallyhouse.operators.joins import HotKeys
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.operators.sizing import choose_bounded_partition_count
from tallyhouse.sources.corrected import ChangelogTable, difference
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.versioned import AppendOnlyTable
from tallyhouse.streaming.base import StreamJob

_WEEKLY_UNITS_SCHEMA = "week date, product_id long, units_sold long"
_LEADERBOARD_SCHEMA = (
    "window_start date, position int, product_id long, units_sold long"
)

_SUMS_PER_TASK = 500_000


class TrendingProducts(StreamJob):
    """Maintain the top ``n`` products by units sold for each window of ``weeks`` weeks starting on a Monday.

    Each batch appends its units once per week and product, rather than once per overlapping window. Only the
    batch's products can enter an affected window's leaderboard, so only those are re-aggregated. If a ranked
    product has lost units, the whole window is recomputed. Only changed leaderboard rows are written.

    Rows are repartitioned before aggregation to limit the number of groups per task. Stored rows are so
    compact that aggregating a whole file split could leave one task holding many millions of groups.
    """

    def __init__(
        self, raw: RawFolder, folder: str, n: int = 10, weeks: int = 4, **options
    ):
        super().__init__(raw, folder, **options)
        self._n = n
        self._weeks = weeks
        self.weekly = AppendOnlyTable(
            self.spark, join(folder, "weekly"), _WEEKLY_UNITS_SCHEMA
        )
        self.boards = ChangelogTable(
            self.spark, join(folder, "boards"), _LEADERBOARD_SCHEMA, "window_start"
        )

    def read(self) -> DataFrame:
        return self.boards.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        week = trunc(day_of("order_date"), "week").alias("week")
        sales = batch_df.select(
            week, "product_id", col("quantity").alias("units_sold")
        ).dropna()
        self.weekly.append(
            batch_id,
            _aggregate_weekly_units(sales, batch_df.count()).sortWithinPartitions(
                "week"
            ),
        )

        batch_units = self.weekly.read(batch_id)
        window_starts = self._mondays_from("week", -7)
        if not self.boards.next_version():
            totals = _sum_units_by(
                self._by_product(batch_units).withColumn("window_start", window_starts),
                "window_start",
            )
            self.boards.correct(batch_id, self._rank(totals).withColumn("sign", lit(1)))
            return
        changes = batch_units.withColumn("window_start", window_starts)
        leaderboards = self.boards.read().join(
            broadcast(changes.select("window_start").distinct()), "window_start"
        )
        self.boards.correct(
            batch_id,
            difference(
                leaderboards, self._rank(self._contenders(changes, leaderboards))
            ),
        )

    def _contenders(self, changes: DataFrame, leaderboards: DataFrame) -> DataFrame:
        """Return the current unit totals of all leaderboard candidates in the affected windows."""
        keys = ["window_start", "product_id"]
        invalidated_windows = (
            leaderboards.join(changes.filter("units_sold < 0"), keys, "semi")
            .select("window_start")
            .distinct()
        )
        incremental_window_units = self._weeks_in(
            changes.join(invalidated_windows, "window_start", "anti")
        )
        candidate_units = BloomFilter(changes, *keys).maybe(incremental_window_units)
        totals = _sum_units_by(
            self._by_product(
                candidate_units.unionByName(self._weeks_in(invalidated_windows))
            ),
            "window_start",
        )
        existing_totals = leaderboards.join(
            invalidated_windows, "window_start", "anti"
        ).drop("position")
        return (
            totals.unionByName(existing_totals)
            .groupBy(*keys)
            .agg(F.max("units_sold").alias("units_sold"))
        )

    def _weeks_in(self, windows: DataFrame) -> DataFrame:
        """Join stored weekly units to each window containing them. The date range bounds the broadcast size."""
        window_weeks = (
            windows.select("window_start")
            .distinct()
            .withColumn("week", self._mondays_from("window_start", 7))
        )
        return self.weekly.read().join(broadcast(window_weeks), "week")

    def _by_product(self, weekly_units: DataFrame) -> DataFrame:
        """Repartition weekly units by product. The date range bounds the group count even for a hot key."""
        max_groups = self.weekly.read().count() * self._weeks
        return weekly_units.repartition(
            choose_bounded_partition_count(weekly_units, max_groups, _SUMS_PER_TASK),
            "product_id",
        )

    def _rank(self, totals: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            totals, ["window_start"], [desc("units_sold"), asc("product_id")], self._n
        )

    def _mondays_from(self, monday_col: str, step_days: int) -> Column:
        return explode(
            array(
                *(
                    date_add(monday_col, step_days * offset)
                    for offset in range(self._weeks)
                )
            )
        )


def _aggregate_weekly_units(sales: DataFrame, row_count: int) -> DataFrame:
    """Sum units per week and product. Hot keys are salted, so they may yield several partial sums."""
    keys = ["week", "product_id"]
    salt = spark_partition_id() % coalesce("_slices", lit(1))
    salted_df = sales.join(
        broadcast(HotKeys(sales, *keys).slices), keys, "left"
    ).withColumn("part", salt)
    repartitioned_df = salted_df.repartition(
        choose_bounded_partition_count(sales, row_count, _SUMS_PER_TASK), *keys, "part"
    )
    return _sum_units_by(repartitioned_df, "week", "part").drop("part")


def _sum_units_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "product_id").agg(F.sum("units_sold").alias("units_sold"))
