"""Sessionization of customer orders into visits separated by an inactivity gap."""

from posixpath import join

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when

from tallyhouse.functions.dates import (
    EPOCH,
    timestamp_ntz_literal,
    month_of,
    add_seconds,
    seconds_between,
)
from tallyhouse.functions.numbers import from_cents
from tallyhouse.operators.membership import BloomFilter
from tallyhouse.plans.lines import build_priced_lines
from tallyhouse.sources.corrected import ChangelogTable, difference
from tallyhouse.sources.raw import RawFolder
from tallyhouse.streaming.base import StreamJob

_VISITS_SCHEMA = "customer_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, line_count long, cents long"


def aggregate_partial_visits(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate order lines by customer, month and time bucket of ``gap_seconds``.

    Lines in the same bucket always belong to the same visit. Pre-aggregating limits even the most
    active customer to one row per time bucket.
    """
    time_bucket = floor(
        seconds_between(timestamp_ntz_literal(EPOCH), "order_date") / gap_seconds
    )
    partial_visits = lines.groupBy(
        "customer_id", "month", time_bucket.alias("slot")
    ).agg(
        F.min("order_date").alias("visit_start"),
        F.max("order_date").alias("visit_end"),
        count("*").alias("line_count"),
        F.sum("cents").alias("cents"),
    )
    return partial_visits.drop("month", "slot")


def merge_partial_visits(
    partial_visits: DataFrame, gap_seconds: int, scope: Column
) -> DataFrame:
    """Merge partial visits that overlap or are at most ``gap_seconds`` apart, per customer and ``scope``."""
    window = Window.partitionBy("customer_id", "scope").orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = max_previous_end.isNull() | (
        col("visit_start") > add_seconds(max_previous_end, lit(gap_seconds))
    )
    return (
        partial_visits.withColumn("scope", scope)
        .withColumn("opening", when(is_new_visit, col("visit_start")))
        .withColumn("visit_start", F.max("opening").over(window))
        .groupBy("customer_id", "scope", "visit_start")
        .agg(
            F.max("visit_end").alias("visit_end"),
            F.sum("line_count").alias("line_count"),
            F.sum("cents").alias("cents"),
        )
        .drop("scope")
    )


class CustomerVisits(StreamJob):
    """Sessionize each customer's orders, starting a new visit after a gap of more than ``pause_minutes``.

    Each batch recomputes only the customers and months it affects, and writes only changed visits.
    A late order can merge two visits. A visit that crosses a month boundary is stored as partial
    visits, which are merged on read.
    """

    def __init__(self, raw: RawFolder, folder: str, pause_minutes: int = 30, **options):
        super().__init__(raw, folder, **options)
        self._pause = pause_minutes * 60
        self.visits = ChangelogTable(
            self.spark,
            join(folder, "visits"),
            _VISITS_SCHEMA,
            "customer_id",
            "visit_start",
        )

    def read(self) -> DataFrame:
        stored_visits = self.visits.read()
        gap = lit(self._pause)
        is_within_month = month_of(add_seconds("visit_start", -gap)) == month_of(
            add_seconds("visit_end", gap)
        )
        boundary_visits = merge_partial_visits(
            stored_visits.filter(~is_within_month), self._pause, scope=lit(0)
        )
        visits = stored_visits.filter(is_within_month).unionByName(boundary_visits)
        return visits.withColumn("revenue", from_cents("cents")).drop("cents")

    def _stream(self) -> DataFrame:
        return (
            super()
            ._stream()
            .drop("order_id")
            .filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_visits = aggregate_partial_visits(
            build_priced_lines(batch_df, self._raw.products), self._pause
        )
        month = month_of("visit_start")
        if self.visits.next_version():
            bloom_filter = BloomFilter(
                batch_df.withColumnRenamed("order_date", "visit_start"),
                "customer_id",
                month,
            )
            stored_visits = self.visits.read(near=bloom_filter)
            changes = difference(
                stored_visits,
                merge_partial_visits(
                    stored_visits.unionByName(partial_visits), self._pause, scope=month
                ),
            )
        else:
            changes = merge_partial_visits(
                partial_visits, self._pause, scope=month
            ).withColumn("sign", lit(1))
        self.visits.correct(batch_id, changes)
