"""Row numbers, running sums and lag values over window partitions too large for one task.

A window function sends all rows of a group to one task. Here the table is instead range-partitioned
into blocks on the full sort key, so a large group spans many blocks. Rows are shuffled once, the window
is evaluated per block, and a summary table with one or two rows per block supplies the cross-block offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    rank,
    row_number,
    when,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.blocks import BLOCK_COLUMN, Derivation, RangeBlocks
from tallyhouse.operators.sizing import choose_partition_count

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class OrderedRows:
    """A table ordered within each group of the ``per`` columns, or globally if there are none.

    Rows are sorted ascending by ``order_by``, nulls first. Rows that tie within a group must be
    exact duplicates, and are deduplicated.

    ``rows`` is sampled before it is shuffled, so it should be materialized; pass any lookup on it as ``derive``,
    which is applied after sampling. Pass ``row_count`` if an upper bound is cheaper to get than a count.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        per: Sequence[str] = (),
        row_count: int | None = None,
        derive: Derivation | None = None,
    ):
        row_count = rows.count() if row_count is None else row_count
        self._blocks = RangeBlocks(
            rows,
            [*per, *order_by],
            choose_partition_count(rows, row_count),
            row_count,
            derive,
        )
        self._columns = self._blocks.rows.columns
        self._per = per
        self._in_block = Window.partitionBy(*per, BLOCK_COLUMN).orderBy(*order_by)

        partitioned = self._blocks.numbered().withColumn("_lead_in", lit(False))
        if self._blocks.count > 1:
            # Copy each block's last row into the next block, so that block's first row has lag values.
            overlap_rows = self._blocks.cuts().withColumns(
                {BLOCK_COLUMN: col(BLOCK_COLUMN) + 1, "_lead_in": lit(True)}
            )
            partitioned = partitioned.unionByName(overlap_rows).repartitionById(
                self._blocks.count, BLOCK_COLUMN
            )
        self._placed = partitioned

    def scan(
        self,
        sums: Mapping[str, ColumnOrName] | None = None,
        totals: Mapping[str, ColumnOrName] | None = None,
        previous: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add window columns computed over each group. Every argument maps output column names to inputs.

        ``sums`` are running sums that include the current row, and ``totals`` cover the whole group. Both
        treat null as 0. ``previous`` gives lag values, which are null for the first row of a group.
        """
        sums, totals, previous = sums or {}, totals or {}, previous or {}
        frames = dict.fromkeys(sums, _CUMULATIVE_FRAME) | dict.fromkeys(
            totals, _UNBOUNDED_FRAME
        )
        amounts = {
            name: when(col("_lead_in"), 0).otherwise(coalesce(amount, lit(0)))
            for name, amount in {**sums, **totals}.items()
        }
        sum_cols = (
            F.sum(amounts[name])
            .over(self._in_block.rowsBetween(*frames[name]))
            .alias(name)
            for name in amounts
        )
        lag_cols = (
            lag(previous[name]).over(self._in_block).alias(name) for name in previous
        )
        windowed = (
            self._without_copies(self._placed, *lag_cols)
            .select("*", *sum_cols)
            .filter("NOT _lead_in")
        )
        if amounts and self._blocks.count > 1:
            windowed = self._add_other_blocks(windowed, amounts, frames)
        return windowed.select(*self._columns, *amounts, *previous)

    def _without_copies(self, partitioned: DataFrame, *extra_cols: Column) -> DataFrame:
        """Drop duplicate rows. They are adjacent within a sorted block, so no extra shuffle is needed."""
        is_duplicate = row_number().over(self._in_block) > rank().over(self._in_block)
        return partitioned.select("*", *extra_cols, is_duplicate.alias("_copy")).filter(
            "NOT _copy"
        )

    def _add_other_blocks(
        self,
        windowed: DataFrame,
        amounts: Mapping[str, Column],
        frames: Mapping[str, tuple[int, int]],
    ) -> DataFrame:
        """Add cross-block offsets to the sums of groups that contain a block boundary.

        Only these groups can span blocks. Together they have fewer than two segments per block, so their
        partial sums can be broadcast.
        """
        spanning_rows = self._placed
        if self._per:
            spanning_rows = _join_block_summaries(
                spanning_rows,
                self._blocks.cuts().select(*self._per).distinct(),
                self._per,
                "inner",
            )
        segment_keys = [*self._per, BLOCK_COLUMN]
        group_window = Window.partitionBy(*self._per).orderBy(BLOCK_COLUMN)
        offsets = (
            self._without_copies(spanning_rows)
            .groupBy(*segment_keys)
            .agg(*(F.sum(amounts[name]).alias(name) for name in amounts))
            .withColumns(
                {
                    name: F.sum(name).over(group_window.rowsBetween(*frames[name]))
                    - col(name)
                    for name in amounts
                }
            )
        )
        adjusted_sums = {
            name: col(name) + coalesce(f"_other_{name}", lit(0)) for name in amounts
        }
        return _join_block_summaries(
            windowed, offsets, segment_keys, "left"
        ).withColumns(adjusted_sums)


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Return the distinct rows with a 1-based row number in ``output_col``, ascending by ``order_by``."""
    return OrderedRows(rows, order_by, row_count=row_count).scan(
        sums={output_col: lit(1)}
    )


def _join_block_summaries(
    rows: DataFrame, summaries: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast-join a few summary rows per block on null-safe keys, prefixing their columns with ``_other_``."""
    prefixed = summaries.toDF(*(f"_other_{name}" for name in summaries.columns))
    return rows.join(
        broadcast(prefixed),
        [col(name).eqNullSafe(col(f"_other_{name}")) for name in join_keys],
        how,
    )
