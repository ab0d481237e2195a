"""Deterministic range partitioning of a table into evenly sized blocks.

``repartitionByRange`` resamples its boundaries every time a plan is evaluated and exposes no
partition id that a window or join could use. Here the boundaries are sampled once and embedded as
query literals, so a row's block is stable across plan branches and task retries.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, get, lit, max_by, ntile, struct, when

from tallyhouse.operators.constants import build_literal_array, serialize_row

BLOCK_COLUMN = "_block"

_SAMPLED_ROWS_PER_BLOCK = 100

# A row-wise transformation that yields at most one row per input row: a filter, projection or lookup.
Derivation = Callable[[DataFrame], DataFrame]


class RangeBlocks:
    """Range-partition ``rows`` by the ``key`` columns into ``count`` blocks of roughly equal size.

    Every block but the last has a table row as its inclusive upper boundary. Rows with equal keys must
    be exact duplicates. ``row_count`` is the table size or an upper bound on it. With ``derive``, the table
    is ``derive(rows)``; sampling happens first, so any join in it processes the full input only once.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        count: int,
        row_count: int,
        derive: Derivation | None = None,
    ):
        derive = derive or (lambda df: df)
        self.count = count
        self.rows = derive(rows)
        self._key = key
        fraction = min(1.0, count * _SAMPLED_ROWS_PER_BLOCK / max(row_count, 1))
        self._cuts = (
            self._cuts_in(derive(rows.sample(fraction, seed=0))) if count > 1 else []
        )

    def numbered(self) -> DataFrame:
        """Return the table with a 0-based block id, assigned by binary search over the boundaries.

        Rows whose duplicates fill a whole block are deduplicated, since no range can split them.
        """
        key_schema = self.rows.select(*self._key).schema
        numbered = self._without_floods().withColumns(
            {BLOCK_COLUMN: lit(0), "_key": struct(*self._key)}
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = build_literal_array(
                self._cuts[2**bit - 1 :: 2 ** (bit + 1)], key_schema
            )
            in_upper_half = col("_key") > get(midpoints, col(BLOCK_COLUMN))
            numbered = numbered.withColumn(
                BLOCK_COLUMN,
                col(BLOCK_COLUMN) * 2 + when(in_upper_half, 1).otherwise(0),
            )
        return numbered.drop("_key")

    def cuts(self) -> DataFrame:
        """Return the upper boundary rows with their block ids. There are fewer than ``count``."""
        return self._table(self._cuts)

    def _cuts_in(self, sample: DataFrame) -> list[str]:
        """Compute serialized boundary rows from the sample.

        The sort runs in a single task, but the sample size depends on the block count, not the table size.
        """
        tile = ntile(self.count).over(Window.orderBy(*self._key))
        last_row = max_by(struct(*self.rows.columns), struct(*self._key))
        tiles = sample.withColumn("_tile", tile).filter(col("_tile") < self.count)
        return [
            boundary
            for _, boundary in sorted(
                tiles.groupBy("_tile").agg(serialize_row(last_row)).collect()
            )
        ]

    def _without_floods(self) -> DataFrame:
        repeated_boundaries = [
            boundary
            for boundary, num_blocks in Counter(self._cuts).items()
            if num_blocks > 1
        ]
        if not repeated_boundaries:
            return self.rows
        hot_key_rows = self._table(repeated_boundaries).drop(BLOCK_COLUMN)
        join_condition = [
            self.rows[name].eqNullSafe(hot_key_rows[name]) for name in self._key
        ]
        return self.rows.join(
            broadcast(hot_key_rows), join_condition, "anti"
        ).unionByName(hot_key_rows)

    def _table(self, boundaries: Sequence[str]) -> DataFrame:
        exploded = self.rows.sparkSession.tvf.posexplode(
            build_literal_array(boundaries, self.rows.schema)
        )
        return exploded.select("col.*", col("pos").alias(BLOCK_COLUMN))
