"""Deterministic weighted and uniform sampling, independent of input order and partitioning."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit

from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.functions.numbers import integer_divide, to_wide_decimal
from tallyhouse.operators.blocks import Derivation
from tallyhouse.operators.ordering import OrderedRows
from tallyhouse.operators.sizing import apply_join_hint
from tallyhouse.operators.spans import explode_range

# Well above the rounding error of a double for point counts below 2 ** 31.
_ROUNDING_TOLERANCE = 1e-3


class WeightedSampler:
    """Samples entities with probability proportional to their integer ``weight``.

    Each entity covers an interval of the cumulative weight in ``key`` order, and is selected by the sample points
    in that interval. Entities with a null, zero or negative weight are excluded. See ``OrderedRows`` for ``derive``.
    """

    def __init__(
        self,
        entities: DataFrame,
        key: str,
        weight: str,
        derive: Derivation | None = None,
    ):
        self._rows = entities
        self._derive = derive
        self._key = key
        self._weight = weight

    def is_empty(self) -> bool:
        """Return True if no entity has a positive weight."""
        return self._extent[0] == 0

    def draw(
        self, df: DataFrame, row_count: int, rng: KeyedRandom, draw_name: str
    ) -> DataFrame:
        """Add the columns of an entity, sampled with replacement, to each of ``row_count`` rows. Keys must be unique.

        The cumulative weight is split into equal-width bins, which turns the range lookup into an equi-join.
        Sample points are uniform over the bins, and a high-weight entity spans many bins, so its draws are
        spread over many tasks. The join evaluates about as many pairs as there are rows on both sides.
        A row's sample point is derived from its key, so it is recomputed after a shuffle instead of being shuffled.
        """
        entity_count, total_weight = self._extent
        num_bins = max(1, min(entity_count, row_count))
        bin_width = total_weight // num_bins + 1
        intervals = self._stretches(entity_count).drop(self._weight, "_length")
        first_bin = integer_divide("weight_before", bin_width)
        last_bin = integer_divide(col("_end") - 1, bin_width)
        binned = explode_range(intervals, first_bin, last_bin, "_bin", longest=num_bins)
        if row_count > entity_count:
            binned = apply_join_hint(binned, entity_count + num_bins)
        point = rng.integer(draw_name, 0, total_weight - 1)
        entity_cols = intervals.drop("weight_before", "_end").columns
        return (
            binned.join(df, col("_bin") == integer_divide(point, bin_width))
            .filter((col("weight_before") <= point) & (point < col("_end")))
            .select(*df.columns, *entity_cols)
        )

    def evenly_spaced(self, num_points: int, row_count: int | None = None) -> DataFrame:
        """Take a systematic sample at the midpoints of ``num_points`` equal parts of the cumulative weight.

        Duplicate entities count once. Adds a 1-based ``draw_no``, the sample ``point`` and the entity's
        preceding cumulative weight, ``weight_before``. No join is needed: the points within each entity's
        interval are computed directly. See ``OrderedRows`` for ``row_count``.
        """
        if not 0 < num_points < 2**31:
            raise ValueError(
                f"the number of points must be a positive 32-bit integer, got {num_points}"
            )
        total_weight = to_wide_decimal("_length")

        def count_points_below(bound_col: str) -> Column:
            return integer_divide(
                to_wide_decimal(bound_col) * (2 * num_points) + total_weight - 1,
                total_weight * 2,
            )

        def estimate_points_below(bound_col: str, tolerance: float) -> Column:
            return floor(
                col(bound_col) / col("_length") * num_points + (0.5 + tolerance)
            )

        # Exact arithmetic is slow, so pre-filter with doubles to drop entities far from any sample point.
        is_candidate = estimate_points_below(
            "weight_before", -_ROUNDING_TOLERANCE
        ) < estimate_points_below("_end", _ROUNDING_TOLERANCE)
        intervals = self._stretches(row_count).filter(is_candidate)
        sampled = explode_range(
            intervals,
            count_points_below("weight_before") + 1,
            count_points_below("_end"),
            "draw_no",
            num_points,
        )
        point = integer_divide(total_weight * (col("draw_no") * 2 - 1), 2 * num_points)
        return sampled.withColumn("point", point).drop("_end", "_length")

    @cached_property
    def _extent(self) -> tuple[int, int]:
        """The number of entities and their total weight."""
        return tuple(
            self._weighted(self._rows)
            .agg(count("*"), coalesce(F.sum(self._weight), lit(0)))
            .first()
        )

    def _weighted(self, df: DataFrame) -> DataFrame:
        return (self._derive(df) if self._derive else df).filter(col(self._weight) > 0)

    def _stretches(self, row_count: int | None) -> DataFrame:
        ordered = OrderedRows(
            self._rows, [self._key], row_count=row_count, derive=self._weighted
        )
        cumulative = ordered.scan(
            sums={"_end": self._weight}, totals={"_length": self._weight}
        )
        return cumulative.withColumn("weight_before", col("_end") - col(self._weight))


def sample_counts(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return each distinct row with its ``sampled`` count under Bernoulli sampling with probability ``fraction``.

    Hash-based sampling would select all of a row's duplicates or none, so one heavily duplicated row
    could distort any estimate. Instead, duplicates are counted and sampled with a single binomial draw.
    The fewer columns ``df`` has, the less data that count shuffles.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    sampled_count = KeyedRandom(seed, *df.columns).binomial(
        "sample", col("_copies"), fraction
    )
    return row_counts.select(*df.columns, sampled_count.alias("sampled"))
