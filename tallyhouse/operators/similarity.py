"""An exact Jaccard similarity join that avoids comparing every pair of sets with a common member.

Members are ordered by ascending frequency. Two similar sets share at least ``min_overlap`` members, so
the rarer half of those falls in the prefix of both sets, where more than ``min_overlap / 2`` members
remain. Only these prefix matches are generated and counted, and the few candidate pairs with enough of
them are then verified. This is prefix and positional filtering (Xiao et al., WWW 2008) with a count filter.

The count filter only pays off for rare members. High-frequency members use the full overlap bound: they sort
late in each set, and produce a match only if the members from that position on could alone meet the
threshold. Sets are compared as arrays, large ones slice by slice, so sets of any size are supported.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.sizing import choose_bounded_partition_count
from tallyhouse.sources.scratch import materialize, delete_materialized

# Members are ordered by frequency tier: two tiers per doubling of their set count, so fewer than 128 tiers.
_TIERS_PER_DOUBLING = 2

# A member that appears in about 128 or more sets is high-frequency.
_HIGH_FREQUENCY_TIER = 7 * _TIERS_PER_DOUBLING

# Each entry produces several prefix matches, which a task counts in memory.
_ENTRIES_PER_TASK = 250_000


def find_similar_sets(
    memberships: DataFrame, threshold: float, slice_rows: int = 20_000
) -> DataFrame:
    """Return all pairs ``set_a < set_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``memberships`` has non-null ``set_id`` and ``member`` columns; duplicates are ignored.
    Members and sets with more than ``slice_rows`` rows are split across several tasks.
    """
    if not 0.0001 <= threshold <= 1:
        raise ValueError(f"threshold must be from 0.0001 to 1, got {threshold}")
    # Round the threshold down to a fraction, so the filters can use exact integer arithmetic.
    lower_bound = Fraction(int(Fraction(str(threshold)) * 10_000), 10_000)
    entries = _order_entries_by_frequency(
        materialize(memberships.select("set_id", "member").distinct())
    )
    num_partitions = choose_bounded_partition_count(
        entries, entries.count(), _ENTRIES_PER_TASK
    )
    similarity = col("shared") / (col("small_size") + col("large_size") - col("shared"))
    overlaps = (
        _count_overlaps(
            _candidates(entries, lower_bound, slice_rows, num_partitions),
            entries,
            slice_rows,
            num_partitions,
        )
        .filter((col("large_slices") > 1) | (similarity >= threshold))
        .groupBy("small", "large", "small_size", "large_size")
        .agg(F.sum("shared").alias("shared"))
    )
    return overlaps.select(
        least("small", "large").alias("set_a"),
        greatest("small", "large").alias("set_b"),
        similarity.alias("similarity"),
    ).filter(col("similarity") >= threshold)


def _order_entries_by_frequency(memberships: DataFrame) -> DataFrame:
    """Add the member's frequency (``spread``) and ``tier``, the set's ``size`` and high-frequency member count
    (``widespread``), and the number of set members in this tier or higher (``left``).
    """
    tier = floor(log2(count("*")) * _TIERS_PER_DOUBLING)
    frequencies = memberships.groupBy("member").agg(
        count("*").alias("spread"), tier.alias("tier")
    )
    tiered = materialize(
        join_dimension(memberships, materialize(frequencies), "member")
    )
    set_window = Window.partitionBy("set_id")
    suffix_window = set_window.orderBy(desc("tier"))
    tier_stats = (
        tiered.groupBy("set_id", "tier")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(set_window),
                "left": F.sum("count").over(suffix_window),
            }
        )
        .withColumn(
            "widespread",
            F.sum(when(_is_high_frequency(), col("count")).otherwise(0)).over(
                set_window
            ),
        )
        .drop("count")
    )
    entries = materialize(
        join_dimension(tiered, materialize(tier_stats), ["set_id", "tier"])
    )
    delete_materialized(tiered)
    return entries


def _is_high_frequency() -> Column:
    return col("tier") >= _HIGH_FREQUENCY_TIER


def _find_prefix_matches(
    entries: DataFrame, lower_bound: Fraction, slice_rows: int
) -> DataFrame:
    """Return a row for each member in the prefix of both a ``small`` and a ``large`` set.

    The minimum overlap is a fixed fraction of the two sets' combined size, so a member is in the prefix
    only for partner sets up to ``max_partner_size``.
    """
    numerator, denominator = (lower_bound / (1 + lower_bound)).as_integer_ratio()
    size = col("size")
    num_slices = ceil(col("spread") / slice_rows)
    max_overlap = when(_is_high_frequency(), col("left")).otherwise(
        least(col("left") * 2 - 1, size)
    )
    max_partner_size = integer_divide(max_overlap * denominator, numerator) - size

    def build_join_side(
        name: str, min_size_ratio: Fraction, slice_id: Column
    ) -> DataFrame:
        prefix_entries = entries.filter("spread > 1").filter(
            max_partner_size * min_size_ratio.denominator
            >= size * min_size_ratio.numerator
        )
        return prefix_entries.select(
            "member", slice_id, "set_id", size, max_partner_size, "widespread"
        ).toDF(
            "member",
            "slice",
            name,
            f"{name}_size",
            f"{name}_reach",
            f"{name}_widespread",
        )

    smaller = build_join_side(
        "small", Fraction(1), explode(sequence(lit(0), num_slices - 1))
    )
    larger = build_join_side("large", lower_bound, pmod(xxhash64("set_id"), num_slices))
    return (
        smaller.join(larger, ["member", "slice"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter("large_size <= small_reach AND small_size <= large_reach")
    )


def _candidates(
    entries: DataFrame, lower_bound: Fraction, slice_rows: int, num_partitions: int
) -> DataFrame:
    """Return pairs with ``min_overlap / 2`` prefix matches, or enough for high-frequency members to supply the rest.

    Prefix matches dominate the shuffle. They are partitioned by the small set, so consecutive rows
    differ mostly in the large set's ID and compress well.
    """
    numerator, denominator = (lower_bound / (1 + lower_bound)).as_integer_ratio()
    min_overlap = integer_divide(
        (col("small_size") + col("large_size")) * numerator + (denominator - 1),
        denominator,
    )
    min_matches = least(
        integer_divide(min_overlap + 1, 2),
        min_overlap - least("small_widespread", "large_widespread"),
    )
    matches = _find_prefix_matches(entries, lower_bound, slice_rows).select(
        "small",
        _compute_slice_count("small_size", slice_rows).alias("small_slices"),
        _compute_slice_count("large_size", slice_rows).alias("large_slices"),
        pmod(xxhash64("large"), _compute_slice_count("small_size", slice_rows)).alias(
            "salt"
        ),
        greatest(min_matches, lit(1)).alias("enough"),
        "large",
    )
    match_counts = (
        matches.repartition(num_partitions, "small", "salt")
        .groupBy(*matches.columns)
        .count()
    )
    return match_counts.filter("count >= enough").select(
        "small", "small_slices", "large_slices", "large"
    )


def _count_overlaps(
    candidates: DataFrame, entries: DataFrame, slice_rows: int, num_partitions: int
) -> DataFrame:
    """Count each pair's ``shared`` members, returning one row per slice of the large set."""
    slice_id = pmod(xxhash64("member"), _compute_slice_count("size", slice_rows))
    sliced = entries.withColumn("slice", slice_id).repartition(
        num_partitions, "set_id", "slice"
    )
    member_arrays = sliced.groupBy("set_id", "slice", "size").agg(
        collect_list("member")
    )

    def build_join_side(name: str) -> DataFrame:
        return member_arrays.toDF(
            name, f"{name}_slice", f"{name}_size", f"{name}_members"
        )

    return (
        candidates.withColumn(
            "large_slice", explode(sequence(lit(0), col("large_slices") - 1))
        )
        .withColumn("small_slice", col("large_slice") % col("small_slices"))
        .join(build_join_side("small").hint("merge"), ["small", "small_slice"])
        .join(build_join_side("large").hint("shuffle_hash"), ["large", "large_slice"])
        .withColumn("shared", F.size(array_intersect("large_members", "small_members")))
    )


def _compute_slice_count(size_col: str, slice_rows: int) -> Column:
    """Return a power-of-two slice count, so each slice of a larger set can overlap only one slice of a smaller set."""
    exponent = ceil(log2(col(size_col) / slice_rows))
    return when(
        col(size_col) > slice_rows, F.pow(lit(2), exponent).cast("bigint")
    ).otherwise(1)
