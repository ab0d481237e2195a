"""Skew-aware joins between a fact table and a dimension of any size."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.constants import build_literal_array, serialize_row
from tallyhouse.operators.sizing import (
    fits_broadcast,
    apply_join_hint,
    get_shuffle_partitions,
)

# A hot key is split into salt buckets of half an average shuffle partition, estimated from a sample.
_SALT_BUCKETS_PER_PARTITION = 2
_SAMPLED_ROWS_PER_SALT_BUCKET = 200


class HotKeys:
    """The skewed keys of a table that would overload a task, detected lazily and cached.

    The estimate only affects load balancing. Stale estimates or sampling error cannot affect results.
    """

    def __init__(self, rows: DataFrame, *key: str):
        self._rows = rows
        self._key = key

    @cached_property
    def slices(self) -> DataFrame:
        """Each hot key with its number of salt buckets in ``_slices``.

        There are at most two hot keys per shuffle partition regardless of table size, so they are
        inlined in the query as literals.
        """
        total_buckets = get_shuffle_partitions(self._rows) * _SALT_BUCKETS_PER_PARTITION
        fraction = min(
            1.0,
            total_buckets * _SAMPLED_ROWS_PER_SALT_BUCKET / max(self._rows.count(), 1),
        )
        sample = self._rows.select(*self._key).sample(fraction, seed=0)
        num_buckets = ceil(count("*") / _SAMPLED_ROWS_PER_SALT_BUCKET).cast("int")
        hot_keys_df = (
            sample.groupBy(*self._key)
            .agg(num_buckets.alias("_slices"))
            .filter("_slices > 1")
        )
        serialized_rows = sorted(
            row for (row,) in hot_keys_df.select(serialize_row(struct("*"))).collect()
        )
        return hot_keys_df.sparkSession.tvf.inline(
            build_literal_array(serialized_rows, hot_keys_df.schema)
        )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
    dimension_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that is unique on the join key ``on``; ``how`` is inner or left.

    A dimension within the session's broadcast threshold is broadcast, which avoids shuffling the
    facts. A larger one uses a shuffle join in which each hot key is salted across several tasks and
    only the dimension rows for those keys are replicated.

    Pass ``hot_keys`` computed from a materialized table if ``facts`` is streaming or expensive to compute,
    and ``dimension_rows`` if the row count of a derived dimension is known.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension, dimension_rows):
        return facts.join(broadcast(dimension), join_keys, how)

    hot_keys_df = broadcast((hot_keys or HotKeys(facts, *join_keys)).slices)
    num_buckets = coalesce("_slices", lit(1))
    # Salt by input partition ID: unlike a row hash, it also spreads duplicate rows,
    # and unlike a random salt, it is deterministic across task retries.
    partition_id = spark_partition_id()
    salt = when(reduce(or_, map(isnull, join_keys)), partition_id).otherwise(
        partition_id % num_buckets
    )
    salted_facts = facts.join(hot_keys_df, join_keys, "left").withColumn("_salt", salt)
    replicated_dim = dimension.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    hinted_dim = apply_join_hint(replicated_dim, dimension_rows, like=dimension)
    return salted_facts.join(hinted_dim, [*join_keys, "_salt"], how).drop(
        "_salt", "_slices"
    )
