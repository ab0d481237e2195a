"""A table stored as a changelog of inserts and retractions, so write cost scales with the size of the change."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.membership import BloomFilter
from tallyhouse.sources.versioned import AppendOnlyTable


def difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the changelog from ``old_df`` to ``new_df``. Neither input may contain duplicates."""
    return _compute_net_changes(
        old_df.withColumn("sign", lit(-1)).unionByName(
            new_df.withColumn("sign", lit(1))
        )
    )


def apply_changelog(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts and retractions in ``changes`` to ``df``, which must not contain duplicates."""
    return _compute_net_changes(
        df.withColumn("sign", lit(1)).unionByName(changes)
    ).drop("sign")


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*changes.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


class ChangelogTable:
    """A table of distinct rows, stored as a changelog where ``sign`` is 1 for an insert and -1 for a retraction.

    Reads shuffle only the rows whose ``key`` has a retraction. Call ``compact`` periodically so that
    reads start from a snapshot instead of replaying the full log.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, *key: str
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = key
        self.log = AppendOnlyTable(
            spark, path, StructType(list(schema)).add("sign", "integer")
        )
        self._snapshots = AppendOnlyTable(spark, join(path, "snapshots"), schema)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max([*self.log.versions(), self._snapshot()]) + 1

    def correct(self, version: int, changes: DataFrame) -> None:
        """Append ``changes`` as ``version``, unless the table is already at or past that version."""
        if version >= self.next_version():
            self.log.append(version, changes)

    def read(self, near: BloomFilter | None = None) -> DataFrame:
        """Read the current rows, optionally pruned by the Bloom filter ``near``."""
        snapshot_version = self._snapshot()
        log_entries = self.log.read(after=snapshot_version)
        changes = log_entries.unionByName(
            self._snapshots.read(snapshot_version).withColumn("sign", lit(1))
        )
        if near:
            return _compute_net_changes(near.maybe(changes)).drop("sign")
        retracted_keys = BloomFilter(log_entries.filter("sign < 0"), *self._key)
        return (
            retracted_keys.others(changes)
            .unionByName(_compute_net_changes(retracted_keys.maybe(changes)))
            .drop("sign")
        )

    def compact(self) -> None:
        """Write a snapshot of the current rows, unless the latest snapshot is up to date."""
        if (latest_version := self.next_version() - 1) > self._snapshot():
            self._snapshots.append(latest_version, self.read())

    def superseded(self) -> list[str]:
        """List the log and snapshot folders superseded by the latest snapshot."""
        snapshot_version = self._snapshot()
        return self.log.folders(through=snapshot_version) + self._snapshots.folders(
            through=snapshot_version - 1
        )

    def _snapshot(self) -> int:
        return max(self._snapshots.versions(), default=-1)
