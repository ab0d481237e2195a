"""Versioned Parquet tables with atomic commits.

Each version is a ``version=N`` directory committed by a single rename. Partial writes are never
visible, and writing an existing version is a no-op, so a restarted job neither loses nor duplicates
a version. A table supports one writer at a time and requires a file system with atomic renames.
"""

from collections.abc import Callable, Collection
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import format_year_month
from tallyhouse.sources import folders
from tallyhouse.sources.schemas import conform_to_schema
from tallyhouse.sources.sinks import write_parquet

_DEFAULT_PARTITION = "all"


def partition_by_month(time_col: str) -> Column:
    """Return a monthly partition expression, with a separate partition for null dates."""
    return coalesce(format_year_month(time_col), lit("undated"))


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(
            map(int, folders.list_partition_values(self._spark, self._path, "version"))
        )

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return folders.exists(self._spark, self._folder(version))

    def _folder(self, version: int) -> str:
        return join(self._path, f"version={version}")

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)


class AppendOnlyTable(_VersionedTable):
    """A table where each version appends rows. Its directory is readable by any Parquet reader."""

    def append(self, version: int, rows: DataFrame) -> None:
        """Append ``rows`` as ``version``. Do nothing if the version already exists."""
        if self.has(version):
            return
        with folders.staging(self._spark, self._path) as staging_path:
            write_parquet(conform_to_schema(rows, self._schema), staging_path)
            folders.rename(self._spark, staging_path, self._folder(version))

    def read(self, version: int | None = None, after: int = -1) -> DataFrame:
        """Read all rows, the rows of a single ``version``, or those of versions later than ``after``."""
        return self._read(
            [
                self._folder(v)
                for v in self.versions()
                if version in (None, v) and v > after
            ]
        )

    def folders(self, through: int) -> list[str]:
        """Return the directories of all versions up to and including ``through``."""
        return [self._folder(v) for v in self.versions() if v <= through]


class PartitionOverwriteTable(_VersionedTable):
    """A table where each version overwrites some partitions and leaves the rest unchanged.

    ``partitioning`` computes a row's partition value and should have low cardinality, such as months.
    If omitted, the table has a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self._part = (
            lit(_DEFAULT_PARTITION)
            if partitioning is None
            else partitioning.cast("string")
        )
        self._listed: dict[int, list[str]] = {}

    def parts_of(self, version: int) -> list[str]:
        """Return the partitions overwritten by a committed version."""
        if version not in self._listed:
            self._listed[version] = folders.list_partition_values(
                self._spark, self._folder(version), "part"
            )
        return self._listed[version]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        latest_paths = dict(self._part_folders())
        return self._read(
            [
                path
                for partition, path in latest_paths.items()
                if partitions is None or partition in partitions
            ]
        )

    def replace(
        self, version: int, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows`` unless ``version`` already exists."""
        if self.has(version):
            return
        # Rebalance to write few files per partition while splitting any above the advisory size across tasks.
        partitioned_df = (
            conform_to_schema(rows, self._schema)
            .withColumn("part", self._part)
            .hint("rebalance", "part")
        )
        target_partitions = set(
            dict(self._part_folders()) if partitions is None else partitions
        )
        with folders.staging(self._spark, self._path) as staging_path:
            write_parquet(partitioned_df, staging_path, "part")
            for empty_partition in target_partitions.difference(
                folders.list_partition_values(self._spark, staging_path, "part")
            ):
                folders.create_folder(
                    self._spark, join(staging_path, f"part={empty_partition}")
                )
            folders.rename(self._spark, staging_path, self._folder(version))

    def merge(
        self,
        version: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing_rows, changes)``.

        ``changes`` is read more than once, so it should be materialized.
        """
        affected_partitions = {
            partition
            for (partition,) in changes.select(self._part).distinct().collect()
        }
        self.replace(
            version,
            merge_fn(self.read(affected_partitions), changes),
            affected_partitions,
        )

    def superseded(self) -> list[str]:
        """Return the directories superseded by later versions, which a retention policy may delete."""
        partition_paths = self._part_folders()
        latest_paths = set(dict(partition_paths).values())
        return [path for _, path in partition_paths if path not in latest_paths]

    def _part_folders(self) -> list[tuple[str, str]]:
        """Return ``(partition, directory)`` pairs across all versions, oldest first."""
        return [
            (partition, join(self._folder(version), f"part={partition}"))
            for version in self.versions()
            for partition in self.parts_of(version)
        ]
