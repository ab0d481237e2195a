"""Base classes for streaming jobs: file sources, checkpointing and triggers."""

from abc import ABC, abstractmethod
from posixpath import join, split

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.plans.lines import build_priced_lines
from tallyhouse.session import default_setting
from tallyhouse.sources import folders
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.schemas import ORDERS
from tallyhouse.sources.scratch import materialize, scratch_scope

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that reads the tables in ``raw`` and maintains its output under ``folder``.

    Each micro-batch is committed to the output tables with its batch ID as the version. This makes
    writes idempotent: a batch replayed after a restart is a no-op if its version already exists.
    """

    output_mode = "append"

    def __init__(self, raw: RawFolder, folder: str, files_per_batch: int = 10_000):
        self.spark = raw.spark
        self._raw = raw
        self._folder = folder
        self._files_per_batch = files_per_batch

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``interval``; if omitted, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join(self._folder, "checkpoint"))
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    def _stream(self) -> DataFrame:
        return self._arriving("orders", ORDERS)

    def _settled(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch in a form that is safe to read repeatedly. File-backed batches need no change."""
        return batch_df

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self._store(self._settled(batch_df), batch_id)

    def _arriving(self, table: str, schema: StructType) -> DataFrame:
        path = self._raw.path(table)
        if not folders.exists(self.spark, path):
            raise FileNotFoundError(f"there is no table at {path}")
        # The file source requires a directory or a glob; this glob matches either a file or a directory.
        parent, name = split(path)
        pattern = join(parent, "{" + name + "}")
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self._files_per_batch
        )
        return reader.parquet(pattern)


class AggregatingJob(StreamJob):
    """A streaming job that aggregates priced order lines in Spark's state store."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with the RocksDB state store, so state can exceed executor heap memory."""
        with default_setting(self.spark, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER):
            return super().start(interval)

    def _lines(self) -> DataFrame:
        static_orders = self.spark.read.schema(ORDERS).parquet(self._raw.path("orders"))
        return build_priced_lines(
            self._arriving("orders", ORDERS),
            self._raw.products,
            stored_orders=static_orders,
        )

    def _settled(self, batch_df: DataFrame) -> DataFrame:
        # Evaluating the batch updates the state store, so it must happen exactly once, even for
        # a replayed batch whose output is already committed.
        return materialize(batch_df)
