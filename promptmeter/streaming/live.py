"""Base classes and shared helpers for streaming tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from promptmeter.session import session_settings
from promptmeter.sources.scratch import scratch_scope
from promptmeter.sources.upserts import UpsertTable

# Use RocksDB to keep unbounded state on disk.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


@dataclass(frozen=True)
class LiveTable(ABC):
    """A streaming table stored under `path` that can be read between micro-batches.

    The checkpoint is stored in the same directory. On restart, Spark replays any unfinished micro-batch with the same
    batch ID. `store` is idempotent per batch ID, which gives exactly-once semantics.
    """

    spark: SparkSession
    path: str

    # Session config overrides for this query only. The query copies them at startup.
    settings: ClassVar[Mapping[str, str]] = {}

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `prepare`'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result for all rows processed so far."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute"). If unset, process available data and stop."""

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.store(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(store_batch)
            .trigger(**trigger)
        )
        with session_settings(self.spark, self.settings):
            return writer.start(checkpointLocation=f"{self.path}/_checkpoint")

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()


@dataclass(frozen=True)
class LiveAggregate(LiveTable):
    """A streaming aggregation whose changed rows are upserted by key."""

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has_version(batch_id):
            # The rows are already written, but the micro-batch must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.path, self.schema, self.keys)


def load_id(batch_id: int) -> str:
    """Return the load ID used when appending a micro-batch to a table."""
    return f"batch-{batch_id}"
