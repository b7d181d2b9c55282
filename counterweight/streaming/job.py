"""Base class and helpers for streaming jobs: checkpointing, query startup and late data."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from counterweight.functions.periods import within_hours
from counterweight.plans.inputs import deduplicate_contacts

ALLOWED_LATENESS_HOURS = 72
STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Streaming queries that read ``source_df`` and store tables and checkpoints in ``folder``.

    A new job instance with the same folder resumes from the existing checkpoints.
    """

    def __init__(self, source_df: DataFrame, folder: str):
        self.spark = source_df.sparkSession
        self.feed = source_df
        self.folder = folder

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, without a trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all input processed so far."""

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start the queries with the given trigger, e.g. ``processingTime="5 minutes"``.

        By default, micro-batches run back to back. The streaming state holds every contact ID seen
        so far and must stay off-heap, so a session that uses the HDFS-backed state store is
        switched to RocksDB.
        """
        if (
            self.spark.conf.get(f"{STATE_STORE_CONF_PREFIX}.providerClass")
            == HDFS_STATE_STORE_PROVIDER
        ):
            self.spark.conf.set(
                f"{STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
                True,
            )
            self.spark.conf.set(
                f"{STATE_STORE_CONF_PREFIX}.providerClass", ROCKSDB_STATE_STORE_PROVIDER
            )
        trigger = trigger or {"processingTime": "0 seconds"}
        return [
            writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the queries and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def appending(self, stream_df: DataFrame, table_name: str) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to the given Parquet table."""
        return stream_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table_name}"
        )


def is_on_time() -> Column:
    """Check that a contact was logged within the allowed lateness; null if its time is unknown."""
    return within_hours("contacted_at", "logged_at", ALLOWED_LATENESS_HOURS)


def select_late_contacts(contacts: DataFrame) -> DataFrame:
    """Return the deduplicated contacts that exceed the allowed lateness."""
    return deduplicate_contacts(contacts.filter(~is_on_time()))
