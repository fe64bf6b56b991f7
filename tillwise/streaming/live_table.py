"""Base class and shared helpers for streaming aggregations.

A streaming aggregation runs in update mode, and each micro-batch upserts its changed rows into a
stored table, versioned by batch ID. On restart, Spark replays the uncommitted batch with the same
ID, which overwrites that batch's earlier output, so nothing is lost or double-counted.

No stream has a watermark. Invoices arrive months late and must still be counted, so state is never
evicted. State that grows with the data is stored off-heap in RocksDB.
"""

import math
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.session import session_defaults
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.tables import STREAM_BYTES_PER_TASK

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Every state partition keeps its write buffer between batches, and an executor may hold hundreds.
_UNBOUNDED_STATE_CONF = {
    **ROCKSDB_STATE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


def configure_stream_writer(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> DataStreamWriter:
    """Set the checkpoint and trigger: an interval such as "1 minute", or availableNow if None."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp for ``is_first_batch``. It is stable across replays."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def is_first_batch() -> Column:
    """Return an aggregate that is true if an updated group first appeared in this micro-batch.

    Counting new groups gives exact distinct counts. Unlike ``dropDuplicates``, it partially
    aggregates duplicates before the shuffle, so a hot key does not overload one task.
    """
    return F.min("batch_time") == F.max("batch_time")


class LiveTable(ABC):
    """A table maintained by a streaming query, stored with its checkpoint under ``location``."""

    key: ClassVar[tuple[str, ...]]
    schema: ClassVar[str]
    state_grows: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self.table = KeyedTable(spark, f"{location}/table", self.key, self.schema)

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def changed_rows(self, updates_df: DataFrame, version: int) -> DataFrame:
        """Return the rows to upsert, given the groups that a micro-batch updated."""
        return updates_df

    def start(
        self, stream_df: DataFrame, every: str | None = None, backlog_bytes: int = 0
    ) -> StreamingQuery:
        """Start or resume the streaming query. Table version 0 is reserved for seed rows.

        Unbounded state gets enough shuffle partitions for ``backlog_bytes``, the size of the
        unprocessed files. Spark fixes the partition count in the checkpoint on the first start.
        """

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            version = batch_id + 1
            self.table.upsert(self.changed_rows(updates_df, version), version)

        writer = (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )
        partition_conf = {
            "spark.sql.shuffle.partitions": math.ceil(
                backlog_bytes / STREAM_BYTES_PER_TASK
            )
        }
        defaults, minimums = (
            (_UNBOUNDED_STATE_CONF, partition_conf) if self.state_grows else ({}, {})
        )
        with session_defaults(stream_df.sparkSession, defaults, minimums):
            return configure_stream_writer(
                writer, f"{self.location}/checkpoint", every
            ).start()

    def run(
        self, stream_df: DataFrame, every: str | None = None, backlog_bytes: int = 0
    ) -> DataFrame:
        """Run until the query stops, by default when it has caught up, and return the table."""
        self.start(stream_df, every, backlog_bytes).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read()
