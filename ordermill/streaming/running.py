"""Shared streaming utilities: deduplication, batch IDs, checkpoints and triggers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.operators.frames import create_empty_df
from ordermill.scratch import cached
from ordermill.session import apply_defaults
from ordermill.sources import files
from ordermill.sources.folder import FolderStore

# State is never evicted, so it must be stored on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_DEDUP_SALT_BUCKETS = 64

BatchHandler = Callable[[DataFrame, str], None]


class StreamingJob(Protocol):
    """A job that maintains a table in ``store`` from one or more input streams."""

    store: FolderStore

    def follow(self, *streams: DataFrame) -> DataStreamWriter: ...

    def read(self) -> DataFrame: ...


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key_columns``, keeping the first row however late its duplicates arrive.

    Streaming deduplication has no partial aggregation, so a heavily duplicated row would overload
    one task. A salted first pass spreads that work across many tasks to reduce the skew.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id() % _DEDUP_SALT_BUCKETS)
    return (
        salted.dropDuplicates([*key_columns, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key_columns))
    )


def for_each_batch(
    stream: DataFrame, store: FolderStore, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its batch ID.

    The batch ID is stable across retries. The checkpoint is stored alongside the job's tables,
    since neither is usable without the other.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # A union uses the SparkSession of its first DataFrame. Switch to the store's session because
        # the stream's session has adaptive query execution disabled and cannot split skewed joins.
        handler(
            create_empty_df(store.spark, batch_df.schema).union(batch_df),
            f"micro-batch-{batch_number}",
        )

    checkpoint = files.join(store.folder, f"{name}.checkpoint")
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def for_each_stateful_batch(
    stream: DataFrame, store: FolderStore, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Return a ``for_each_batch`` writer for a stream that aggregates or deduplicates.

    Evaluating a micro-batch updates the state, so each must be fully evaluated exactly once.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            batch_df.count()
            handler(batch_df, batch_id)

    apply_defaults(stream.sparkSession, STATE_SETTINGS)
    return for_each_batch(stream, store, name, process_cached_batch)


def run_stream(writer: DataStreamWriter, every_seconds: int = 0) -> None:
    """Process all available data and stop, or trigger every ``every_seconds`` until stopped."""
    if every_seconds:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()
