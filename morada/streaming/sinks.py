"""Streaming sinks that write each micro-batch exactly once.

Each job checkpoints to its own folder. It triggers at an `interval` such as "5 seconds", or as often as
possible if none is given, until it is stopped or its `result` is requested.
"""

import threading
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from morada.session import SHUFFLE_PARTITIONS_KEY, get_fixed_partition_count
from morada.sources.batch_table import BatchTable

_START_LOCK = threading.Lock()


class RunningJob(NamedTuple):
    """A running streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Process all available data, stop the query and return its output."""
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()
        return self.read()


def upsert_stream(
    stream: DataFrame,
    keys: Sequence[str],
    folder: str,
    table_name: str,
    interval: str | None,
) -> RunningJob:
    """Upsert each batch's updated rows from a streaming aggregation into the table `table_name`."""
    table = BatchTable.like(stream, f"{folder}/{table_name}", keys)
    return RunningJob(write_batches(stream, table.commit, folder, interval), table.read)


def write_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each batch's new and updated rows, with its batch ID, to `write_batch`, which may skip replayed batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits its state only if the whole batch is evaluated, so force that even if it was already written.
        batch_df.persist().write.format("noop").mode("overwrite").save()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, folder, interval)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start the query, overriding shuffle partitions only during startup, when it copies the session config."""
    configured_writer = writer.trigger(processingTime=interval) if interval else writer
    with _START_LOCK:
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_fixed_partition_count(spark))
        try:
            return configured_writer.option(
                "checkpointLocation", f"{folder}/checkpoint"
            ).start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
