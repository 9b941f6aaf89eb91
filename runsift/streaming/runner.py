"""Helpers for running streaming queries with ``foreachBatch``.

Jobs in this package accept arbitrarily late data, so a watermark could never evict their state.
State is therefore stored on disk, in day-partitioned tables or in RocksDB, and each micro-batch
writes only its changes. Writes are tagged with the batch ID, which makes replays after a failure
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runsift.sources.table import BatchId, Table

# Spark stores the query ID in the checkpoint. A new checkpoint resets batch numbers but also gets
# a new query ID, so a new job's batches are never mistaken for replays.
_QUERY_ID = "sql.streaming.queryId"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint`` and calls ``process_batch`` per micro-batch.

    If ``every`` is a trigger interval such as ``"30 seconds"``, the query runs until stopped.
    Otherwise it processes all available data and terminates.
    """

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
        process_batch(batch_df, BatchId(f"stream {query_id}", batch_number))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.outputMode("update").trigger(**trigger).start()


def start_stateful_stream(
    updates_df: DataFrame, table: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a RocksDB-backed stateful query that appends new and updated rows to ``table``."""
    for key, value in _ROCKSDB_STATE_SETTINGS.items():
        updates_df.sparkSession.conf.set(key, value)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.version().has(batch_id):
            # Force evaluation on replay: Spark only commits state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        table.append(batch_df, batch_id)
        table.fold()

    return start_foreach_batch(updates_df, process_batch, checkpoint, every)
