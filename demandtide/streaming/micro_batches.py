"""Helpers for writing streams to tables in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from demandtide.sources.tables import MergeTable
from demandtide.sources.warehouse import Warehouse


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch(df, batch_id)`` on all new input since the last run with this ``checkpoint_name``.

    A streaming aggregation emits only its updated groups. After a failure, Spark replays the unfinished
    batch with the same rows and ID, so ``process_batch`` must be idempotent.
    """
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.path("checkpoints", checkpoint_name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_aggregate(
    aggregates: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    table: MergeTable,
    key_columns: Sequence[str],
) -> None:
    """Process the available batches of a stream grouped by ``key_columns``, upserting updated groups into ``table``."""
    # Spark doesn't coalesce the partitions of a stateful stream, so each would write its own small files.
    n_writers = warehouse.spark.sparkContext.defaultParallelism
    process_available_batches(
        aggregates,
        warehouse,
        checkpoint_name,
        lambda updates, _: table.upsert(updates.coalesce(n_writers), key_columns),
    )
