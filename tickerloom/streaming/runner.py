"""Helpers for running streaming queries that write to a warehouse.

Corrections can arrive arbitrarily late, so an event-time watermark could never evict these jobs' state. State is
therefore kept in warehouse tables instead of executor memory, and each batch reads only the monthly partitions it
affects. Spark retries interrupted batches, so every batch handler is idempotent, even after a partial write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.warehouse.store import Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    process_batch: Callable[[Warehouse, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch of `df`, resuming from the warehouse's checkpoint for `name`.

    If `every` is a trigger interval such as "5 minutes", the query keeps running. Otherwise it processes all
    available data and stops.
    """
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(lambda batch, _: process_batch(warehouse, batch))
        .start()
    )


def create_small_state_session(
    spark: SparkSession, num_partitions: int = 2
) -> SparkSession:
    """Create a separate session with the same config but few shuffle partitions, for streams with little state.

    A stream has one state store per shuffle partition, and each store writes files in every batch.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session
