"""Helpers for starting streaming queries that write to tables.

Rows can arrive more than a year late and must still be counted, so these jobs use no watermark.
Instead, streaming state is keyed by calendar and formulary values, so the state store stays small
regardless of input volume.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Use few state stores: there are only a few thousand keys, and each store writes files in every
# batch. The scan and the partial aggregation before the shuffle still use the whole cluster.
CORES_PER_STATE_STORE, MIN_STATE_STORES = 16, 4

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

BatchHandler = Callable[[DataFrame, int], None]


def start(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``, checkpointing in ``folder``.

    Without a trigger ``interval`` such as ``"10 minutes"``, the query stops after processing all
    available data. Interrupted batches are replayed on restart, so the handler must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .option("checkpointLocation", f"{folder}/stream_progress")
        .trigger(**trigger)
        .start()
    )


def start_aggregation_query(
    totals_df: DataFrame,
    batch_handler: BatchHandler,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a low-cardinality streaming aggregation using :func:`start`.

    ``batch_handler`` receives the running totals updated by each micro-batch. They replace earlier
    values rather than incrementing them, so writing them is idempotent.
    """
    conf = totals_df.sparkSession.conf
    cores = totals_df.sparkSession.sparkContext.defaultParallelism
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    # A query copies the session config at startup, and this setting fixes its state store count.
    conf.set(_SHUFFLE_PARTITIONS, max(cores // CORES_PER_STATE_STORE, MIN_STATE_STORES))
    try:
        return start(totals_df, batch_handler, folder, interval)
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)
