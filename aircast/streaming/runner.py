"""Run a streaming query with a `foreachBatch` sink that updates tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    folder: str,
    every: str | None,
) -> None:
    """Call `process_batch` on each micro-batch, checkpointing under `folder`.

    Blocks until all available files are processed or, if `every` sets a trigger interval, until the query is stopped.
    An interrupted batch is replayed after a restart, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
