"""Write each micro-batch exactly once, as a snapshot versioned by its batch ID."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from houselights.sources.scratch import new_scratch_path, scratch_scope, write_and_scan
from houselights.streaming.ledger import LogStore, LogSpec

BatchHandler = Callable[[DataFrame, LogStore], Mapping[LogSpec, DataFrame]]


def start_snapshot_sink(
    stream_df: DataFrame,
    out_dir: str,
    batch_handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `batch_handler` and commit its output to the logs.

    A batch replayed after a restart is skipped if its snapshot was committed, and rewritten
    otherwise. Without a trigger `interval`, such as "1 minute", the query stops once it has
    processed all available data.
    """
    spark = stream_df.sparkSession
    log_store = LogStore(spark, out_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Materialize every batch exactly once, even if skipped, so the streaming state commits.
            # Read it back in the caller's session, where adaptive query execution is enabled.
            batch_df = write_and_scan(spark, batch_df, new_scratch_path(spark, "batch"))
            if batch_id > log_store.version:
                log_store.commit(batch_id, batch_handler(batch_df, log_store))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )
