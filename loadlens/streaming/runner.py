"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadlens.storage.lake import Lake


def start_stream(
    stream_df: DataFrame,
    lake: Lake,
    checkpoint_name: str,
    handle_batch: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, resuming from the named checkpoint in the lake if it exists.

    ``every`` sets a processing-time trigger interval, such as ``"1 hour"``, and keeps the query running.
    If it is omitted, the query processes all available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, _: handle_batch(batch_df))
        .option("checkpointLocation", lake.path("checkpoints", checkpoint_name))
        .trigger(**trigger)
        .start()
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, raising the first failure. All queries are stopped on exit."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
