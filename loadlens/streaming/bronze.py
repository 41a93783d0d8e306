"""Streaming ingestion into the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadlens.plans.bronze import upsert_load
from loadlens.plans.ingest import land_payloads
from loadlens.storage.lake import Lake
from loadlens.streaming.runner import start_stream


def start_ingest(
    feed: str, payloads: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of one feed's payloads into its bronze table, and quarantine rejected payloads."""
    return start_stream(
        payloads,
        lake,
        f"ingest_{feed}",
        lambda batch_df: land_payloads(lake, feed, batch_df),
        every,
    )


def start_load_upsert(
    readings: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of individual load readings into bronze."""
    return start_stream(
        readings,
        lake,
        "load_upsert",
        lambda batch_df: upsert_load(lake, batch_df),
        every,
    )
