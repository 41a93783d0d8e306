"""Freshness monitoring that detects regions with stale load readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadlens.functions.times import to_utc_or_now
from loadlens.operators.quality import get_latest_timestamps, with_freshness
from loadlens.storage.contracts import OPS_LOAD_FRESHNESS
from loadlens.storage.lake import Lake
from loadlens.streaming.runner import start_stream


def start_freshness_watch(
    readings: DataFrame,
    lake: Lake,
    clock: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Write the freshness status of every region seen so far, on startup and on each trigger.

    Freshness is evaluated as of ``clock``, or the current time if it is None. Spark only runs a micro-batch when
    there is new input, so a heartbeat source keeps the status updating even if the entire feed stops.
    The state is one timestamp per region.
    """

    def write_freshness(latest_df: DataFrame) -> None:
        lake.table(OPS_LOAD_FRESHNESS).overwrite(
            with_freshness(latest_df, to_utc_or_now(clock))
        )

    heartbeat_df = lake.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    events_df = readings.select("region", "timestamp_utc").unionByName(
        heartbeat_df, allowMissingColumns=True
    )
    return start_stream(
        get_latest_timestamps(events_df, "region"),
        lake,
        "freshness_watch",
        write_freshness,
        every,
        "complete",
    )
