"""Backfill job: load requested history into bronze in resumable steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from loadlens.execution import cached, checkpoint
from loadlens.functions.times import SECONDS_PER_DAY
from loadlens.operators.backfill import (
    DEFAULT_CHUNK_DAYS,
    WINDOW_KEY,
    filter_readings_in_windows,
    plan_windows,
    get_rejected_requests,
    summarize_windows,
)
from loadlens.operators.readings import filter_valid_readings, deduplicate_readings
from loadlens.plans.audit import Report, audited
from loadlens.plans.bronze import to_bronze_rows, merge_readings
from loadlens.storage.contracts import BRONZE_LOAD, OPS_BACKFILL_CHUNKS
from loadlens.storage.lake import Lake

DEFAULT_STEP_DAYS = DEFAULT_CHUNK_DAYS


def backfill_load(
    requests: DataFrame,
    readings: DataFrame,
    lake: Lake,
    *,
    step_days: int = DEFAULT_STEP_DAYS,
) -> Report:
    """Merge the requested readings into bronze and record a summary of each chunk.

    Chunks that end in the same ``step_days`` period are batched across requests into one step, which scans only their
    time range. Chunks are recorded after their readings are written and are skipped on later runs, so an interruption
    loses at most one step and retrying it is idempotent. Requests that cannot be split into chunks are listed in
    the ``refused_backfill_requests`` report. Steps with no readings are recorded in a single write.
    """
    with audited(lake, "backfill") as report:
        if step_days <= 0:
            raise ValueError("step_days must be positive")
        lake.write_report("refused_backfill_requests", get_rejected_requests(requests))
        ledger = lake.table(OPS_BACKFILL_CHUNKS)
        step_seconds = step_days * SECONDS_PER_DAY
        step = floor(unix_seconds("window_end_utc") / step_seconds)
        unprocessed = plan_windows(requests).join(
            ledger.read_if_any().hint("merge"), list(WINDOW_KEY), "left_anti"
        )
        pending = checkpoint(unprocessed.withColumn("step", step))
        candidate_periods, empty_periods = _split_by_readings(
            _plan_periods(pending), readings, step_seconds
        )
        if empty_periods:
            windows = pending.filter(
                col("step").isin([period.step for period in empty_periods])
            )
            ledger.append(summarize_windows(readings.limit(0), windows))
        report["chunks_loaded"] = sum(period.n_chunks for period in empty_periods)
        for period in candidate_periods:
            windows = pending.filter(col("step") == period.step)
            start, end = (
                timestamp_seconds(lit(seconds))
                for seconds in (period.start, period.end)
            )
            period_readings = readings.filter(
                (col("timestamp_utc") >= start) & (col("timestamp_utc") < end)
            )
            with cached(
                to_bronze_rows(
                    filter_readings_in_windows(
                        deduplicate_readings(period_readings), windows
                    )
                )
            ) as bronze_df:
                if BRONZE_LOAD.check(bronze_df, allow_empty=True):
                    merge_readings(lake, BRONZE_LOAD, bronze_df)
                ledger.append(summarize_windows(bronze_df, windows))
            report["chunks_loaded"] += period.n_chunks
    return report


def _plan_periods(pending: DataFrame) -> list[Row]:
    """Return the steps, newest first, each with its chunk count and its time range in epoch seconds."""
    periods = pending.groupBy("step").agg(
        count("*").alias("n_chunks"),
        unix_seconds(F.min("window_start_utc")).alias("start"),
        unix_seconds(F.max("window_end_utc")).alias("end"),
    )
    return sorted(periods.collect(), reverse=True)


def _split_by_readings(
    periods: list[Row], readings: DataFrame, step_seconds: int
) -> tuple[list[Row], list[Row]]:
    """Split periods into those that may contain readings and those known to be empty, using a single scan."""
    steps = (
        filter_valid_readings(readings)
        .select(floor(unix_seconds("timestamp_utc") / step_seconds))
        .distinct()
    )
    step_starts = (
        [step * step_seconds for (step,) in steps.collect()] if periods else []
    )
    candidates = [
        period
        for period in periods
        if any(
            period.start - step_seconds < start < period.end for start in step_starts
        )
    ]
    return candidates, [period for period in periods if period not in candidates]
