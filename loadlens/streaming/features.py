"""Streaming jobs that build silver features and forecasts from load readings.

A single reading can change its region's clipping bounds, which can affect any hour in that region. Each micro-batch
is therefore merged into bronze first, and the affected regions are then recomputed from bronze. A series only ever
grows, so upserting by key leaves no stale rows.

A recomputation can affect every date partition. When there are many regions, these jobs therefore bucket the tables
they create by region, so a micro-batch reads and rewrites only the buckets that contain its regions.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from loadlens.execution import cached, checkpoint, estimate_task_count
from loadlens.functions.times import add_hours, timestamp_literal
from loadlens.modeling.forecaster import Forecaster
from loadlens.modeling.registry import Registry
from loadlens.operators.readings import filter_valid_readings
from loadlens.operators.series import series_spans
from loadlens.operators.supervised import DAY_AHEAD, filter_complete_rows
from loadlens.plans.bronze import upsert_load
from loadlens.plans.silver import (
    DEFAULT_OPTIONS,
    FeatureOptions,
    build_silver_rows_for_regions,
)
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import (
    BRONZE_LOAD,
    GOLD_LIVE_FORECASTS,
    SILVER_FEATURES,
    SILVER_SPANS,
    TableContract,
)
from loadlens.storage.lake import Lake
from loadlens.streaming.runner import start_stream

# With smaller or more buckets, small-file overhead outweighs the pruning. ``Lake.split_by_region`` accepts any count.
REGIONS_PER_BUCKET = 1000
MAX_BUCKETS = 1024
MAX_FILES_PER_PARTITION = 4


def start_silver_refresh(
    readings: DataFrame,
    landing: Landing,
    lake: Lake,
    every: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Incrementally refresh silver to match a full batch build. Weather and grid areas are read from ``landing``."""
    _bucket_tables_by_region(landing, lake, SILVER_FEATURES, SILVER_SPANS)

    def refresh_silver(batch_df: DataFrame) -> None:
        silver_table, (load_df, regions_df) = lake.table(
            SILVER_FEATURES
        ), _merge_load_batch(batch_df, lake)
        # The local-time step ends with a join, which may reshuffle regions and break the bucket alignment.
        num_tasks = (
            None
            if options.local_time
            else _get_bucket_aligned_task_count(load_df, silver_table.contract)
        )
        with cached(
            build_silver_rows_for_regions(
                landing, load_df, regions_df, options, num_tasks
            )
        ) as features_df:
            (
                silver_table.filled_as_dealt() if num_tasks else silver_table
            ).upsert_changed(features_df)
            lake.table(SILVER_SPANS).upsert(series_spans(features_df))

    return start_stream(readings, lake, "silver_refresh", refresh_silver, every)


def start_scoring(
    readings: DataFrame,
    landing: Landing,
    lake: Lake,
    model_version: str,
    since: datetime,
    horizon_hours: int = DAY_AHEAD,
    every: str | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Score hourly silver rows from ``since`` onward with a saved model, and rescore them when their features change.

    ``options`` must match the feature options used to train the model.
    """
    model = Forecaster.load(lake.spark, Registry(lake).model_path(model_version))
    query_name = f"scoring_h{horizon_hours}"
    # Use a private bronze table so this query can run concurrently with the one that writes the main bronze table.
    state_lake = Lake(lake.spark, lake.path("state", query_name))
    _bucket_tables_by_region(landing, lake, GOLD_LIVE_FORECASTS)

    def score_batch(batch_df: DataFrame) -> None:
        features_df = filter_complete_rows(
            build_silver_rows_for_regions(
                landing, *_merge_load_batch(batch_df, state_lake), options
            )
        )
        forecasts_df = model.predict(
            features_df.filter(col("timestamp_utc") >= timestamp_literal(since))
        ).withColumns(
            {
                "horizon_hours": lit(horizon_hours),
                "valid_ts_utc": add_hours("timestamp_utc", lit(horizon_hours)),
                "model_version": lit(model_version),
                "baseline_prediction_mw": col("lag_24"),
            }
        )
        lake.table(GOLD_LIVE_FORECASTS).upsert_changed(forecasts_df)

    return start_stream(readings, lake, query_name, score_batch, every)


def _bucket_tables_by_region(
    landing: Landing, lake: Lake, *contracts: TableContract
) -> None:
    areas_df = landing.read_if_any("grid_areas")
    num_buckets = (
        1
        if areas_df is None
        else min(math.ceil(areas_df.count() / REGIONS_PER_BUCKET), MAX_BUCKETS)
    )
    if num_buckets > 1:
        for contract in contracts:
            lake.split_by_region(contract, num_buckets)


def _get_bucket_aligned_task_count(
    load_df: DataFrame, contract: TableContract
) -> int | None:
    """Return a task count that maps each task to a single bucket, or None if a partition would get too many files.

    Tasks and buckets are both assigned by the same region hash modulo their count, so any multiple of the bucket
    count is aligned.
    """
    num_tasks = estimate_task_count(load_df)
    num_buckets = contract.region_buckets
    if (
        not num_tasks
        or "region_bucket" not in contract.partition_by
        or num_tasks // num_buckets > MAX_FILES_PER_PARTITION
    ):
        return None
    return max(num_tasks // num_buckets, 1) * num_buckets


def _merge_load_batch(batch_df: DataFrame, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Upsert a micro-batch into bronze, and return the full bronze load table and the affected regions."""
    upsert_load(lake, batch_df)
    return lake.table(BRONZE_LOAD).read_if_any(), checkpoint(
        filter_valid_readings(batch_df).select("region").distinct()
    )
