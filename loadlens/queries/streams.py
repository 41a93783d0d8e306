"""Streaming jobs that each process all available landing data and return the resulting sink table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadlens.execution import staged
from loadlens.functions.times import timestamp_literal, to_utc_or_now
from loadlens.modeling.boosting import Boosting
from loadlens.modeling.forecaster import fit
from loadlens.modeling.registry import Registry, new_version
from loadlens.operators.supervised import DAY_AHEAD, filter_complete_rows, with_targets
from loadlens.plans.ingest import DECODERS, unpivot_bronze_tables
from loadlens.plans.silver import build_silver_rows_from_landing, with_missing_measures
from loadlens.queries import AS_OF, LAST_UPDATE
from loadlens.queries.models import FEATURES
from loadlens.queries.publishing import PUBLISHED_VALUES
from loadlens.queries.series import SILVER_COLUMNS
from loadlens.sources.landing import Landing
from loadlens.storage import contracts
from loadlens.storage.lake import Lake
from loadlens.streaming.bronze import start_ingest, start_load_upsert
from loadlens.streaming.features import start_scoring, start_silver_refresh
from loadlens.streaming.forecasts import (
    start_publishing,
    start_quality_mart,
    start_risk_alerts,
)
from loadlens.streaming.freshness import start_freshness_watch
from loadlens.streaming.runner import await_streams


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payloads of all three feeds into bronze and return the stored values in long format."""
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark, "stream")
    await_streams(
        *(
            start_ingest(feed, landing.stream(f"{feed}_payloads"), lake)
            for feed in DECODERS
        )
    )
    return unpivot_bronze_tables(lake)


def stream_load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed load readings into the bronze load table and return its rows."""
    lake = Lake.scratch(spark, "stream")
    await_streams(
        start_load_upsert(Landing(spark, data_dir).stream("load_readings"), lake)
    )
    bronze_df = lake.table(contracts.BRONZE_LOAD).read_if_any()
    return bronze_df.selectExpr(
        "region", "timestamp_utc", "source_id as reading_id", "pulled_at_utc", "load_mw"
    )


def stream_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the silver table from the load readings stream and return its rows."""
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark, "stream")
    await_streams(start_silver_refresh(landing.stream("load_readings"), landing, lake))
    return with_missing_measures(
        lake.table(contracts.SILVER_FEATURES).read_if_any()
    ).select(*SILVER_COLUMNS)


def stream_score_forecasts(
    spark: SparkSession,
    data_dir: str,
    trained_at: datetime = LAST_UPDATE,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Fit a model on the labels available before ``trained_at`` and return its day-ahead forecasts from then on."""
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark, "stream")
    labelled_df = filter_complete_rows(
        with_targets(build_silver_rows_from_landing(landing), [DAY_AHEAD])
    )
    with staged(
        labelled_df.filter(col("valid_ts_utc") < timestamp_literal(trained_at))
    ) as train_df:
        model = fit(train_df, FEATURES, boosting)
    if model is not None:
        version = new_version(DAY_AHEAD, to_utc_or_now(trained_at))
        model.save(spark, Registry(lake).model_path(version))
        await_streams(
            start_scoring(
                landing.stream("load_readings"),
                landing,
                lake,
                version,
                since=trained_at,
            )
        )
    forecasts_df = lake.table(contracts.GOLD_LIVE_FORECASTS).read_if_any()
    return forecasts_df.select(
        "region",
        "timestamp_utc",
        "valid_ts_utc",
        "prediction_mw",
        "baseline_prediction_mw",
    )


def stream_publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecast stream to gold and return each region's latest day-ahead forecasts and risk levels."""
    lake = Lake.scratch(spark, "stream")
    await_streams(
        start_publishing(Landing(spark, data_dir).stream("forecast_log"), lake)
    )
    forecasts_df = lake.table(contracts.GOLD_LATEST_FORECASTS).read_if_any()
    return forecasts_df.select("region", "timestamp_utc", *PUBLISHED_VALUES)


def stream_forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily quality mart from the forecast stream and return its rows."""
    lake = Lake.scratch(spark, "stream")
    await_streams(
        start_quality_mart(Landing(spark, data_dir).stream("forecast_log"), lake)
    )
    return lake.table(contracts.GOLD_DAILY_QUALITY).read_if_any()


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all risk alerts raised by the forecast stream."""
    lake = Lake.scratch(spark, "stream")
    await_streams(
        start_risk_alerts(Landing(spark, data_dir).stream("forecast_log"), lake)
    )
    return lake.table(contracts.GOLD_RISK_ALERTS).read_if_any()


def stream_source_freshness(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Return the freshness status of each region in the load readings stream."""
    lake = Lake.scratch(spark, "stream")
    await_streams(
        start_freshness_watch(
            Landing(spark, data_dir).stream("load_readings"), lake, clock
        )
    )
    return lake.table(contracts.OPS_LOAD_FRESHNESS).read_if_any()
