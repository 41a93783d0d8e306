"""Queries for the outputs published from registered model runs and their logged forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, when

from loadlens.execution import cached
from loadlens.functions.times import add_hours, timestamp_literal
from loadlens.operators import publishing, settlement
from loadlens.operators.publishing import FORECAST_KEY
from loadlens.operators.readings import get_current_readings
from loadlens.operators.supervised import DAY_AHEAD
from loadlens.plans import publish, track_record
from loadlens.queries import AS_OF, LAST_UPDATE
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import (
    GOLD_FORECASTS,
    GOLD_LATEST_FORECASTS,
    GOLD_METRICS,
    GOLD_SETTLEMENTS,
)
from loadlens.storage.documents import Documents
from loadlens.storage.lake import Lake

PUBLISHED_VALUES = (
    "model_version",
    "target_mw",
    "prediction_mw",
    "abs_error",
    "risk_rank",
    "peak_stress_index",
)


def publish_gold(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Run the publish job and return each region's latest day-ahead forecasts with their risk metrics."""
    lake = Lake.scratch(spark, "publish")
    publish.publish_forecasts(Landing(spark, data_dir), lake, clock=clock)
    valid_ts = add_hours("timestamp_utc", "horizon_hours").alias("valid_ts_utc")
    return (
        lake.table(GOLD_LATEST_FORECASTS)
        .read()
        .select("region", "timestamp_utc", valid_ts, *PUBLISHED_VALUES)
    )


def serving_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each region's nested serving document as JSON and read it back."""
    landing = Landing(spark, data_dir)
    all_runs = landing.read("model_runs")
    runs = publish.get_runs_to_publish(all_runs)
    holdouts = publishing.get_run_holdouts(runs, landing.read("forecast_log"))
    published = publishing.build_publication(
        publishing.filter_valid_forecasts(holdouts)
    )
    documents = Documents.serving(Lake.scratch(spark, "serving"), DAY_AHEAD)
    documents.overwrite(
        publishing.build_serving_documents(
            all_runs.select("region").distinct(), runs, published
        )
    )
    return documents.read()


def forecast_metrics_daily(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Write and return the gold metrics, computed over the full holdout set of each region's latest run."""
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark, "metrics")
    runs = publish.get_runs_to_publish(landing.read("model_runs"))
    with cached(
        publishing.get_run_holdouts(runs, landing.read("forecast_log"))
    ) as holdouts:
        publish.record_metrics(lake, runs, holdouts, clock)
    return lake.table(GOLD_METRICS).read()


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five features by importance for each registered model."""
    runs = Landing(spark, data_dir).read("model_runs")
    ranked = runs.select(
        "*", posexplode(publishing.top_drivers("importances")).alias("place", "entry")
    )
    return ranked.selectExpr(
        "model_version",
        "place + 1 as driver_rank",
        "region",
        "horizon_hours",
        "entry.*",
    )


def model_registry_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current models as one JSON document per region and read them back as one row per model."""
    documents = Documents.current_models(Lake.scratch(spark, "registry-export"))
    documents.overwrite(
        publishing.build_registry_documents(Landing(spark, data_dir).read("model_runs"))
    )
    models = documents.read().selectExpr(
        "region", "explode(models) as (horizon, model)"
    )
    return models.selectExpr("region", "int(horizon) as horizon_hours", "model.*")


def gold_history_merge(
    spark: SparkSession, data_dir: str, last_update: datetime = LAST_UPDATE
) -> DataFrame:
    """Upsert forecasts from runs since ``last_update`` and return the gold history with each row's merge action."""
    forecasts = Landing(spark, data_dir).read("forecast_log")
    lake = Lake.scratch(spark, "history")
    is_prior_run = col("run_ts_utc") < timestamp_literal(last_update)
    publish.merge_history(lake, forecasts.filter(is_prior_run))
    publish.merge_history(lake, forecasts.filter(~is_prior_run))
    existing_keys = (
        publishing.filter_valid_forecasts(forecasts.filter(is_prior_run))
        .select(*FORECAST_KEY)
        .distinct()
    )
    merge_action = (
        when(is_prior_run, "kept")
        .when(col("existed"), "replaced")
        .otherwise("inserted")
    )
    return (
        lake.table(GOLD_FORECASTS)
        .read()
        .join(
            existing_keys.withColumn("existed", lit(True)), list(FORECAST_KEY), "left"
        )
        .withColumn("merge_action", merge_action)
        .drop("forecast_id", "baseline_prediction_mw", "is_peak_hour", "existed")
    )


def gold_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold history and compare the accuracy of all published day-ahead forecasts with the baseline."""
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark, "track-record")
    track_record.rebuild_history(
        landing.read("model_runs"), landing.read("forecast_log"), lake
    )
    return settlement.historical_accuracy(lake.table(GOLD_FORECASTS).read_if_any())


def settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each issued forecast to the actual load for its target hour, with a status explaining missing actuals."""
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark, "settlement")
    track_record.store_forecast_actuals(
        landing.read("forecast_log"),
        get_current_readings(landing.read("load_readings")),
        lake,
    )
    return lake.table(GOLD_SETTLEMENTS).read_if_any()


def daily_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hours with the largest absolute day-ahead error per region and day."""
    return publishing.daily_risk_events(
        _read_day_ahead_forecasts(spark, data_dir)
    ).select(
        "region",
        "forecast_date",
        "risk_rank",
        "timestamp_utc",
        "target_mw",
        "prediction_mw",
        "abs_error",
    )


def peak_stress_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling peak stress index for every hour of each region's day-ahead history."""
    return publishing.peak_stress_history(
        _read_day_ahead_forecasts(spark, data_dir)
    ).drop("horizon_hours")


def _read_day_ahead_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Landing(spark, data_dir)
        .read("forecast_log")
        .filter(col("horizon_hours") == DAY_AHEAD)
    )
