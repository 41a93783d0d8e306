"""Staging view and mart queries. Each run uses an isolated database to avoid modifying the analysts' database."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators.marts import performance_against_baseline
from loadlens.plans import marts
from loadlens.plans.silver import LOAD_ONLY, silver_rows
from loadlens.queries import AS_OF
from loadlens.queries.series import get_latest_load
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import SILVER_FEATURES
from loadlens.storage.lake import Lake


def build_marts(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Run the analytics job and return its column test results."""
    forecasts = Landing(spark, data_dir).read("forecast_log")
    return marts.build_marts(
        _build_lake_with_silver(spark, data_dir),
        forecasts,
        clock=clock,
        database=_unique_database_name(),
    )


def stg_load_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table and return the staging view over it."""
    return marts.build_staging_view(
        _build_lake_with_silver(spark, data_dir), _unique_database_name()
    )


def fct_forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the quality mart: daily MAE, RMSE and MAPE."""
    forecasts = Landing(spark, data_dir).read("forecast_log")
    return marts.build_quality_mart(
        Lake.scratch(spark, "marts"), forecasts, _unique_database_name()
    )


def fct_forecast_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the performance mart: daily error metrics, tail error and 7- and 28-day rolling MAPE."""
    forecasts = Landing(spark, data_dir).read("forecast_log")
    return marts.build_performance_mart(
        Lake.scratch(spark, "marts"), forecasts, _unique_database_name()
    )


def fct_grid_risk_windows(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Materialize and return the risk mart: forecasts from the last 48 hours, classified by relative error."""
    forecasts = Landing(spark, data_dir).read("forecast_log")
    return marts.build_risk_mart(
        Lake.scratch(spark, "marts"), forecasts, clock, _unique_database_name()
    )


def rolling_mape_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the baseline on daily and rolling MAPE."""
    return performance_against_baseline(Landing(spark, data_dir).read("forecast_log"))


def _build_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with a load-only silver table, since the marts expose no other silver data."""
    lake = Lake.scratch(spark, "marts")
    lake.table(SILVER_FEATURES).overwrite(
        silver_rows(get_latest_load(spark, data_dir), options=LOAD_ONLY)
    )
    return lake


def _unique_database_name() -> str:
    return f"{marts.DEFAULT_DATABASE}_{uuid.uuid4().hex}"
