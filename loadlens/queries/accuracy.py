"""Accuracy metrics and champion selection for the logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.functions.times import utc_date
from loadlens.operators import metrics
from loadlens.operators.supervised import REGION_HORIZON
from loadlens.sources.landing import Landing


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six error metrics per region and horizon."""
    return metrics.error_metrics(_read_forecasts(spark, data_dir), REGION_HORIZON)


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six error metrics per region and horizon, separately for peak and off-peak hours."""
    return metrics.segment_metrics(_read_forecasts(spark, data_dir))


def pooled_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six error metrics per horizon across all regions, with exact percentiles."""
    metric_names = ["n_regions", "n_pairs", *metrics.METRICS]
    return metrics.error_metrics(
        _read_forecasts(spark, data_dir), ["horizon_hours"], metric_names
    )


def approx_pooled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per day and horizon across all regions, with approximate percentiles."""
    forecasts = _read_forecasts(spark, data_dir).withColumn(
        "forecast_date", utc_date("timestamp_utc")
    )
    return metrics.estimate_error_metrics(forecasts, ["forecast_date", "horizon_hours"])


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the more accurate of the model and the baseline for each logged run."""
    return metrics.run_champions(
        _read_forecasts(spark, data_dir), ["model_version", *REGION_HORIZON]
    )


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive training runs with the same champion, per region and horizon."""
    return metrics.champion_streaks(_read_forecasts(spark, data_dir))


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("forecast_log")
