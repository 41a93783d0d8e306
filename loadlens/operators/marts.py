"""Forecast data marts for analysts: daily error metrics, their rolling means, and risk levels.

Percentage errors here divide by the signed target with no floor, unlike those used for champion selection.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, expr, percentile_approx, when

from loadlens.functions.numbers import finite_or_null, is_finite
from loadlens.functions.times import timestamp_literal, utc_date
from loadlens.operators.metrics import TAIL_QUANTILE
from loadlens.operators.series import SKETCH_ACCURACY
from loadlens.operators.supervised import REGION_HORIZON

DAY_KEY = ("region", "forecast_date", "horizon_hours")
ROLLING_DAYS = (7, 28)

# Relative error thresholds for the risk levels, and the lookback period for risk reporting.
HIGH_RISK_ABOVE = 0.10
MEDIUM_RISK_ABOVE = 0.05
RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")
RISK_LOOKBACK_HOURS = 48


def with_errors(forecasts: DataFrame) -> DataFrame:
    """Add ``forecast_date``, ``absolute_error``, ``ape`` and ``risk_level``. Non-finite values become null."""
    ape = col("ape")
    risk_level = (
        when(ape > HIGH_RISK_ABOVE, "HIGH")
        .when(ape > MEDIUM_RISK_ABOVE, "MEDIUM")
        .otherwise("LOW")
    )
    return (
        forecasts.withColumns(
            {
                "target_mw": finite_or_null("target_mw"),
                "prediction_mw": finite_or_null("prediction_mw"),
            }
        )
        .selectExpr("*", "abs(target_mw - prediction_mw) as absolute_error")
        .selectExpr("*", "try_divide(absolute_error, target_mw) as ape")
        .withColumns(
            {"risk_level": risk_level, "forecast_date": utc_date("timestamp_utc")}
        )
    )


def daily_quality(forecasts: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute MAE, RMSE, MAPE and any extra ``aggregates`` per region, day and horizon. Supports streaming input."""
    return (
        with_errors(forecasts)
        .groupBy(*DAY_KEY)
        .agg(
            expr("avg(absolute_error) as mae"),
            expr("sqrt(avg(absolute_error * absolute_error)) as rmse"),
            expr("100 * avg(ape) as mape"),
            *aggregates,
        )
    )


def model_performance(forecasts: DataFrame) -> DataFrame:
    """Return ``daily_quality`` plus the approximate 90th percentile of absolute error and rolling means of MAPE."""
    p90_error = percentile_approx(
        "absolute_error", TAIL_QUANTILE, SKETCH_ACCURACY
    ).alias("p90_absolute_error")
    return _with_rolling_means(daily_quality(forecasts, p90_error), ["mape"])


def performance_against_baseline(forecasts: DataFrame) -> DataFrame:
    """Compute daily and rolling MAPE for the model and the baseline, using only rows where both can be scored."""
    daily_metrics = (
        with_errors(forecasts.filter(is_finite("baseline_prediction_mw")))
        .filter("ape is not null")
        .groupBy(*DAY_KEY)
        .agg(
            expr("100 * avg(ape) as mape"),
            expr(
                "100 * avg(abs(target_mw - baseline_prediction_mw) / target_mw) as baseline_mape"
            ),
        )
    )
    return _with_rolling_means(daily_metrics, ["mape", "baseline_mape"])


def risk_windows(
    forecasts: DataFrame, as_of: datetime, lookback_hours: int = RISK_LOOKBACK_HOURS
) -> DataFrame:
    """Return all forecasts from ``lookback_hours`` before ``as_of`` onwards, with their risk levels."""
    recent = forecasts.filter(
        col("timestamp_utc")
        >= timestamp_literal(as_of - timedelta(hours=lookback_hours))
    )
    return with_errors(recent).select(
        "region",
        "timestamp_utc",
        "horizon_hours",
        "target_mw",
        "prediction_mw",
        "absolute_error",
        "ape",
        "risk_level",
    )


def risk_alerts(forecasts: DataFrame) -> DataFrame:
    """Return the MEDIUM and HIGH risk forecasts, deduplicating repeated deliveries."""
    alerts = with_errors(forecasts).filter("risk_level != 'LOW'")
    return alerts.select(
        "forecast_id", "region", "timestamp_utc", "horizon_hours", "ape", "risk_level"
    ).distinct()


def _with_rolling_means(daily_metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add trailing means of ``columns``. Window frames are row-based, so missing days extend their date range."""
    date_window = Window.partitionBy(*REGION_HORIZON).orderBy("forecast_date")
    return daily_metrics.withColumns(
        {
            f"{name}_{days}d_rolling": avg(name).over(
                date_window.rowsBetween(1 - days, 0)
            )
            for days in ROLLING_DAYS
            for name in columns
        }
    )
