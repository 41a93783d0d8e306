"""Streaming jobs that publish incoming forecasts, update the quality mart and generate risk alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from loadlens.operators.marts import daily_quality, risk_alerts
from loadlens.operators.publishing import get_latest_forecasts, build_publication
from loadlens.operators.supervised import DAY_AHEAD
from loadlens.storage.contracts import (
    GOLD_DAILY_QUALITY,
    GOLD_LATEST_FORECASTS,
    GOLD_RISK_ALERTS,
)
from loadlens.storage.lake import Lake
from loadlens.streaming.runner import start_stream


def start_publishing(
    forecasts: DataFrame,
    lake: Lake,
    horizon_hours: int = DAY_AHEAD,
    every: str | None = None,
) -> StreamingQuery:
    """Keep each region's latest forecasts, risk ranks and stress index up to date.

    An hour that leaves the latest window can never re-enter it, so the published rows are the only state needed.
    """

    def merge_forecasts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return build_publication(
            get_latest_forecasts(existing_df.unionByName(updates_df))
        )

    def publish_batch(batch_df: DataFrame) -> None:
        lake.table(GOLD_LATEST_FORECASTS).merge(
            build_publication(get_latest_forecasts(batch_df)), merge_forecasts
        )

    horizon_df = forecasts.filter(col("horizon_hours") == horizon_hours)
    return start_stream(
        horizon_df, lake, f"publishing_h{horizon_hours}", publish_batch, every
    )


def start_quality_mart(
    forecasts: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep the daily forecast error metrics up to date.

    Duplicate rows count toward the metrics, so a replayed batch can't be detected from the data alone. The running
    sums are therefore kept in Spark's state store, which rolls back with a failed batch, and only the daily
    aggregates that changed are upserted.
    """
    daily_metrics_df = daily_quality(forecasts, count("*").alias("n_rows"))
    return start_stream(
        daily_metrics_df,
        lake,
        "quality_mart",
        lake.table(GOLD_DAILY_QUALITY).upsert,
        every,
        "update",
    )


def start_risk_alerts(
    forecasts: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append one alert per risky forecast, deduplicating against the alerts table with no time limit."""
    alerts_table = lake.table(GOLD_RISK_ALERTS)
    return start_stream(
        forecasts,
        lake,
        "risk_alerts",
        lambda batch_df: alerts_table.append_new(risk_alerts(batch_df)),
        every,
    )
