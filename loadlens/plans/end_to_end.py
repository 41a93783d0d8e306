"""End-to-end pipeline from landed payloads to published forecasts."""

from __future__ import annotations

import json
import secrets
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from loadlens.functions.times import to_utc_or_now
from loadlens.modeling.boosting import Boosting
from loadlens.modeling.registry import Registry
from loadlens.operators.backfill import DEFAULT_LOOKBACK_HOURS
from loadlens.operators.publishing import UNKNOWN
from loadlens.operators.supervised import DAY_AHEAD, TRAIN_SHARE
from loadlens.plans.audit import Report
from loadlens.plans.ingest import ingest_feeds
from loadlens.plans.publish import get_runs_to_publish, publish_forecasts
from loadlens.plans.silver import DEFAULT_OPTIONS, FeatureOptions, build_silver
from loadlens.plans.train import train_and_evaluate
from loadlens.sources.landing import Landing
from loadlens.storage import files
from loadlens.storage.contracts import (
    BRONZE_LOAD,
    GOLD_LATEST_FORECASTS,
    SILVER_FEATURES,
)
from loadlens.storage.lake import Lake


def run_end_to_end(
    landing: Landing,
    lake: Lake,
    *,
    clock: datetime | None = None,
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS,
    horizon_hours: int = DAY_AHEAD,
    strict: bool = False,
    options: FeatureOptions = DEFAULT_OPTIONS,
    train_share: float = TRAIN_SHARE,
    commit_hash: str = UNKNOWN,
    boosting: Boosting = Boosting(),
) -> Report:
    """Ingest, build silver, train models for the 1-hour and ``horizon_hours`` horizons, and publish the latter.

    Each stage reads the previous stage's stored output, and a failure aborts the run. The stage reports are
    returned and also written to a single JSON file.
    """
    clock = to_utc_or_now(clock)
    train_kwargs = dict(
        horizons=sorted({1, horizon_hours}), train_share=train_share, boosting=boosting
    )
    summary = {
        "clock_utc": clock.isoformat(),
        "summary_path": lake.path(
            "run_summaries", f"{clock:%Y%m%d%H%M%S}-{secrets.token_hex(4)}.json"
        ),
        "ingest": ingest_feeds(
            landing, lake, clock=clock, lookback_hours=lookback_hours, strict=strict
        ),
        "silver": build_silver(
            lake, lake, areas=landing.read_if_any("grid_areas"), options=options
        ),
        "train": train_and_evaluate(lake, commit_hash=commit_hash, **train_kwargs),
        "publish": publish_forecasts(
            lake, lake, clock=clock, horizon_hours=horizon_hours
        ),
    }
    files.write_text(lake.spark, summary["summary_path"], json.dumps(summary, indent=2))
    return summary


def region_overview(lake: Lake, horizon_hours: int = DAY_AHEAD) -> DataFrame:
    """Summarize each region in bronze load: row counts per layer, model metrics and peak stress index."""
    bronze = (
        lake.table(BRONZE_LOAD)
        .read()
        .groupBy("region")
        .agg(count("*").alias("bronze_rows"))
    )
    silver = (
        lake.table(SILVER_FEATURES)
        .read()
        .groupBy("region")
        .agg(count("*").alias("silver_rows"))
    )
    training_stats = get_runs_to_publish(
        Registry(lake).entries(), horizon_hours
    ).selectExpr(
        "region",
        "n_train",
        "n_test",
        "baseline_metrics.mae as baseline_mae",
        "metrics.mae",
        "champion",
    )
    forecast_stats = (
        lake.table(GOLD_LATEST_FORECASTS)
        .read()
        .filter(col("horizon_hours") == horizon_hours)
        .groupBy("region")
        .agg(
            expr("int(count(*)) as n_published"),
            expr("int(count(risk_rank)) as n_risk_windows"),
            F.max("timestamp_utc").alias("last_origin_utc"),
            F.max("peak_stress_index").alias("peak_stress_index"),
        )
    )
    count_columns = [
        "bronze_rows",
        "silver_rows",
        "n_train",
        "n_test",
        "n_published",
        "n_risk_windows",
    ]
    return (
        bronze.join(silver, "region", "left")
        .join(training_stats, "region", "left")
        .join(forecast_stats, "region", "left")
        .fillna(0, count_columns)
        .select(
            "region",
            *count_columns,
            "last_origin_utc",
            "baseline_mae",
            "mae",
            "champion",
            "peak_stress_index",
        )
    )
