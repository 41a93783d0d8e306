"""Labelled training sets, train/test splits and naive baseline backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadlens.operators.features import hourly_features
from loadlens.operators.metrics import error_metrics
from loadlens.operators.series import repair_series, series_spans
from loadlens.operators.supervised import (
    REGION_HORIZON,
    holdout_hours,
    build_leakage_free_training_set,
    build_training_set,
    unsplittable_regions,
    with_targets,
)
from loadlens.plans.silver import MIN_SERIES_HOURS
from loadlens.queries.series import get_latest_load
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import SILVER_SEALED_TRAINING_SET, SILVER_TRAINING_SET
from loadlens.storage.lake import Lake


def multi_horizon_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training set for the hour-ahead and day-ahead horizons and return its labels."""
    table = Lake.scratch(spark, "training-set").table(SILVER_TRAINING_SET)
    table.overwrite(with_targets(hourly_features(get_latest_load(spark, data_dir))))
    return table.read().select(
        *REGION_HORIZON, "timestamp_utc", "valid_ts_utc", "load_mw", "target_mw"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign hours to the train or test split. Regions with too little history are written to a report."""
    spans_df = series_spans(Landing(spark, data_dir).read("load_readings"))
    Lake.scratch(spark, "split").write_report(
        "unsplittable_regions", unsplittable_regions(spans_df)
    )
    split_df = build_training_set(hourly_features(get_latest_load(spark, data_dir)))
    return split_df.select(*REGION_HORIZON, "timestamp_utc", "target_mw", "split")


def leak_free_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a day-ahead training set with no leakage from the test period into training rows."""
    table = Lake.scratch(spark, "sealed-set").table(SILVER_SEALED_TRAINING_SET)
    table.overwrite(build_leakage_free_training_set(get_latest_load(spark, data_dir)))
    return table.read().select(
        "region",
        "timestamp_utc",
        "split",
        "lower_mw",
        "upper_mw",
        "lag_24",
        "target_mw",
    )


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for the seasonal naive baseline (the load 24 hours before the forecast origin)."""
    metrics = ["n_pairs", "mae", "rmse", "mape"]
    baseline_columns = {"": "baseline_prediction_mw"}
    scores_df = error_metrics(
        _build_holdout(spark, data_dir),
        REGION_HORIZON,
        metrics,
        baseline_columns,
        bounded=True,
    )
    return scores_df.withColumnRenamed("n_pairs", "n_test")


def aligned_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout MAE for the naive baseline and the aligned baseline (the load 24 hours before the target)."""
    return (
        _build_holdout(spark, data_dir)
        .groupBy(*REGION_HORIZON)
        .agg(
            expr("count(*) as n_test"),
            expr("avg(abs(target_mw - baseline_prediction_mw)) as naive_mae"),
            expr("avg(abs(target_mw - aligned_prediction_mw)) as aligned_mae"),
        )
    )


def _build_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_hours(
        repair_series(get_latest_load(spark, data_dir)), MIN_SERIES_HOURS
    )
