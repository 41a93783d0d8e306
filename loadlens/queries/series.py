"""Queries for resampling, cleaning and feature engineering on hourly load series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators import features, series
from loadlens.operators.readings import READING_KEY, get_current_readings
from loadlens.operators.weather import STANDARD_MEASURES
from loadlens.plans import silver
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import SILVER_FEATURES
from loadlens.storage.lake import Lake

SILVER_COLUMNS = (*READING_KEY, "load_mw", *STANDARD_MEASURES, *features.BASE_FEATURES)


def get_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed load readings by region and timestamp, keeping the latest pull."""
    return get_current_readings(Landing(spark, data_dir).read("load_readings"))


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar, lag and rolling features from each region's cleaned hourly load, with no minimum history."""
    return features.hourly_features(get_latest_load(spark, data_dir))


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and return the silver table."""
    lake = Lake.scratch(spark, "silver")
    silver.build_silver(Landing(spark, data_dir), lake)
    return lake.table(SILVER_FEATURES).read().select(*SILVER_COLUMNS)


def silver_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each region's features against the silver null ratio limits."""
    return silver.contract_report(get_latest_load(spark, data_dir))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample load to hourly means on a dense grid, leaving the load null for missing hours."""
    return series.with_missing_hours(
        series.hourly_means(get_latest_load(spark, data_dir))
    ).fillna({"n_readings": 0})


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quantile bounds used to clip each region's hourly load."""
    return series.outlier_bounds(series.hourly_means(get_latest_load(spark, data_dir)))


def approx_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier bounds from the raw readings, including duplicates."""
    return series.estimate_outlier_bounds(
        Landing(spark, data_dir).read("load_readings")
    )


def clip_and_fill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly load before and after outlier clipping and gap filling."""
    readings = Landing(spark, data_dir).read("load_readings")
    return series.repair_report(get_current_readings(readings), readings)


def load_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data outages masked by gap filling, as time ranges to refetch."""
    return series.find_outages(Landing(spark, data_dir).read("load_readings"))


def calendar_features_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly calendar features using each region's local time zone and peak hours."""
    landing = Landing(spark, data_dir)
    return features.build_local_calendar(
        series.series_spans(landing.read("load_readings")), landing.read("grid_areas")
    )
