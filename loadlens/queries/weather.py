"""Queries that pivot station weather to wide format and join it to each region's hourly grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators.features import BASE_FEATURES, feature_availability
from loadlens.operators.readings import READING_KEY
from loadlens.operators.series import explode_span_hours, series_spans
from loadlens.operators.weather import (
    attach_weather,
    average_per_hour,
    find_measures,
    measure_coverage,
    pivot_measures,
    unpivot_measures,
    filter_valid_observations,
    with_station,
)
from loadlens.plans.silver import ALL_MEASURES, build_silver
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import BRONZE_WEATHER, SILVER_FEATURES
from loadlens.storage.lake import Lake


def weather_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot temperature, humidity and wind speed to one row per station and timestamp."""
    return pivot_measures(_read_observations(Landing(spark, data_dir)))


def weather_pivot_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table with every observed measure and return each column's non-null coverage per station."""
    observations_df = _read_observations(Landing(spark, data_dir))
    table = Lake.scratch(spark, "weather").table(BRONZE_WEATHER)
    table.overwrite(pivot_measures(observations_df, find_measures(observations_df)))
    return measure_coverage(table.read())


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join on-the-hour weather to each region's hourly grid, fill gaps and flag the matched rows."""
    return attach_weather(
        _build_station_hours(Landing(spark, data_dir)),
        weather_pivot(spark, data_dir),
        "matched",
    )


def join_weather_hour_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly mean weather, which includes off-the-hour observations, to each region's hourly grid."""
    return attach_weather(
        _build_station_hours(Landing(spark, data_dir)),
        average_per_hour(weather_pivot(spark, data_dir)),
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's available features and whether it has enough complete rows for training."""
    landing = Landing(spark, data_dir)
    spans_df = series_spans(landing.read("load_readings"))
    return feature_availability(
        spans_df, _read_observations(landing), landing.read("grid_areas")
    )


def silver_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table with every observed measure and return its weather features in long format."""
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark, "silver")
    build_silver(landing, lake, options=ALL_MEASURES)
    weather_df = lake.table(SILVER_FEATURES).read().drop("load_mw", *BASE_FEATURES)
    return unpivot_measures(weather_df, READING_KEY).filter("value is not null")


def _read_observations(landing: Landing) -> DataFrame:
    return filter_valid_observations(landing.read("weather_observations"))


def _build_station_hours(landing: Landing) -> DataFrame:
    spans_df = with_station(
        series_spans(landing.read("load_readings")), landing.read("grid_areas")
    )
    return explode_span_hours(spans_df).select("region", "timestamp_utc", "station_id")
