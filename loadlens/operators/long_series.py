"""Feature engineering for series that span decades, usually because of a single outlier timestamp.

Such a series has few readings but millions of hours, too many for one task when windowing by region. Load and
weather are therefore joined and filled on the observed hours only. Missing hours are then forward-filled in time
slices, each of which overlaps the preceding week so that lags can be computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead

from loadlens.functions.columns import quoted
from loadlens.functions.times import epoch_hour, hour_start
from loadlens.operators.features import (
    WARM_UP_HOURS,
    localize_calendar_features,
    with_features,
)
from loadlens.operators.groups import HotGroups, find_hot_groups_from_counts
from loadlens.operators.readings import READING_KEY
from loadlens.operators.series import (
    time_ordered_window,
    clip_outliers,
    fill_gaps,
    hourly_means,
    series_spans,
)
from loadlens.operators.weather import measure_columns, filter_on_the_hour, with_station

SLICE_HOURS = 50_000


def find_long_series(readings: DataFrame) -> HotGroups | None:
    """Find the regions that span too many hours for one task, using a single aggregation over the readings."""
    return find_hot_groups_from_counts(
        series_spans(readings), ["region"], col("n_hours")
    )


def sliced_features(
    load: DataFrame,
    weather: DataFrame | None = None,
    areas: DataFrame | None = None,
    *,
    local_time: bool = False,
) -> DataFrame:
    """Compute the same rows as ``hourly_features``, using extra shuffles so that no task holds an entire series."""
    observed = clip_outliers(hourly_means(load)).select(*READING_KEY, "load_mw")
    if weather is not None:
        region_weather = _weather_within_spans(
            with_station(series_spans(load), areas), weather
        )
        observed = fill_gaps(
            observed.join(region_weather, list(READING_KEY), "full"),
            ["load_mw", *measure_columns(weather)],
        )
    slice_window = Window.partitionBy("region", "_slice").orderBy("timestamp_utc")
    features = (
        with_features(_replicate_into_slices(observed), slice_window)
        .filter("not _borrowed")
        .drop("_slice", "_borrowed")
    )
    return localize_calendar_features(features, areas) if local_time else features


def _weather_within_spans(spans: DataFrame, weather: DataFrame) -> DataFrame:
    is_within_span = epoch_hour("timestamp_utc").between(
        col("first_hour"), col("last_hour")
    )
    observations = spans.join(filter_on_the_hour(weather), "station_id").filter(
        is_within_span
    )
    return observations.select(*READING_KEY, *map(quoted, measure_columns(weather)))


def _replicate_into_slices(observed: DataFrame) -> DataFrame:
    """Replicate each row to the slices that need it, then forward-fill missing hours after the shuffle."""
    n_partitions = int(observed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hour = epoch_hour("timestamp_utc")
    intervals = observed.withColumns(
        {
            "_first": hour,
            "_last": coalesce(lead(hour).over(time_ordered_window()) - 1, hour),
        }
    )
    slice_start = f"_slice * {SLICE_HOURS}"
    slices = f"sequence(floor(_first / {SLICE_HOURS}), floor((_last + {WARM_UP_HOURS}) / {SLICE_HOURS}))"
    hours = f"sequence(greatest(_first, {slice_start} - {WARM_UP_HOURS}), least(_last, {slice_start} + {SLICE_HOURS - 1}))"
    return (
        intervals.selectExpr("*", f"explode({slices}) as _slice")
        .repartition(n_partitions, "region", "_slice")
        .selectExpr("*", f"explode({hours}) as _hour")
        .withColumns(
            {
                "timestamp_utc": hour_start("_hour"),
                "_borrowed": expr(f"_hour < {slice_start}"),
            }
        )
        .drop("_first", "_last", "_hour")
    )
