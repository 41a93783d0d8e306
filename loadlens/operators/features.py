"""Feature engineering for hourly load series: calendar, lags, rolling statistics and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lag,
    lit,
    sort_array,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from loadlens.execution import checkpoint
from loadlens.functions.calendar import CALENDAR_FEATURES, calendar_columns
from loadlens.functions.columns import quoted
from loadlens.functions.times import epoch_hour, floor_hour
from loadlens.operators.groups import salted_join
from loadlens.operators.readings import READING_KEY
from loadlens.operators.series import (
    time_ordered_window,
    explode_span_hours,
    repair_series,
)
from loadlens.operators.weather import attach_weather, with_station

# The previous hour, and the same hour a day and a week before.
LAG_HOURS = (1, 24, 168)
ROLLING_HOURS = 24
WARM_UP_HOURS = max(LAG_HOURS)

HISTORY_FEATURES = ("lag_1", "lag_24", "lag_168", "roll_mean_24", "roll_std_24")
BASE_FEATURES = (*CALENDAR_FEATURES, *HISTORY_FEATURES)
# Key and label columns, which are never used as features.
NON_FEATURES = ("timestamp_utc", "target_mw", "load_mw", "region")

# IANA names that Java resolves but does not list.
_FIXED_OFFSET_ZONES = ["EST", "HST", "MST"]


def hourly_features(
    load: DataFrame,
    weather: DataFrame | None = None,
    areas: DataFrame | None = None,
    *,
    local_time: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Build one feature row per region and hour from the current load readings.

    ``weather`` is a wide table. With ``local_time``, calendar features use each region's time zone and peak hours
    instead of UTC. Both require ``areas``, the region settings. ``tasks`` sets the parallelism across regions.
    """
    if areas is None and (weather is not None or local_time):
        raise ValueError("Weather and local time need the regions' stations and zones")
    series = repair_series(load, tasks)
    if weather is not None:
        series = attach_weather(with_station(series, areas), weather, tasks=tasks).drop(
            "station_id"
        )
    features = with_features(series)
    return localize_calendar_features(features, areas) if local_time else features


def with_features(
    series: DataFrame, window_spec: WindowSpec | None = None
) -> DataFrame:
    """Add calendar, lag and rolling features. Each window partition (region by default) needs a row for every hour."""
    return series.withColumns(
        {
            **calendar_columns("timestamp_utc"),
            **_history_columns(window_spec or time_ordered_window()),
        }
    )


def localize_calendar_features(features: DataFrame, areas: DataFrame) -> DataFrame:
    """Recompute the calendar features using each region's time zone and peak hours."""
    return _with_local_calendar(_with_time_zone_settings(features, areas)).select(
        *map(quoted, features.columns)
    )


def _history_columns(window_spec: WindowSpec) -> dict[str, Column]:
    rolling_window = window_spec.rowsBetween(-ROLLING_HOURS, -1)
    return {
        **{
            f"lag_{hours}": lag("load_mw", hours).over(window_spec)
            for hours in LAG_HOURS
        },
        "roll_mean_24": avg("load_mw").over(rolling_window),
        "roll_std_24": stddev_samp("load_mw").over(rolling_window),
    }


def feature_columns(df: DataFrame) -> list[str]:
    """Return the feature columns in ``df``: base features first, then other numeric features sorted by name."""
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    extra_features = numeric_columns - {*BASE_FEATURES, *NON_FEATURES, "horizon_hours"}
    return [name for name in BASE_FEATURES if name in numeric_columns] + sorted(
        extra_features
    )


def build_local_calendar(spans: DataFrame, areas: DataFrame) -> DataFrame:
    """Build calendar features for every hour of each span, using the region's time zone and peak hours.

    Regions without a known time zone fall back to UTC.
    """
    hours = explode_span_hours(_with_time_zone_settings(spans, areas))
    return _with_local_calendar(hours).select(
        *READING_KEY, "time_zone", *CALENDAR_FEATURES
    )


def _with_time_zone_settings(df: DataFrame, areas: DataFrame) -> DataFrame:
    zones = broadcast(_time_zones(df.sparkSession))
    settings = areas.join(zones, col("time_zone") == col("known_zone"), "left")
    joined = df.join(
        settings.select("region", "known_zone", "peak_hours"), "region", "left"
    )
    return joined.withColumn("time_zone", coalesce("known_zone", lit("UTC")))


def _with_local_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(
        calendar_columns("timestamp_utc", col("time_zone"), col("peak_hours"))
    )


def _time_zones(spark: SparkSession) -> DataFrame:
    """Return the roughly 600 IANA time zone names supported by the executors' JVM."""
    available_zones = expr(
        "split(btrim(java_method('java.time.ZoneId', 'getAvailableZoneIds'), '[]'), ', ')"
    )
    names = spark.range(1, numPartitions=1).select(
        array_union(available_zones, lit(_FIXED_OFFSET_ZONES)).alias("names")
    )
    return names.select(explode("names").alias("known_zone")).filter(
        "known_zone not like 'SystemV/%'"
    )


def filter_feature_candidates(observations: DataFrame) -> DataFrame:
    """Drop observations whose measure name collides with a base feature, key or label column."""
    return observations.filter(~col("measure").isin(*BASE_FEATURES, *NON_FEATURES))


def feature_availability(
    spans: DataFrame, observations: DataFrame, areas: DataFrame, horizon_hours: int = 24
) -> DataFrame:
    """Report each region's candidate features, all-null features, and whether it is trainable on the full set.

    A measure is all-null if the station has no on-the-hour observation of it within the region's span.
    """
    regions = checkpoint(with_station(spans, areas))
    start_hours = regions.select("station_id", "first_hour").distinct()
    next_observations = _next_observation_times(
        start_hours, filter_feature_candidates(observations)
    )
    n_labelled = f"greatest(n_hours - {WARM_UP_HOURS + horizon_hours}, 0)"
    return (
        salted_join(regions, next_observations, start_hours.columns)
        .withColumn("offers", coalesce("offers", array()))
        .select(
            "region",
            "n_hours",
            concat(lit(list(BASE_FEATURES)), "offers.measure").alias("features"),
            expr(
                "filter(offers, offer -> (offer.next_hour <= last_hour) is not true).measure as null_features"
            ),
        )
        .selectExpr("*", f"if(size(null_features) > 0, 0, {n_labelled}) as n_complete")
        .selectExpr("*", "n_complete >= 2 as trainable")
    )


def _next_observation_times(
    start_hours: DataFrame, observations: DataFrame
) -> DataFrame:
    """Collect each measure's next on-the-hour observation time into ``offers``, per station and ``first_hour``.

    Regions with the same start hour share a row, so the work per station is bounded by its hours and measures.
    """
    reported_hour = when(
        col("timestamp_utc") == floor_hour("timestamp_utc"), epoch_hour("timestamp_utc")
    )
    observed_hours = observations.select(
        "station_id", "measure", reported_hour.alias("reported_hour")
    ).distinct()
    lookup_keys = start_hours.join(
        observed_hours.select("station_id", "measure").distinct(), "station_id"
    )
    lookahead_window = Window.partitionBy("station_id", "measure").orderBy(
        coalesce("reported_hour", "first_hour").desc()
    )
    return (
        observed_hours.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("next_hour", F.min("reported_hour").over(lookahead_window))
        .filter("first_hour is not null")
        .groupBy("station_id", "first_hour")
        .agg(sort_array(collect_list(struct("measure", "next_hour"))).alias("offers"))
    )
