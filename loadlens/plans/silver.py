"""Silver job: build hourly features for every region with enough history to meet the null ratio limits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from loadlens.execution import cached, run_concurrently
from loadlens.functions.columns import quoted
from loadlens.functions.times import utc_date
from loadlens.operators.features import filter_feature_candidates, hourly_features
from loadlens.operators.groups import HotGroups, filter_by_values
from loadlens.operators.long_series import find_long_series, sliced_features
from loadlens.operators.quality import (
    null_ratios,
    region_meets_null_limits,
    schema_hash,
)
from loadlens.operators.readings import get_current_readings
from loadlens.operators.series import series_spans
from loadlens.operators.weather import (
    MAX_MEASURES,
    STANDARD_MEASURES,
    STATION_KEY,
    average_per_hour,
    column_of,
    find_measures,
    measure_columns,
    measure_of,
    pivot_measures,
    filter_valid_observations,
)
from loadlens.plans.audit import Report, audited
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import (
    BRONZE_LOAD,
    BRONZE_WEATHER,
    SILVER_FEATURES,
    SILVER_SPANS,
)
from loadlens.storage.lake import Lake

# ``lag_24`` is null for the first day, and meeting its null limit takes more history than any other column's.
MIN_SERIES_HOURS = round(24 / SILVER_FEATURES.null_limits["lag_24"])
# A longer span is most likely caused by an outlier timestamp.
MAX_PLAUSIBLE_SPAN_YEARS = 15
_NAMES_PER_WARNING = 20


@dataclass(frozen=True)
class FeatureOptions:
    """Feature settings: the weather ``measures`` to include, and two corrections that are off by default.

    If ``measures`` is None, all measures in the feed are used, and the job fails if there are more than ``max_measures``.
    ``align_weather`` averages the weather per hour, so that off-the-hour observations are included. ``local_time``
    derives the calendar features from each region's own time zone and peak hours.
    """

    measures: Sequence[str] | None = STANDARD_MEASURES
    align_weather: bool = False
    local_time: bool = False
    max_measures: int = MAX_MEASURES

    def naming_measures(self, source: Landing | Lake) -> FeatureOptions:
        """Return these options, with ``measures`` resolved from the source if it is None."""
        if self.measures is not None:
            return self
        return replace(
            self, measures=find_measures(_reported_measures(source), self.max_measures)
        )


DEFAULT_OPTIONS = FeatureOptions()
LOAD_ONLY = FeatureOptions(measures=())
ALL_MEASURES = FeatureOptions(measures=None)


def build_silver(
    source: Landing | Lake,
    lake: Lake,
    *,
    areas: DataFrame | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> Report:
    """Rebuild the silver table from a landing folder's readings, or from a lake's bronze tables.

    Load data is required. The measures are null if weather data or ``areas`` (the region-to-station mapping) is missing.
    ``areas`` defaults to the landing folder's, if any. Regions that exceed a null limit are excluded and listed in the
    ``withheld_regions`` report. Unused measures and implausibly long series produce warnings.
    """
    with audited(lake, "silver") as report:
        options = options.naming_measures(source)
        if isinstance(source, Landing):
            readings = source.read("load_readings")
            load, weather = get_current_readings(readings), read_landing_weather(
                source, options.measures
            )
            areas = source.read_if_any("grid_areas") if areas is None else areas
        else:
            readings = source.table(BRONZE_LOAD).read()
            load, weather = readings, read_bronze_weather(source, options.measures)
        if options.measures and (weather is None or areas is None):
            report["warnings"].append(
                "There is no weather, or no list of stations; the measures are null"
            )

        with cached(
            _build_checked_features(
                load, weather, areas, options, find_long_series(readings)
            )
        ) as features:
            silver_df = SILVER_FEATURES.conform(_filter_passing_regions(features))
            ratios = _region_null_ratios(features)
            report["silver_schema_hash"] = schema_hash(silver_df.schema)
            run_concurrently(
                lake.spark,
                lambda: report["warnings"].extend(
                    _write_features_and_spans(lake, silver_df)
                ),
                lambda: report["warnings"].extend(
                    _unused_measures(source, options.measures)
                ),
                lambda: lake.write_report(
                    "withheld_regions", ratios.filter("not passed")
                ),
                lambda: report.update(_summarize_null_ratios(ratios)),
            )
    return report


def silver_rows(
    load: DataFrame,
    weather: DataFrame | None = None,
    areas: DataFrame | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build silver rows from current load readings, excluding regions that exceed a null limit."""
    return _filter_passing_regions(
        _build_checked_features(load, weather, areas, options)
    )


def build_silver_rows_from_landing(
    landing: Landing,
    load: DataFrame | None = None,
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build silver rows from a landing folder. If given, ``load`` replaces the folder's current load readings."""
    if load is None:
        load = get_current_readings(landing.read("load_readings"))
    options = options.naming_measures(landing)
    return silver_rows(
        load,
        read_landing_weather(landing, options.measures),
        landing.read_if_any("grid_areas"),
        options,
    )


def build_silver_rows_for_regions(
    landing: Landing,
    load: DataFrame,
    regions: DataFrame,
    options: FeatureOptions,
    tasks: int | None = None,
) -> DataFrame:
    """Build silver rows for ``regions``, reading only their load and pivoting only their stations' weather."""
    options = options.naming_measures(landing)
    areas = landing.read_if_any("grid_areas")
    weather = read_landing_weather(landing, options.measures)
    if areas is not None and weather is not None:
        weather = filter_by_values(
            weather, areas.join(regions, "region", "left_semi").select("station_id")
        )
    load = filter_by_values(load, regions)
    return _filter_passing_regions(
        _build_checked_features(
            load, weather, areas, options, find_long_series(load), tasks
        )
    )


def contract_report(load: DataFrame) -> DataFrame:
    """Return each region's null ratios for the load-only features, alongside the silver contract's limits."""
    return _region_null_ratios(_build_checked_features(load, None, None, LOAD_ONLY))


def read_landing_weather(landing: Landing, measures: Sequence[str]) -> DataFrame | None:
    """Pivot the landing folder's valid weather observations to wide format. Return None if it has no weather."""
    observations = landing.read_if_any("weather_observations")
    return (
        None
        if observations is None
        else pivot_measures(filter_valid_observations(observations), measures)
    )


def read_bronze_weather(lake: Lake, measures: Sequence[str]) -> DataFrame | None:
    """Read the ``measures`` present in the bronze weather table. Return None if the table does not exist."""
    table = lake.table(BRONZE_WEATHER)
    if not table.exists():
        return None
    weather = table.read()
    return weather.select(
        *STATION_KEY,
        *(quoted(name) for name in map(column_of, measures) if name in weather.columns),
    )


def with_missing_measures(
    features: DataFrame, measures: Sequence[str] = STANDARD_MEASURES
) -> DataFrame:
    """Add the measures that no station reports as null columns, so that silver always has the same schema."""
    missing_columns = [
        name for name in map(column_of, measures) if name not in features.columns
    ]
    return features.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("double"))
    )


def _write_features_and_spans(lake: Lake, features: DataFrame) -> list[str]:
    """Write the features and each region's time span, and return a warning if any span is implausibly long."""
    lake.table(SILVER_FEATURES).overwrite(features)
    spans = lake.table(SILVER_SPANS)
    spans.overwrite(series_spans(features))
    n_implausible = (
        spans.read().filter(col("n_hours") > MAX_PLAUSIBLE_SPAN_YEARS * 8766).count()
    )
    return (
        [
            f"{n_implausible} regions span over {MAX_PLAUSIBLE_SPAN_YEARS} years; see {SILVER_SPANS.name}"
        ]
        if n_implausible
        else []
    )


def _reported_measures(source: Landing | Lake) -> DataFrame:
    """Return the source's weather ``measure`` values that are eligible as features."""
    if isinstance(source, Landing) and source.has("weather_observations"):
        measures_df = filter_valid_observations(source.read("weather_observations"))
    else:
        columns = (
            measure_columns(source.table(BRONZE_WEATHER).read_if_any())
            if isinstance(source, Lake)
            else []
        )
        names = lit(list(map(measure_of, columns))).cast("array<string>")
        measures_df = source.spark.range(1, numPartitions=1).select(
            explode(names).alias("measure")
        )
    return filter_feature_candidates(measures_df).select("measure")


def _unused_measures(source: Landing | Lake, used_measures: Sequence[str]) -> list[str]:
    unused_df = (
        _reported_measures(source)
        .filter(~col("measure").isin(*used_measures))
        .distinct()
        .orderBy("measure")
    )
    names = (
        [row.measure for row in unused_df.take(_NAMES_PER_WARNING)]
        if used_measures
        else []
    )
    return (
        [f"Some weather measures are not among the features: {', '.join(names)}"]
        if names
        else []
    )


def _build_checked_features(
    load: DataFrame,
    weather: DataFrame | None,
    areas: DataFrame | None,
    options: FeatureOptions,
    long_series: HotGroups | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Build features with a ``region_passed`` flag. ``long_series`` are processed in slices and pass on length alone.

    If set, ``tasks`` is the number of partitions for writing: by date for long series, and by region for the rest.
    """
    if areas is None or not options.measures:
        weather = None
    if weather is not None and options.align_weather:
        weather = average_per_hour(weather)

    def build_and_flag(
        feature_fn: Callable[..., DataFrame], readings: DataFrame, region_passed: Column
    ) -> DataFrame:
        features = feature_fn(readings, weather, areas, local_time=options.local_time)
        return with_missing_measures(features, options.measures).withColumn(
            "region_passed", region_passed
        )

    meets_null_limits = region_meets_null_limits(SILVER_FEATURES.null_limits)
    build_by_region = partial(hourly_features, tasks=tasks)
    if long_series is None:
        return build_and_flag(build_by_region, load, meets_null_limits)
    long_series_load, regular_load = long_series.split(load)
    long_series_features = build_and_flag(sliced_features, long_series_load, lit(True))
    if tasks:
        long_series_features = long_series_features.repartition(
            tasks, utc_date("timestamp_utc")
        )
    return build_and_flag(build_by_region, regular_load, meets_null_limits).unionByName(
        long_series_features
    )


def _filter_passing_regions(features: DataFrame) -> DataFrame:
    return features.filter("region_passed").drop("region_passed")


def _region_null_ratios(features: DataFrame) -> DataFrame:
    ratios = null_ratios(
        features, SILVER_FEATURES.null_limits, ["region", "region_passed"]
    )
    return ratios.selectExpr("* except (region_passed)", "region_passed")


def _summarize_null_ratios(ratios: DataFrame) -> Report:
    column_stats = ratios.groupBy("column_name").agg(
        expr("coalesce(sum(row_count) filter (where region_passed), 0) as n_rows"),
        expr("sum(null_count) filter (where region_passed) as n_nulls"),
        expr("count_if(not region_passed) as n_withheld"),
    )
    totals = column_stats.collect()
    return {
        "silver_rows": totals[0].n_rows if totals else 0,
        "withheld_regions": totals[0].n_withheld if totals else 0,
        "null_ratios": {
            row.column_name: row.n_nulls / row.n_rows for row in totals if row.n_rows
        },
    }
