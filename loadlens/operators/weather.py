"""Pivot station weather observations to one column per measure and join them to hourly regional data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from loadlens.errors import TooManyColumnsError
from loadlens.execution import estimate_task_count
from loadlens.functions.columns import quoted
from loadlens.functions.numbers import is_finite
from loadlens.functions.times import floor_hour
from loadlens.operators.series import fill_gaps

STATION_KEY = ("station_id", "timestamp_utc")
STANDARD_MEASURES = ("temperature", "humidity", "wind_speed")
MAX_MEASURES = 10_000

# Measure columns cannot use these names, which would collide with columns of the wide table or a training set.
_RESERVED_NAMES = {
    *(
        *STATION_KEY,
        "date",
        "region_passed",
        "horizon_hours",
        "valid_ts_utc",
        "split",
        "model_version",
        "",
    ),
    *("prediction_mw", "baseline_prediction_mw", "aligned_prediction_mw"),
}


def column_of(measure: str) -> str:
    """Return a measure's column name in the wide table, appending an underscore if the name is reserved."""
    return f"{measure}_" if _is_reserved(measure) else measure


def measure_of(column: str) -> str:
    """Return the measure name for a column. This is the inverse of ``column_of``."""
    return column[:-1] if _is_reserved(column) else column


def _is_reserved(name: str) -> bool:
    return name.startswith("_") or name.rstrip("_") in _RESERVED_NAMES


def measure_columns(wide_df: DataFrame, keys: Sequence[str] = STATION_KEY) -> list[str]:
    """Return the names of a wide table's measure columns."""
    return [name for name in wide_df.columns if name not in keys]


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Keep observations with a timestamp, a datatype and a finite value. ``measure`` is the lowercased datatype."""
    valid_df = observations.filter(
        "timestamp_utc is not null and datatype is not null"
    ).filter(is_finite("value"))
    return valid_df.withColumn("measure", lower("datatype")).drop("datatype")


def find_measures(
    observations: DataFrame, max_measures: int = MAX_MEASURES
) -> list[str]:
    """Return the sorted distinct measures. Each becomes a column, so exceeding ``max_measures`` raises an error."""
    measure_rows = (
        observations.select("measure")
        .distinct()
        .orderBy("measure")
        .take(max_measures + 1)
    )
    if len(measure_rows) > max_measures:
        raise TooManyColumnsError(
            f"The weather has more than {max_measures} measures, too many for a wide table"
        )
    return [row.measure for row in measure_rows]


def pivot_measures(
    observations: DataFrame, measures: Sequence[str] = STANDARD_MEASURES
) -> DataFrame:
    """Pivot to one row per station and exact timestamp that has any of ``measures``, averaging each into a column."""
    if not measures:
        return observations.select(*STATION_KEY).limit(0)
    measure, value = col("measure"), col("value")
    means = [
        avg(when(measure == name, value)).alias(column_of(name)) for name in measures
    ]
    return (
        observations.filter(measure.isin(*measures)).groupBy(*STATION_KEY).agg(*means)
    )


def unpivot_measures(
    wide_df: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Unpivot a wide table into rows of ``measure`` and ``value``, keeping null values."""
    measure_structs = [
        struct(lit(measure_of(name)).alias("measure"), col(quoted(name)).alias("value"))
        for name in measure_columns(wide_df, keys)
    ]
    # The cast gives the array a type when there are no measures.
    return wide_df.select(
        *keys,
        inline(
            array(*measure_structs).cast(
                "array<struct<measure: string, value: double>>"
            )
        ),
    )


def measure_coverage(wide_df: DataFrame) -> DataFrame:
    """Return the non-null count, null count and mean for each station and measure."""
    return (
        unpivot_measures(wide_df)
        .groupBy("station_id", "measure")
        .agg(
            count("value").alias("n_filled"),
            expr("count_if(value is null) as n_empty"),
            avg("value").alias("mean_value"),
        )
    )


def average_per_hour(wide_df: DataFrame) -> DataFrame:
    """Resample a wide table to hourly means, so stations that report off the hour can be joined."""
    truncated = wide_df.withColumn("timestamp_utc", floor_hour("timestamp_utc"))
    means = [avg(quoted(name)).alias(name) for name in measure_columns(wide_df)]
    return (
        truncated.groupBy(*STATION_KEY).agg(*means) if means else truncated.distinct()
    )


def filter_on_the_hour(wide_df: DataFrame) -> DataFrame:
    """Keep reports timestamped exactly on the hour, since only those can join to hourly load."""
    return wide_df.filter(col("timestamp_utc") == floor_hour("timestamp_utc"))


def with_station(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add each region's ``station_id``, which is null for a region without one."""
    return df.join(areas.select("region", "station_id"), "region", "left")


def attach_weather(
    hourly_df: DataFrame,
    wide_df: DataFrame,
    matched_as: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join station measures to each region's hourly rows and fill the gaps where there is no report.

    ``matched_as`` names an optional column that flags the hours with a report. The hour is part of the join key, so
    a station shared by many regions is spread across tasks by hour, which avoids skew.
    """
    reports = filter_on_the_hour(wide_df).withColumn("_matched", lit(True))
    measures = measure_columns(wide_df)
    joined = hourly_df.join(reports, list(STATION_KEY), "left")
    tasks = tasks or estimate_task_count(hourly_df)
    # The join spreads regions across partitions. Repartitioning by region sets the parallelism of later feature sorts.
    filled = fill_gaps(
        joined.repartition(tasks, "region") if tasks else joined, measures
    )
    match_columns = [isnotnull("_matched").alias(matched_as)] if matched_as else []
    return filled.select(*hourly_df.columns, *map(quoted, measures), *match_columns)
