"""Build regular hourly series from irregular readings: resampling, outlier clipping and gap filling.

Readings are first aggregated by hour, which distributes high-volume regions across all tasks. This leaves at most
about 8,760 rows per region per year regardless of reporting frequency, so window partition sizes are bounded.
All windows partition by region and share one shuffle. See ``long_series`` for regions with decades of data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    last,
    lead,
    lit,
    percentile,
    percentile_approx,
    sequence,
    when,
)

from loadlens.execution import repartition_by_size
from loadlens.functions.columns import quoted
from loadlens.functions.numbers import clip
from loadlens.functions.times import (
    add_hours,
    epoch_hour,
    floor_hour,
    hour_start,
    hours_between,
)
from loadlens.operators.readings import READING_KEY, filter_valid_readings

# Load values outside these per-series quantiles are treated as outliers.
CLIP_QUANTILES = (0.01, 0.99)
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def time_ordered_window() -> WindowSpec:
    """Return a window partitioned by region and ordered by ascending timestamp."""
    return Window.partitionBy("region").orderBy("timestamp_utc")


def full_series_window() -> WindowSpec:
    """Return an unbounded window over each region.

    It uses the same ordering as ``time_ordered_window`` so that Spark evaluates both in one pass.
    """
    return time_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def hourly_means(load: DataFrame) -> DataFrame:
    """Compute ``n_readings`` and the mean ``load_mw`` for each region and observed hour."""
    return load.groupBy(
        "region", floor_hour("timestamp_utc").alias("timestamp_utc")
    ).agg(count("load_mw").alias("n_readings"), avg("load_mw").alias("load_mw"))


def forward_fill_hours(hourly: DataFrame) -> DataFrame:
    """Forward-fill missing hours from the preceding row. ``hours_stale`` is 0 for original rows."""
    intervals = hourly.withColumn("_hours", coalesce(_hours_to_next(), lit(1)))
    return (
        intervals.withColumn("hours_stale", expr("explode(sequence(0L, _hours - 1))"))
        .withColumn("timestamp_utc", add_hours("timestamp_utc", "hours_stale"))
        .drop("_hours")
    )


def with_missing_hours(hourly: DataFrame) -> DataFrame:
    """Add a row with null values for each missing hour in a region's series."""
    is_observed = col("hours_stale") == 0
    value_exprs = {
        name: when(is_observed, col(quoted(name)))
        for name in hourly.columns
        if name not in READING_KEY
    }
    return forward_fill_hours(hourly).withColumns(value_exprs).drop("hours_stale")


def fill_gaps(hourly: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls within each region and backfill leading nulls with the first non-null value."""
    expanding_window = time_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    series_window = full_series_window()
    return hourly.withColumns(
        {
            name: coalesce(
                last(quoted(name), ignorenulls=True).over(expanding_window),
                first(quoted(name), ignorenulls=True).over(series_window),
            )
            for name in columns
        }
    )


def outlier_bounds(
    hourly: DataFrame, quantiles: tuple[float, float] = CLIP_QUANTILES
) -> DataFrame:
    """Return each region's exact clipping bounds and the number of hours used to compute them."""
    bounds = percentile("load_mw", list(quantiles))
    return hourly.groupBy("region").agg(
        count("load_mw").alias("n_hours"),
        bounds[0].alias("lower_mw"),
        bounds[1].alias("upper_mw"),
    )


def estimate_outlier_bounds(
    readings: DataFrame, quantiles: tuple[float, float] = CLIP_QUANTILES
) -> DataFrame:
    """Estimate each region's clipping bounds from raw readings in one pass, using a mergeable quantile sketch."""
    bounds = percentile_approx("load_mw", list(quantiles), SKETCH_ACCURACY)
    return (
        filter_valid_readings(readings)
        .groupBy("region")
        .agg(
            count("*").alias("n_readings"),
            bounds[0].alias("lower_mw"),
            bounds[1].alias("upper_mw"),
        )
    )


def clip_outliers(
    hourly: DataFrame,
    quantiles: tuple[float, float] = CLIP_QUANTILES,
    fit_on: Column | None = None,
) -> DataFrame:
    """Clip ``load_mw`` to its region's quantiles, which are added as ``lower_mw`` and ``upper_mw``.

    If ``fit_on`` is given, the bounds are computed only from rows matching that condition.
    """
    fit_values = col("load_mw") if fit_on is None else when(fit_on, col("load_mw"))
    return (
        hourly.withColumn(
            "_bounds",
            percentile(fit_values, list(quantiles)).over(full_series_window()),
        )
        .selectExpr(
            "* except (_bounds)", "_bounds[0] as lower_mw", "_bounds[1] as upper_mw"
        )
        .withColumn("load_mw", clip("load_mw", "lower_mw", "upper_mw"))
    )


def repair_series(load: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return clipped, forward-filled ``load_mw`` for every hour from a region's first current reading to its last."""
    hourly = repartition_by_size(hourly_means(load), "region", tasks=tasks)
    return forward_fill_hours(clip_outliers(hourly)).select(*READING_KEY, "load_mw")


def repair_report(load: DataFrame, raw_readings: DataFrame) -> DataFrame:
    """Return hourly load before and after repair.

    Each series spans all of its region's timestamps in ``raw_readings``, including those without a value.
    """
    reading_keys = raw_readings.select(*READING_KEY).filter(
        "region is not null and timestamp_utc is not null"
    )
    hourly = hourly_means(
        load.unionByName(reading_keys, allowMissingColumns=True)
    ).withColumn("raw_mw", col("load_mw"))
    repaired = fill_gaps(
        with_missing_hours(
            clip_outliers(hourly).select(*READING_KEY, "raw_mw", "load_mw")
        ),
        ["load_mw"],
    )
    return repaired.selectExpr(
        "*", "raw_mw is null and load_mw is not null as was_filled"
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find gaps of consecutive hours with no valid reading between two observed hours."""
    observed_hours = (
        filter_valid_readings(readings)
        .select("region", floor_hour("timestamp_utc").alias("timestamp_utc"))
        .distinct()
    )
    return (
        observed_hours.withColumn("step", _hours_to_next())
        .filter("step > 1")
        .select(
            "region",
            add_hours("timestamp_utc", lit(1)).alias("gap_start_utc"),
            add_hours("timestamp_utc", "step").alias("gap_end_utc"),
            expr("step - 1 as gap_hours"),
        )
    )


def series_spans(readings: DataFrame) -> DataFrame:
    """Return the span of each region's valid readings: ``first_hour``, ``last_hour`` (epoch hours) and ``n_hours``."""
    spans = (
        filter_valid_readings(readings)
        .groupBy("region")
        .agg(
            epoch_hour(F.min("timestamp_utc")).alias("first_hour"),
            epoch_hour(F.max("timestamp_utc")).alias("last_hour"),
        )
    )
    return spans.selectExpr("*", "last_hour - first_hour + 1 as n_hours")


def explode_span_hours(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per hourly ``timestamp_utc``, preserving any additional columns."""
    # Spans are tiny before the explode, so Spark would coalesce them into a few partitions. Use range partitioning
    # because the optimizer would remove a hash repartition by region as redundant.
    num_partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        spans.repartitionByRange(num_partitions, "region")
        .withColumn("timestamp_utc", explode(sequence("first_hour", "last_hour")))
        .withColumn("timestamp_utc", hour_start("timestamp_utc"))
        .drop("first_hour", "last_hour", "n_hours")
    )


def _hours_to_next() -> Column:
    return hours_between(
        "timestamp_utc", lead("timestamp_utc").over(time_ordered_window())
    ).cast("long")
