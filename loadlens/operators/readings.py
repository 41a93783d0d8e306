"""Clean and audit raw meter readings from overlapping pulls, which may be duplicated, revised, late or invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    struct,
)

from loadlens.execution import repartition_by_size, estimate_task_count
from loadlens.functions.numbers import finite_or_null, is_finite
from loadlens.functions.times import floor_hour, utc_date
from loadlens.operators.groups import find_hot_groups, repartition_for_grouping
from loadlens.operators.sequences import with_previous_values

READING_KEY = ("region", "timestamp_utc")

# Encode the deduplication order (latest pull, then lowest ID) as one number. Unlike a struct, a decimal is
# fixed-width, which lets Spark use hash aggregation instead of sort aggregation.
_PRECEDENCE = (
    f"cast(unix_micros(pulled_at_utc) as decimal(19, 0)) * {2**64}BD - reading_id"
)


def filter_valid_readings(readings: DataFrame, value_col: str = "load_mw") -> DataFrame:
    """Keep readings with a non-null region and timestamp and a finite value."""
    return readings.filter("region is not null and timestamp_utc is not null").filter(
        is_finite(value_col)
    )


def deduplicate_readings(readings: DataFrame, value_col: str = "load_mw") -> DataFrame:
    """Keep the most recently pulled valid reading per region and timestamp, breaking ties by lowest ``reading_id``."""
    return _aggregate_latest_readings(
        repartition_for_grouping(
            filter_valid_readings(readings, value_col), READING_KEY
        ),
        value_col,
    )


def deduplicate_readings_by_date(
    readings: DataFrame, value_col: str = "load_mw"
) -> DataFrame | None:
    """Deduplicate like ``deduplicate_readings``, range-partitioning by date and region to match the table layout.

    The partition count depends on input size. Returns None if the input is too small to need repartitioning, or if
    any key has too many duplicates for a single task.
    """
    valid_readings = filter_valid_readings(readings, value_col)
    num_partitions = estimate_task_count(valid_readings)
    if not num_partitions or find_hot_groups(valid_readings, READING_KEY):
        return None
    dated_readings = valid_readings.withColumn("_date", utc_date("timestamp_utc"))
    return _aggregate_latest_readings(
        dated_readings.repartitionByRange(num_partitions, "_date", *READING_KEY),
        value_col,
        "_date",
    ).drop("_date")


def _aggregate_latest_readings(
    readings: DataFrame, value_col: str, *partition_cols: str
) -> DataFrame:
    return readings.groupBy(*partition_cols, *READING_KEY).agg(
        expr(f"max_by(reading_id, {_PRECEDENCE}) as reading_id"),
        expr("max(pulled_at_utc) as pulled_at_utc"),
        expr(f"max_by({value_col}, {_PRECEDENCE}) as {value_col}"),
    )


def get_current_readings(readings: DataFrame, value_col: str = "load_mw") -> DataFrame:
    """Return the deduplicated readings without their lineage columns."""
    return deduplicate_readings(readings, value_col).select(*READING_KEY, value_col)


def get_first_readings(readings: DataFrame, value_col: str = "load_mw") -> DataFrame:
    """Return the first valid reading received per region and timestamp, with the valid row count as ``n_rows``."""
    return (
        filter_valid_readings(readings, value_col)
        .groupBy(*READING_KEY)
        .agg(
            F.min("reading_id").alias("reading_id"),
            min_by("pulled_at_utc", "reading_id").alias("pulled_at_utc"),
            min_by(value_col, "reading_id").alias(value_col),
            count("*").alias("n_rows"),
        )
    )


def find_duplicate_readings(
    readings: DataFrame, value_col: str = "load_mw"
) -> DataFrame:
    """Find duplicate (region, timestamp) keys. ``n_values`` above 1 indicates conflicting values."""
    # Expand each row into one for its pull time and one for its value to get both distinct counts in one aggregation.
    projections = array(
        struct("pulled_at_utc", lit(None).cast("double").alias("value")),
        struct(
            lit(None).cast("timestamp").alias("pulled_at_utc"),
            finite_or_null(value_col).alias("value"),
        ),
    )
    return (
        readings.filter("region is not null and timestamp_utc is not null")
        .select(*READING_KEY, inline(projections))
        .groupBy(*READING_KEY, "pulled_at_utc", "value")
        .count()
        .groupBy(*READING_KEY)
        .agg(
            expr("sum(count) div 2 as n_rows"),
            count("pulled_at_utc").alias("n_pulls"),
            count("value").alias("n_values"),
        )
        .filter("n_rows > 1")
    )


def find_revisions(readings: DataFrame, value_col: str = "load_mw") -> DataFrame:
    """Return a row for each change in a reading's value between consecutive pulls."""
    valid_readings = filter_valid_readings(readings, value_col)
    hot_groups = find_hot_groups(valid_readings, READING_KEY)
    repartitioned = (
        repartition_by_size(valid_readings)
        if hot_groups
        else repartition_by_size(valid_readings, *READING_KEY)
    )
    pulls = repartitioned.groupBy(*READING_KEY, "pulled_at_utc").agg(
        min_by(value_col, "reading_id").alias(value_col)
    )
    lag_cols = {"previous_pulled_at_utc": "pulled_at_utc", "previous_mw": value_col}
    lagged_pulls = with_previous_values(
        pulls, READING_KEY, ["pulled_at_utc"], lag_cols, hot_groups
    )
    return lagged_pulls.filter(col(value_col) != col("previous_mw"))


def reconcile_feeds(load: DataFrame, demand: DataFrame) -> DataFrame:
    """Compare current load and demand readings by hour and summarize the results per region and day."""
    hourly = (
        load.unionByName(demand, allowMissingColumns=True)
        .groupBy("region", floor_hour("timestamp_utc").alias("timestamp_utc"))
        .agg(avg("load_mw").alias("load_mw"), avg("demand_mw").alias("demand_mw"))
        .selectExpr("*", "abs(load_mw - demand_mw) as gap_mw")
    )
    return hourly.groupBy(
        "region", utc_date("timestamp_utc").alias("reading_date")
    ).agg(
        expr("int(count(gap_mw)) as n_both"),
        expr("int(count_if(demand_mw is null)) as n_load_only"),
        expr("int(count_if(load_mw is null)) as n_demand_only"),
        expr("avg(load_mw) filter (where gap_mw is not null) as mean_load_mw"),
        expr("avg(demand_mw) filter (where gap_mw is not null) as mean_demand_mw"),
        expr("avg(gap_mw) as mean_abs_gap_mw"),
    )
