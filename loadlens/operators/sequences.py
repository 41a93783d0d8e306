"""Order-dependent operations on groups that may be too large for one task.

A window over a whole group would sort it in one task. These operators split each group into contiguous slices,
process the slices independently, and combine only their boundary rows in a second step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from loadlens.execution import checkpoint, estimate_task_count
from loadlens.operators.groups import HotGroups, join_summary

_BOUNDARY_BUCKET = -1


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``row_index`` within each group. Keys must not be null."""
    num_partitions = estimate_task_count(df)
    repartitioned = (
        df.repartitionByRange(num_partitions, *keys, *order_by)
        if num_partitions
        else df.repartitionByRange(*keys, *order_by)
    )
    sorted_rows = repartitioned.sortWithinPartitions(*keys, *order_by)
    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same partitions.
    sliced = checkpoint(
        sorted_rows.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    slice_stats = sliced.groupBy(*keys, "_slice").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("size").over(Window.partitionBy(*keys).orderBy("_slice")) - col(
        "size"
    )
    offsets = slice_stats.select(
        *keys, "_slice", (rows_before - col("first")).alias("_shift")
    )
    rows_with_offsets = join_summary(sliced, offsets, [*keys, "_slice"])
    return rows_with_offsets.select(*df.columns, expr("_serial + _shift as row_index"))


def with_trailing_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    hot_groups: HotGroups | None,
) -> DataFrame:
    """Add the expressions from ``build_columns(window)``, which may look back at most ``lookback`` rows in a group.

    Slicing costs two extra shuffles, so only ``hot_groups`` are sliced. The first and last ``lookback`` rows of each
    slice are replicated to a boundary bucket, where the leading rows can access preceding rows from earlier slices.
    """

    def build_window(*extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*keys, *extra_keys).orderBy(*order_by)

    if hot_groups is None:
        return df.withColumns(build_columns(build_window()))
    hot_rows, regular_rows = hot_groups.split(df)
    boundary_flags = {
        "_is_head": row_number().over(build_window("_slice")) <= lookback,
        "_is_tail": isnull(lead("_slice", lookback).over(build_window("_slice"))),
    }
    return regular_rows.withColumns(build_columns(build_window())).unionByName(
        hot_rows.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumns(boundary_flags)
        .selectExpr(
            "*",
            f"explode(if(_is_head or _is_tail, array(_slice, {_BOUNDARY_BUCKET}), array(_slice))) as _lane",
        )
        .withColumns(build_columns(build_window("_lane")))
        .filter(f"_is_head = (_lane = {_BOUNDARY_BUCKET})")
        .drop("_slice", "_lane", *boundary_flags)
    )


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Mapping[str, str],
    hot_groups: HotGroups | None,
) -> DataFrame:
    """Add values from the previous row in each group. ``lag_cols`` maps output names to source columns."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: lag(source).over(window) for name, source in lag_cols.items()}

    return with_trailing_columns(df, keys, order_by, 1, build_lag_columns, hot_groups)


def find_streaks(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, slice_by: Column
) -> DataFrame:
    """Return ``first``, ``last`` and ``length`` for each maximal run of equal ``value_col`` values (gaps and islands).

    ``order_by`` must be unique within a group. ``slice_by`` must be non-null and non-decreasing in that order.
    """
    bounds = [col(order_by).alias("first"), col(order_by).alias("last")]
    single_row_streaks = df.select(
        *keys, value_col, slice_by.alias("_slice"), *bounds, lit(1).alias("length")
    )
    partial_streaks = _merge_adjacent_streaks(
        single_row_streaks, [*keys, "_slice"], value_col
    )
    # Only a slice's first and last streaks can cross its boundaries. Assign them to the null bucket for merging.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("first")
    bucket = when(
        row_number().over(slice_window) > 1, lead("_slice").over(slice_window)
    )
    merged_streaks = _merge_adjacent_streaks(
        partial_streaks.withColumn("_lane", bucket),
        [*keys, "_lane"],
        value_col,
        across_slices_only=True,
    )
    return merged_streaks.drop("_lane")


def _merge_adjacent_streaks(
    streaks: DataFrame,
    keys: Sequence[str],
    value_col: str,
    across_slices_only: bool = False,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first")
    continues_streak = lag(value_col).over(window).eqNullSafe(col(value_col))
    if across_slices_only:
        continues_streak &= lag("_slice").over(window) != col("_slice")
    return (
        streaks.withColumn("_starts", when(continues_streak, 0).otherwise(1))
        .withColumn("_stretch", F.sum("_starts").over(window))
        .groupBy(*keys, "_stretch", value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .drop("_stretch")
    )
