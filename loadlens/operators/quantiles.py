"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` buffers a group's values in one task, which works for all but the largest groups. For those,
``percentile_approx`` brackets the target rank between a lower and an upper bound. Each pass narrows the bracket until
its values fit in one task and the exact rank can be selected. The approximation only guides the search and does not
affect the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, expr, inline, lit, percentile, struct

from loadlens.operators.groups import (
    MAX_GROUP_ROWS_PER_TASK,
    find_hot_groups,
    join_summary,
)

# Each bracket is split into _STEPS equal-frequency bins, each ten times wider than the sketch's rank error. The next
# bracket spans at most five bins, so it contains less than 1 / _SHRINK_FACTOR of the values.
_STEPS = 1_000
_SKETCH_ACCURACY = 10_000
_SHRINK_FACTOR = 150

_SEARCH_KEY = ["_keys", "name"]
_VALUE_IN_BRACKET = "if(value > low and value < high, value, null)"


class Quantile(NamedTuple):
    """The value at position ``share * (n - 1)`` among the n sorted non-null, finite values of ``column``."""

    column: str
    share: float


def with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add a column for each named quantile, computed over the row's group.

    Set ``bounded`` to skip hot group detection when group sizes are bounded, e.g. with one row per region and hour.
    """
    hot_groups = None if bounded else find_hot_groups(rows, keys)
    if hot_groups is None:
        return _with_window_quantiles(rows, keys, quantiles)
    hot_rows, regular_rows = hot_groups.split(rows)
    # Use a struct as a null-safe join key, since null struct fields compare as equal.
    hot_rows = hot_rows.withColumn("_keys", struct(*keys))
    hot_with_quantiles = join_summary(
        hot_rows, _search_quantiles(hot_rows, quantiles, hot_groups.largest), ["_keys"]
    ).drop("_keys")
    return _with_window_quantiles(regular_rows, keys, quantiles).unionByName(
        hot_with_quantiles
    )


def _with_window_quantiles(
    rows: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return rows.withColumns(
        {
            name: percentile(q.column, q.share).over(group_window)
            for name, q in quantiles.items()
        }
    )


def _search_quantiles(
    rows: DataFrame, quantiles: Mapping[str, Quantile], max_rows: int
) -> DataFrame:
    """Return one row of quantiles per ``_keys`` group. Input rows are scanned but never shuffled."""
    search_structs = [
        struct(
            lit(name).alias("name"),
            lit(float(q.share)).alias("share"),
            col(q.column).alias("value"),
        )
        for name, q in quantiles.items()
    ]
    values = rows.select("_keys", inline(array(*search_structs))).filter(
        "value is not null"
    )
    bracketed = values.selectExpr("*", "double('-inf') as low", "double('inf') as high")
    while max_rows > MAX_GROUP_ROWS_PER_TASK:
        bracketed = join_summary(values, _narrow_brackets(bracketed), _SEARCH_KEY)
        max_rows //= _SHRINK_FACTOR
    return (
        _interpolate_quantiles(bracketed)
        .groupBy("_keys")
        .pivot("name", list(quantiles))
        .max("quantile")
    )


def _summarize_brackets(bracketed: DataFrame, content_agg: Column) -> DataFrame:
    """Compute ``content_agg`` and the two target ranks per bracket, as offsets from the first value inside it."""
    summaries = bracketed.groupBy(*_SEARCH_KEY, "share", "low", "high").agg(
        expr("share * (count(*) - 1) as position"),
        expr("count_if(value <= low) as n_before"),
        expr(f"count({_VALUE_IN_BRACKET}) as n_inside"),
        content_agg.alias("content"),
    )
    return summaries.selectExpr(
        "*",
        "floor(position) - n_before as rank_low",
        "ceil(position) - n_before as rank_high",
    )


def _narrow_brackets(bracketed: DataFrame) -> DataFrame:
    probabilities = ", ".join(f"{step / _STEPS}d" for step in range(_STEPS + 1))
    bin_edges = expr(
        f"percentile_approx({_VALUE_IN_BRACKET}, array({probabilities}), {_SKETCH_ACCURACY})"
    )
    lower_index = (
        f"least(floor({_STEPS} * rank_low / greatest(n_inside, 1)) - 1, {_STEPS})"
    )
    upper_index = (
        f"greatest(ceil({_STEPS} * (rank_high + 1) / greatest(n_inside, 1)) + 1, 0)"
    )
    return _summarize_brackets(bracketed, bin_edges).selectExpr(
        *_SEARCH_KEY,
        f"if(n_inside > 0 and {lower_index} >= 0, content[int({lower_index})], low) as low",
        f"if(n_inside > 0 and {upper_index} <= {_STEPS}, content[int({upper_index})], high) as high",
    )


def _interpolate_quantiles(bracketed: DataFrame) -> DataFrame:
    def get_value_at(rank: str) -> Column:
        return expr(
            f"case when {rank} < 0 then low when {rank} < n_inside then content[int({rank})] else high end"
        )

    lower = get_value_at("rank_low")
    upper = get_value_at("rank_high")
    quantile = lower + (upper - lower) * expr("position - floor(position)")
    summaries = _summarize_brackets(
        bracketed, expr(f"sort_array(collect_list({_VALUE_IN_BRACKET}))")
    )
    return summaries.select(*_SEARCH_KEY, quantile.alias("quantile"))
