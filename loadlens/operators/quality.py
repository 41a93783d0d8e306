"""Data quality checks. Results are returned as rows, and the caller decides how to handle failures."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline_outer,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loadlens.functions.times import hours_between, timestamp_literal
from loadlens.operators.series import full_series_window

# Freshness thresholds for the age of the latest row in a series.
WARN_AFTER_HOURS = 2
ERROR_AFTER_HOURS = 6


@dataclass(frozen=True)
class ColumnTests:
    """Column-level constraints for a table.

    ``unique`` maps a column to the grouping keys within which it must be unique, and ``accepted_values`` maps a
    column to its allowed values. Nulls fail only ``not_null``.
    """

    not_null: Sequence[str] = ()
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)


def run_column_tests(df: DataFrame, tests: ColumnTests) -> DataFrame:
    """Return one row per test with ``n_rows``, ``n_failures`` and ``passed``. All not-null tests share one scan."""
    results = []
    if tests.not_null:
        null_checks = [
            _test_result_struct(name, "not_null", count("*"), count_if(isnull(name)))
            for name in tests.not_null
        ]
        results.append(df.agg(array(*null_checks).alias("results")))
    for name, group_keys in tests.unique.items():
        is_duplicate = expr(
            " and ".join(
                [*(f"{key} is not null" for key in (*group_keys, name)), "count > 1"]
            )
        )
        results.append(
            _count_failing_values(df, [*group_keys, name], "unique", is_duplicate)
        )
    for name, accepted_values in tests.accepted_values.items():
        results.append(
            _count_failing_values(
                df, [name], "accepted_values", ~col(name).isin(*accepted_values)
            )
        )
    combined_results = reduce(DataFrame.union, results).select(inline_outer("results"))
    return combined_results.selectExpr("*", "n_failures = 0 as passed")


def _count_failing_values(
    df: DataFrame, keys: Sequence[str], test_name: str, is_failure: Column
) -> DataFrame:
    result = _test_result_struct(
        keys[-1], test_name, coalesce(F.sum("count"), lit(0)), count_if(is_failure)
    )
    return df.groupBy(*keys).count().agg(array(result).alias("results"))


def _test_result_struct(
    column_name: str, test_name: str, n_rows: Column, n_failures: Column
) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        lit(test_name).alias("test_name"),
        n_rows.alias("n_rows"),
        n_failures.alias("n_failures"),
    )


def null_ratios(
    df: DataFrame, limits: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of null or NaN values for each numeric column in ``limits``, per group or overall.

    A ratio equal to its limit passes. An empty table has ratio 1.
    """
    return _with_ratio(_null_counts(df, limits, keys))


def null_ratios_with_total(
    df: DataFrame, limits: Mapping[str, float], key: str
) -> DataFrame:
    """Compute ``null_ratios`` per non-null ``key``, plus a grand total with a null key, in one scan."""
    # Union in zero counts so that an empty table still produces a total.
    zero_counts = _null_counts(df.limit(0), limits, [])
    counts = _null_counts(df, limits, [key]).unionByName(
        zero_counts, allowMissingColumns=True
    )
    return _with_ratio(
        counts.withColumn(key, explode(array_distinct(array(key, lit(None)))))
        .groupBy(key, "column_name", "null_limit")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", "null_count")))
    )


def _null_counts(
    df: DataFrame, limits: Mapping[str, float], keys: Sequence[str]
) -> DataFrame:
    checks = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(_is_missing(name)).alias("null_count"),
            lit(float(limit)).alias("null_limit"),
        )
        for name, limit in limits.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*checks).alias("checks"))
        .select(*keys, inline_outer("checks"))
    )


def _with_ratio(counts: DataFrame) -> DataFrame:
    ratios = counts.selectExpr(
        "*", "coalesce(try_divide(null_count, row_count), 1d) as null_ratio"
    )
    return ratios.selectExpr(
        "* except (null_limit)", "null_limit", "null_ratio <= null_limit as passed"
    )


def region_meets_null_limits(limits: Mapping[str, float]) -> Column:
    """Return a boolean column indicating whether the row's hourly series is within all null ratio limits."""
    series_window = full_series_window()
    n_rows = count("*").over(series_window)
    within_limit = [
        count_if(_is_missing(name)).over(series_window) / n_rows <= limit
        for name, limit in limits.items()
    ]
    return reduce(lambda left, right: left & right, within_limit, lit(True))


def _is_missing(name: str) -> Column:
    return isnull(name) | isnan(name)


def get_latest_timestamps(df: DataFrame, series_col: str) -> DataFrame:
    """Return ``newest_utc`` per non-null series key, including rows with invalid values. Supports streaming input."""
    return (
        df.filter(isnotnull(series_col))
        .groupBy(series_col)
        .agg(F.max("timestamp_utc").alias("newest_utc"))
    )


def with_freshness(latest_timestamps: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``age_hours`` and a ``status`` of pass, warn or error. A null timestamp counts as an error."""
    age = hours_between("newest_utc", timestamp_literal(as_of))
    status = (
        when(age <= WARN_AFTER_HOURS, "pass")
        .when(age <= ERROR_AFTER_HOURS, "warn")
        .otherwise("error")
    )
    return latest_timestamps.withColumns({"age_hours": age, "status": status})


def schema_json(schema: StructType) -> str:
    """Serialize column names and types, in schema order, to canonical JSON."""
    return json.dumps(
        [
            {"dtype": column.dataType.simpleString(), "name": column.name}
            for column in schema
        ]
    )


def schema_hash(schema: StructType) -> str:
    """Return a SHA-256 hash of the column names, types and order, independent of the data."""
    return hashlib.sha256(schema_json(schema).encode()).hexdigest()


def extent_columns() -> list[Column]:
    """Return aggregate expressions for the row count and timestamp range."""
    return [
        count("*").alias("row_count"),
        F.min("timestamp_utc").alias("min_timestamp"),
        F.max("timestamp_utc").alias("max_timestamp"),
    ]


def profile(df: DataFrame) -> DataFrame:
    """Return one row with the table's row count, timestamp range, schema and schema hash."""
    return df.agg(
        *extent_columns(),
        lit(schema_json(df.schema)).alias("schema_json"),
        lit(schema_hash(df.schema)).alias("schema_hash"),
    )
