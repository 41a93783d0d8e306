"""Lake health checks: table contract validation and feed freshness."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadlens.errors import MissingInputError
from loadlens.functions.times import to_utc_or_now
from loadlens.operators.quality import (
    ColumnTests,
    get_latest_timestamps,
    run_column_tests,
    with_freshness,
)
from loadlens.storage.contracts import (
    BRONZE_DEMAND,
    BRONZE_LOAD,
    BRONZE_WEATHER,
    LAYER_TABLES,
)
from loadlens.storage.lake import Lake
from loadlens.storage.table import Table


def check_lake(lake: Lake) -> DataFrame:
    """Test each existing layer table, write the ``table_tests`` report and return one row per test.

    A table's key must be unique and non-null, and columns with a null limit of 0 must not contain nulls.
    """
    tables = [table for table in map(lake.table, LAYER_TABLES) if table.exists()]
    if not tables:
        raise MissingInputError(f"No tables under {lake.root}")
    return lake.write_report(
        "table_tests", reduce(DataFrame.union, map(_test_table, tables))
    )


def check_freshness(lake: Lake, clock: datetime | None = None) -> DataFrame:
    """Write and return the ``freshness`` report with each bronze series' age and status. The load table is required."""
    optional_tables = [
        table
        for table in map(lake.table, (BRONZE_DEMAND, BRONZE_WEATHER))
        if table.exists()
    ]
    latest_timestamps = reduce(
        DataFrame.union,
        map(_latest_per_series, [lake.table(BRONZE_LOAD), *optional_tables]),
    )
    return lake.write_report(
        "freshness", with_freshness(latest_timestamps, to_utc_or_now(clock))
    )


def _latest_per_series(table: Table) -> DataFrame:
    df = table.read().select(
        col(table.contract.key[0]).alias("series"), "timestamp_utc"
    )
    return get_latest_timestamps(df, "series").select(
        lit(table.contract.name).alias("table_name"), "*"
    )


def _test_table(table: Table) -> DataFrame:
    contract = table.contract
    *group_columns, unique_column = contract.key
    tests = ColumnTests(
        not_null=[*contract.key, *contract.never_null],
        unique={unique_column: group_columns},
    )
    return run_column_tests(table.read(), tests).select(
        lit(contract.name).alias("table_name"), "*"
    )
