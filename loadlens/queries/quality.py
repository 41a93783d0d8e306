"""Data quality checks on the landing tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadlens.execution import run_concurrently
from loadlens.operators.quality import (
    ColumnTests,
    get_latest_timestamps,
    null_ratios_with_total,
    profile,
    run_column_tests,
    with_freshness,
)
from loadlens.operators.readings import find_duplicate_readings
from loadlens.plans.audit import ALL_REGIONS
from loadlens.plans.health import check_lake
from loadlens.plans.publish import publish_forecasts
from loadlens.plans.silver import build_silver
from loadlens.queries import AS_OF
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import BRONZE_DEMAND, BRONZE_LOAD, GOLD_FORECASTS
from loadlens.storage.lake import Lake

SOURCE_TESTS = {
    "load_readings": ColumnTests(not_null=("timestamp_utc", "load_mw")),
    "demand_readings": ColumnTests(not_null=("timestamp_utc", "demand_mw")),
    "weather_observations": ColumnTests(not_null=("timestamp_utc",)),
    "forecast_log": ColumnTests(not_null=("timestamp_utc", "prediction_mw")),
}
# Maps each landing table to the target contract that defines its null ratio limits.
TARGET_CONTRACTS = {
    "load_readings": BRONZE_LOAD,
    "demand_readings": BRONZE_DEMAND,
    "forecast_log": GOLD_FORECASTS,
}
# Maps each feed to its table and series key column.
FEED_SERIES = {
    "load": ("load_readings", "region"),
    "demand": ("demand_readings", "region"),
    "weather": ("weather_observations", "station_id"),
}


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null tests on the landing tables."""
    landing = Landing(spark, data_dir)
    results = {
        name: run_column_tests(landing.read(name), tests)
        for name, tests in SOURCE_TESTS.items()
    }
    return _union_with_label(results, "table_name").drop("test_name")


def stored_table_tests(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Run the silver and publish jobs, then run key and not-null tests on their output tables."""
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark, "health")
    run_concurrently(
        spark,
        lambda: build_silver(landing, lake),
        lambda: publish_forecasts(landing, lake, clock=clock),
    )
    return check_lake(lake)


def source_freshness(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Return the age of the latest record in each load, demand and weather series."""
    landing = Landing(spark, data_dir)
    latest_by_feed = {
        feed: get_latest_timestamps(
            landing.read(table).withColumnRenamed(series_col, "series"), "series"
        )
        for feed, (table, series_col) in FEED_SERIES.items()
    }
    return with_freshness(_union_with_label(latest_by_feed, "feed"), clock)


def check_null_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landing table null ratios against the bronze and gold limits, both overall and per region."""
    landing = Landing(spark, data_dir)
    checks = {
        name: null_ratios_with_total(landing.read(name), contract.null_limits, "region")
        for name, contract in TARGET_CONTRACTS.items()
    }
    return _union_with_label(checks, "table_name").selectExpr(
        "table_name",
        "if(region is null, 'table', 'region') as scope",
        f"coalesce(region, '{ALL_REGIONS}') as region",
        "* except (table_name, region)",
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate load readings, distinguishing identical values from conflicting ones."""
    return find_duplicate_readings(Landing(spark, data_dir).read("load_readings"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and schema hash of each landing table."""
    landing = Landing(spark, data_dir)
    return _union_with_label(
        {name: profile(landing.read_as_stored(name)) for name in SOURCE_TESTS},
        "table_name",
    )


def _union_with_label(results: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
