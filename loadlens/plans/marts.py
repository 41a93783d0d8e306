"""Analytics job: build a staging view and three mart tables in the catalog and run their column tests."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from loadlens.execution import map_concurrently
from loadlens.functions.times import to_utc_or_now
from loadlens.operators.marts import (
    RISK_LEVELS,
    daily_quality,
    model_performance,
    risk_windows,
)
from loadlens.operators.quality import ColumnTests, run_column_tests
from loadlens.storage.catalog import create_view, save_as_table
from loadlens.storage.contracts import SILVER_FEATURES
from loadlens.storage.lake import Lake

DEFAULT_DATABASE = "analytics"

STAGING_VIEW = "stg_load_weather_hourly"
QUALITY_MART = "fct_forecast_quality"
PERFORMANCE_MART = "fct_forecast_model_performance"
RISK_MART = "fct_grid_risk_windows"

MODEL_TESTS = {
    STAGING_VIEW: ColumnTests(
        not_null=("timestamp_utc", "load_mw"), unique={"timestamp_utc": ("region",)}
    ),
    QUALITY_MART: ColumnTests(not_null=("forecast_date", "horizon_hours", "mape")),
    PERFORMANCE_MART: ColumnTests(
        not_null=("forecast_date", "horizon_hours", "mape", "mape_7d_rolling")
    ),
    RISK_MART: ColumnTests(
        not_null=("timestamp_utc",), accepted_values={"risk_level": RISK_LEVELS}
    ),
}


def build_marts(
    lake: Lake,
    forecasts: DataFrame,
    *,
    clock: datetime | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Rebuild the analytics models from the silver table and ``forecasts``, then test the stored output.

    The result has one row per test and is also written as the ``mart_tests`` report. Failed tests don't fail the job.
    """
    builders = {
        STAGING_VIEW: lambda: build_staging_view(lake, database),
        QUALITY_MART: lambda: build_quality_mart(lake, forecasts, database),
        PERFORMANCE_MART: lambda: build_performance_mart(lake, forecasts, database),
        RISK_MART: lambda: build_risk_mart(
            lake, forecasts, to_utc_or_now(clock), database
        ),
    }

    def build_and_test(name: str) -> DataFrame:
        return run_column_tests(builders[name](), MODEL_TESTS[name]).select(
            lit(name).alias("model_name"), "*"
        )

    results = map_concurrently(lake.spark, build_and_test, builders)
    return lake.write_report("mart_tests", reduce(DataFrame.union, results.values()))


def build_staging_view(lake: Lake, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Create a view of the silver table with standard types and no weather columns."""
    return create_view(lake, database, STAGING_VIEW, SILVER_FEATURES)


def build_quality_mart(
    lake: Lake, forecasts: DataFrame, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Build the mart of daily forecast errors per region and horizon."""
    return save_as_table(lake, database, QUALITY_MART, daily_quality(forecasts))


def build_performance_mart(
    lake: Lake, forecasts: DataFrame, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Build the mart of daily and rolling forecast errors, sorted by descending date."""
    sort_keys = [desc("forecast_date"), "horizon_hours", "region"]
    return save_as_table(
        lake,
        database,
        PERFORMANCE_MART,
        model_performance(forecasts).orderBy(*sort_keys),
    ).orderBy(*sort_keys)


def build_risk_mart(
    lake: Lake, forecasts: DataFrame, clock: datetime, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Build the mart of the last two days' forecasts with their risk levels, sorted by descending absolute error."""
    sort_keys = [desc("absolute_error"), "region", "timestamp_utc"]
    return save_as_table(
        lake, database, RISK_MART, risk_windows(forecasts, clock).orderBy(*sort_keys)
    ).orderBy(*sort_keys)
