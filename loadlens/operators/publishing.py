"""Build published outputs from registered runs: latest forecasts, risk windows, feature drivers and lineage.

Reissued forecasts are deduplicated per region and hour by aggregation before any window function runs. Spark also
pushes the rank filters down below their shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from loadlens.functions.columns import ColumnLike
from loadlens.functions.numbers import finite_or_null, is_finite
from loadlens.functions.times import utc_date
from loadlens.operators.groups import (
    find_hot_groups,
    join_summary,
    deduplicate_by_precedence,
)
from loadlens.operators.metrics import error_metrics
from loadlens.operators.sequences import with_trailing_columns
from loadlens.operators.supervised import REGION_HORIZON

# Number of forecasts, risk windows and feature drivers per publication.
PUBLISHED_HOURS = 24
RISK_WINDOWS = 3
TOP_DRIVERS = 5
UNKNOWN = "unknown"

FORECAST_KEY = ("region", "timestamp_utc", "horizon_hours")
FORECAST_COLUMNS = (
    *(*FORECAST_KEY, "model_version", "run_ts_utc", "forecast_id"),
    *("target_mw", "prediction_mw", "baseline_prediction_mw", "is_peak_hour"),
)
RUN_KEY = ("model_version", *REGION_HORIZON)


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run and ``n_runs`` for each region and horizon, breaking ties by highest version."""
    return deduplicate_by_precedence(
        runs,
        REGION_HORIZON,
        struct("created_at_utc", "model_version"),
        F.count("*").alias("n_runs"),
    )


def get_run_holdouts(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the given runs' forecasts, deduplicated per run and hour by keeping the lowest ``forecast_id``."""
    run_forecasts = join_summary(
        forecasts.select(*FORECAST_COLUMNS), runs.select(*RUN_KEY), RUN_KEY, "left_semi"
    )
    return deduplicate_by_precedence(
        run_forecasts, [*RUN_KEY, "timestamp_utc"], bitwise_not("forecast_id")
    )


def holdout_metrics(runs: DataFrame, holdouts: DataFrame) -> DataFrame:
    """Compute each run's error metrics over its full holdout set. Metrics are null for an empty holdout."""
    scores = error_metrics(holdouts, REGION_HORIZON)
    run_scores = runs.select(*REGION_HORIZON, "model_version").join(
        scores, list(REGION_HORIZON), "left"
    )
    return run_scores.fillna({"n_pairs": 0})


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts with a finite prediction and replace non-finite targets with null."""
    valid_forecasts = forecasts.select(*FORECAST_COLUMNS).filter(
        is_finite("prediction_mw")
    )
    return valid_forecasts.withColumn("target_mw", finite_or_null("target_mw"))


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast per region, hour and horizon, breaking ties by lowest ``forecast_id``."""
    return deduplicate_by_precedence(
        filter_valid_forecasts(forecasts),
        FORECAST_KEY,
        struct("run_ts_utc", bitwise_not("forecast_id")),
    )


def build_publication(
    forecasts: DataFrame,
    hours: int = PUBLISHED_HOURS,
    keys: Sequence[str] = REGION_HORIZON,
) -> DataFrame:
    """Return each region's latest forecasts with ``abs_error``, ``risk_rank`` and ``peak_stress_index``.

    The index is the mean absolute error of the ranked hours as a percentage of the mean target of all published hours.
    """
    group_window = Window.partitionBy(*keys)
    mean_top_error = avg(when(isnotnull("risk_rank"), col("abs_error"))).over(
        group_window
    )
    return (
        forecasts.withColumn(
            "_age", row_number().over(group_window.orderBy(desc("timestamp_utc")))
        )
        .filter(f"_age <= {hours}")
        .selectExpr("* except (_age)", "abs(target_mw - prediction_mw) as abs_error")
        .withColumn("risk_rank", _rank_by_error(*keys))
        .withColumn(
            "risk_rank",
            expr(
                f"if(abs_error is not null and risk_rank <= {RISK_WINDOWS}, risk_rank, null)"
            ),
        )
        .withColumn(
            "peak_stress_index",
            _stress_index(mean_top_error, avg("target_mw").over(group_window)),
        )
    )


def daily_risk_events(forecast_log: DataFrame) -> DataFrame:
    """Return the hours with the largest absolute errors per region and day in the forecast log."""
    return (
        get_latest_forecasts(forecast_log)
        .filter("target_mw is not null")
        .select("*", utc_date("timestamp_utc").alias("forecast_date"))
        .selectExpr("*", "abs(target_mw - prediction_mw) as abs_error")
        .withColumn("risk_rank", _rank_by_error(*REGION_HORIZON, "forecast_date"))
        .filter(f"risk_rank <= {RISK_WINDOWS}")
    )


def peak_stress_history(
    forecast_log: DataFrame, hours: int = PUBLISHED_HOURS
) -> DataFrame:
    """Compute the rolling peak stress index as it would have been published at each hour of the forecast log."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - hours, 0)
        return {
            "n_rows": F.count("*").over(trailing_window).cast("int"),
            "worst": F.slice(
                sort_array(collect_list("abs_error").over(trailing_window), asc=False),
                1,
                RISK_WINDOWS,
            ),
            "mean_target_mw": avg("target_mw").over(trailing_window),
        }

    errors = get_latest_forecasts(forecast_log).selectExpr(
        *FORECAST_KEY, "target_mw", "abs(target_mw - prediction_mw) as abs_error"
    )
    hot_groups = find_hot_groups(forecast_log, REGION_HORIZON)
    rolling_stats = with_trailing_columns(
        errors,
        REGION_HORIZON,
        ["timestamp_utc"],
        hours - 1,
        build_rolling_columns,
        hot_groups,
    )
    return rolling_stats.selectExpr(
        *FORECAST_KEY,
        "n_rows",
        "try_divide(aggregate(worst, 0d, (total, error) -> total + error), size(worst)) as top_error_mw",
        "mean_target_mw",
    ).withColumn("peak_stress_index", _stress_index("top_error_mw", "mean_target_mw"))


def top_drivers(importances: ColumnLike, count: int = TOP_DRIVERS) -> Column:
    """Return the top entries of a ``(feature, importance)`` array, sorted by descending importance, then name."""
    valid_entries = F.filter(
        importances,
        lambda entry: isnotnull(entry.feature) & is_finite(entry.importance),
    )
    ranked = sort_array(
        transform(
            valid_entries, lambda entry: struct(-entry.importance, entry.alias("entry"))
        )
    )
    return F.slice(ranked, 1, count).getField("entry")


def build_serving_documents(
    regions: DataFrame, runs: DataFrame, publication: DataFrame
) -> DataFrame:
    """Build one nested document per region from its run at a single horizon and that run's publication.

    Missing values get defaults so that consumers never see null arrays or lineage fields.
    """
    forecast = struct("timestamp_utc", "target_mw", "prediction_mw")
    risk_window = struct("timestamp_utc", "target_mw", "prediction_mw", "abs_error")
    ranked_risk_window = when(
        isnotnull("risk_rank"), struct("risk_rank", risk_window.alias("window"))
    )
    region_summaries = publication.groupBy("region").agg(
        sort_array(collect_list(forecast)).alias("forecasts"),
        F.max("peak_stress_index").alias("peak_stress_index"),
        sort_array(collect_list(ranked_risk_window))
        .getField("window")
        .alias("risk_windows"),
    )
    return (
        regions.join(
            runs.select("region", "importances", "model_version", "commit_hash"),
            "region",
            "left",
        )
        .join(region_summaries, "region", "left")
        .select(
            "region",
            coalesce("forecasts", array()).alias("next24h_forecast"),
            coalesce("peak_stress_index", lit(0.0)).alias("peak_stress_index"),
            coalesce("risk_windows", array()).alias("risk_windows"),
            coalesce(top_drivers("importances"), array()).alias("top_drivers"),
            coalesce("model_version", lit(UNKNOWN)).alias("model_version"),
            coalesce("commit_hash", lit(UNKNOWN)).alias("commit_hash"),
        )
    )


def build_registry_documents(runs: DataFrame) -> DataFrame:
    """Build one document per region, with a ``models`` map from each horizon (as a string) to its latest run."""
    entry = struct(
        "model_version",
        "model_name",
        "created_at_utc",
        coalesce("commit_hash", lit(UNKNOWN)).alias("commit_hash"),
        "artifacts.model_path",
        "artifacts.prediction_path",
        "n_runs",
    )
    models = map_from_entries(
        sort_array(collect_list(struct(col("horizon_hours").cast("string"), entry)))
    )
    return (
        get_latest_runs(runs.drop("importances"))
        .groupBy("region")
        .agg(models.alias("models"))
    )


def _rank_by_error(*keys: str) -> Column:
    return row_number().over(
        Window.partitionBy(*keys).orderBy(desc_nulls_last("abs_error"), "timestamp_utc")
    )


def _stress_index(mean_top_error: ColumnLike, mean_target: ColumnLike) -> Column:
    return try_divide(mean_top_error, mean_target) * 100
