"""SQL for the staging view, the marts and their tests."""

from loadlens.queries.common_sql import AS_OF, LONG_SERIES_FEATURES, finite

GRADED_FORECASTS = f"""(
    SELECT *, timestamp_utc::DATE AS forecast_date, abs(target_mw - prediction_mw) AS absolute_error,
        absolute_error / nullif(target_mw, 0) AS ape,
        CASE WHEN ape > 0.10 THEN 'HIGH' WHEN ape > 0.05 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
    FROM (
        SELECT * REPLACE ({finite("target_mw")} AS target_mw, {finite("prediction_mw")} AS prediction_mw)
        FROM forecast_log
    )
)"""

DAILY_ERRORS = f"""(
    SELECT region, forecast_date, horizon_hours, count(*) AS n_rows, avg(absolute_error) AS mae,
        sqrt(avg(absolute_error ** 2)) AS rmse, 100 * avg(ape) AS mape
    FROM {GRADED_FORECASTS} GROUP BY 1, 2, 3
)"""


def _rolling(column: str, days: int) -> str:
    window_spec = f"PARTITION BY region, horizon_hours ORDER BY forecast_date ROWS {days - 1} PRECEDING"
    return f"avg({column}) OVER ({window_spec}) AS {column}_{days}d_rolling"


def _not_null(model: str, *columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{model}', '{name}', 'not_null', count(*), count(*) - count({name}) FROM {model}"
        for name in columns
    )


STAGING_VIEW = f"""
SELECT region, timestamp_utc, load_mw, lag_1, lag_24, lag_168, roll_mean_24, roll_std_24,
    hour, day_of_week, month, is_weekend, is_peak_hour
FROM {LONG_SERIES_FEATURES}
"""

QUALITY_MART = f"SELECT * EXCLUDE (n_rows) FROM {DAILY_ERRORS}"

PERFORMANCE_MART_EXACT_COLUMNS = (
    f"SELECT *, {_rolling('mape', 7)}, {_rolling('mape', 28)} FROM ({QUALITY_MART})"
)

RISK_MART = f"""
SELECT region, timestamp_utc, horizon_hours, target_mw, prediction_mw, absolute_error, ape, risk_level
FROM {GRADED_FORECASTS} WHERE timestamp_utc >= {AS_OF} - INTERVAL 48 HOUR
"""

MAPE_AGAINST_BASELINE = f"""
SELECT *, {_rolling("mape", 7)}, {_rolling("baseline_mape", 7)}, {_rolling("mape", 28)}, {_rolling("baseline_mape", 28)}
FROM (
    SELECT region, timestamp_utc::DATE AS forecast_date, horizon_hours,
        100 * avg(abs(target_mw - prediction_mw) / target_mw) AS mape,
        100 * avg(abs(target_mw - baseline_prediction_mw) / target_mw) AS baseline_mape
    FROM forecast_log
    WHERE isfinite(target_mw) AND isfinite(prediction_mw) AND isfinite(baseline_prediction_mw) AND target_mw <> 0
    GROUP BY 1, 2, 3
)
"""

MART_TESTS = f"""
WITH stg_load_weather_hourly AS ({STAGING_VIEW}),
fct_forecast_quality AS ({QUALITY_MART}),
fct_forecast_model_performance AS ({PERFORMANCE_MART_EXACT_COLUMNS}),
fct_grid_risk_windows AS ({RISK_MART}),
tests(model_name, column_name, test_name, n_rows, n_failures) AS (
    {_not_null("stg_load_weather_hourly", "timestamp_utc", "load_mw")}
    UNION ALL {_not_null("fct_forecast_quality", "forecast_date", "horizon_hours", "mape")}
    UNION ALL {_not_null("fct_forecast_model_performance", "forecast_date", "horizon_hours", "mape", "mape_7d_rolling")}
    UNION ALL {_not_null("fct_grid_risk_windows", "timestamp_utc")}
    UNION ALL
    SELECT 'stg_load_weather_hourly', 'timestamp_utc', 'unique', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM stg_load_weather_hourly GROUP BY region, timestamp_utc)
    UNION ALL
    SELECT 'fct_grid_risk_windows', 'risk_level', 'accepted_values', count(*),
        count(DISTINCT risk_level) FILTER (risk_level NOT IN ('HIGH', 'MEDIUM', 'LOW'))
    FROM fct_grid_risk_windows
)
SELECT *, n_failures = 0 AS passed FROM tests
"""
