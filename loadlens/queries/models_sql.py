"""SQL for the rows and columns of the model queries that are independent of the fitted tree models."""

from loadlens.queries.common_sql import LAST_UPDATE, LONG_SERIES_FEATURES, scores
from loadlens.queries.series_sql import SILVER_TABLE
from loadlens.queries.training_sets_sql import BASELINE_ERRORS, HOLDOUT_HOURS

TRAINING_METADATA = f"""
WITH extents AS (
    SELECT region, count(*) AS row_count, min(timestamp_utc) AS min_timestamp, max(timestamp_utc) AS max_timestamp
    FROM {LONG_SERIES_FEATURES} GROUP BY region
)
SELECT region, horizon_hours, row_count, min_timestamp, max_timestamp,
    row_count - 168 - horizon_hours - n_test AS n_train, n_test, mae AS baseline_mae, mape AS baseline_mape
FROM extents JOIN ({BASELINE_ERRORS}) USING (region)
"""

BASELINE_SCORES = f"""
SELECT * EXCLUDE (n_pairs) FROM {scores(f"({HOLDOUT_HOURS})", "region, horizon_hours", "baseline_prediction_mw")}
"""

FORWARD_ORIGINS = f"""
SELECT region, timestamp_utc, timestamp_utc + INTERVAL 24 HOUR AS valid_ts_utc, lag_24 AS baseline_prediction_mw
FROM {LONG_SERIES_FEATURES}
QUALIFY valid_ts_utc > max(timestamp_utc) OVER (PARTITION BY region)
"""

LIVE_ORIGINS = f"""
SELECT region, timestamp_utc, timestamp_utc + INTERVAL 24 HOUR AS valid_ts_utc, lag_24 AS baseline_prediction_mw
FROM {LONG_SERIES_FEATURES} WHERE lag_168 IS NOT NULL AND timestamp_utc >= {LAST_UPDATE}
"""

BACKTEST_ORIGINS = f"""
WITH labelled AS (
    SELECT *, date_trunc('day', timestamp_utc) AS cutoff_utc,
        min(timestamp_utc) OVER (PARTITION BY region) AS first_hour,
        lead(load_mw, 24) OVER (PARTITION BY region ORDER BY timestamp_utc) AS target_mw
    FROM {LONG_SERIES_FEATURES}
)
SELECT region, timestamp_utc, cutoff_utc, datediff('hour', first_hour, cutoff_utc) - 192 AS n_train, target_mw,
    lag_24 AS baseline_prediction_mw
FROM labelled
WHERE target_mw IS NOT NULL AND n_train > 0 AND timestamp_utc::DATE BETWEEN '2026-03-28' AND '2026-03-30'
"""

ABLATION_HOURS = f"""
SELECT region, timestamp_utc, target_mw, baseline_prediction_mw
FROM ({HOLDOUT_HOURS})
WHERE horizon_hours = 24
    AND region IN (SELECT region FROM ({SILVER_TABLE}) WHERE temperature + humidity + wind_speed IS NOT NULL)
"""
