"""SQL for the publishing queries."""

from loadlens.queries.common_sql import (
    AS_OF,
    HOURLY_MEANS,
    LAST_UPDATE,
    LATEST_FORECASTS,
    finite,
    scores,
)

_LATEST_RUNS = """(
    SELECT *, count(*) OVER (PARTITION BY region, horizon_hours) AS n_runs FROM model_runs
    QUALIFY row_number() OVER (PARTITION BY region, horizon_hours ORDER BY created_at_utc DESC, model_version DESC) = 1
)"""
_DAY_AHEAD_RUNS = f"(SELECT * FROM {_LATEST_RUNS} WHERE horizon_hours = 24)"
_HOLDOUTS = f"""(
    SELECT region, timestamp_utc, model_version, {finite("target_mw")} AS target_mw, prediction_mw
    FROM forecast_log JOIN {_DAY_AHEAD_RUNS} USING (model_version, region, horizon_hours)
    QUALIFY row_number() OVER (PARTITION BY region, timestamp_utc ORDER BY forecast_id) = 1
)"""
DAY_AHEAD_HISTORY = f"(SELECT * FROM {LATEST_FORECASTS} WHERE horizon_hours = 24)"


def published(forecasts: str) -> str:
    """Build a subquery for each region's latest 24 forecasts and their risk metrics.

    ``forecasts`` must have one row per region and hour.
    """
    return f"""(
        WITH latest AS (
            SELECT region, timestamp_utc, model_version, target_mw, prediction_mw,
                abs(target_mw - prediction_mw) AS abs_error
            FROM {forecasts} WHERE isfinite(prediction_mw)
            QUALIFY row_number() OVER (PARTITION BY region ORDER BY timestamp_utc DESC) <= 24
        ), worst AS (
            SELECT region, timestamp_utc,
                row_number() OVER (PARTITION BY region ORDER BY abs_error DESC, timestamp_utc)::INT AS risk_rank
            FROM latest WHERE abs_error IS NOT NULL QUALIFY risk_rank <= 3
        )
        SELECT *, 100 * avg(abs_error) FILTER (risk_rank IS NOT NULL) OVER (PARTITION BY region)
            / nullif(avg(target_mw) OVER (PARTITION BY region), 0) AS peak_stress_index
        FROM latest LEFT JOIN worst USING (region, timestamp_utc)
    )"""


PUBLISHED_FORECASTS = f"""
SELECT region, timestamp_utc, timestamp_utc + INTERVAL 24 HOUR AS valid_ts_utc, * EXCLUDE (region, timestamp_utc)
FROM {published(_HOLDOUTS)}
"""

TOP_DRIVERS = """
SELECT model_version,
    row_number() OVER (PARTITION BY model_version ORDER BY importance DESC, feature)::INT AS driver_rank,
    region, horizon_hours, feature, importance
FROM (SELECT model_version, region, horizon_hours, unnest(importances, recursive := true) FROM model_runs)
WHERE feature IS NOT NULL AND isfinite(importance)
QUALIFY driver_rank <= 5
"""

SERVING_DOCUMENTS = f"""
WITH lists AS (
    SELECT region, max(peak_stress_index) AS stress,
        list(struct_pack(timestamp_utc, target_mw, prediction_mw) ORDER BY timestamp_utc) AS forecasts,
        list(struct_pack(timestamp_utc, target_mw, prediction_mw, abs_error) ORDER BY risk_rank)
            FILTER (risk_rank IS NOT NULL) AS windows
    FROM {published(_HOLDOUTS)} GROUP BY region
), ranked AS (
    SELECT model_version, list(struct_pack(feature, importance) ORDER BY driver_rank) AS features
    FROM ({TOP_DRIVERS}) GROUP BY model_version
)
SELECT region, coalesce(forecasts, []) AS next24h_forecast, coalesce(stress, 0) AS peak_stress_index,
    coalesce(windows, []) AS risk_windows, coalesce(features, []) AS top_drivers,
    coalesce(model_version, 'unknown') AS model_version, coalesce(commit_hash, 'unknown') AS commit_hash
FROM (SELECT DISTINCT region FROM model_runs)
LEFT JOIN {_DAY_AHEAD_RUNS} USING (region) LEFT JOIN lists USING (region) LEFT JOIN ranked USING (model_version)
"""

PUBLISHED_METRICS = f"""
SELECT region, {AS_OF} AS run_ts_utc, horizon_hours, model_version, coalesce(n_pairs, 0) AS n_pairs,
    mae, rmse, mape, smape, wmape, p90_ae
FROM {_DAY_AHEAD_RUNS} LEFT JOIN {scores(_HOLDOUTS, "region")} USING (region)
"""

CURRENT_MODELS = f"""
SELECT region, horizon_hours, model_version, model_name, created_at_utc,
    coalesce(commit_hash, 'unknown') AS commit_hash, artifacts.model_path, artifacts.prediction_path, n_runs
FROM {_LATEST_RUNS}
"""

MERGED_HISTORY = f"""
WITH actions AS (
    SELECT region, timestamp_utc, horizon_hours,
        CASE WHEN max(run_ts_utc) < {LAST_UPDATE} THEN 'kept' WHEN min(run_ts_utc) < {LAST_UPDATE} THEN 'replaced'
            ELSE 'inserted' END AS merge_action
    FROM forecast_log WHERE isfinite(prediction_mw) GROUP BY 1, 2, 3
)
SELECT region, timestamp_utc, horizon_hours, model_version, run_ts_utc, target_mw, prediction_mw, merge_action
FROM {LATEST_FORECASTS} JOIN actions USING (region, timestamp_utc, horizon_hours)
"""

DAILY_RISK_EVENTS = f"""
SELECT region, timestamp_utc::DATE AS forecast_date,
    row_number() OVER (
        PARTITION BY region, timestamp_utc::DATE ORDER BY abs(target_mw - prediction_mw) DESC, timestamp_utc
    )::INT AS risk_rank,
    timestamp_utc, target_mw, prediction_mw, abs(target_mw - prediction_mw) AS abs_error
FROM {DAY_AHEAD_HISTORY} WHERE target_mw IS NOT NULL
QUALIFY risk_rank <= 3
"""

PEAK_STRESS_HISTORY = f"""
SELECT *, 100 * top_error_mw / nullif(mean_target_mw, 0) AS peak_stress_index
FROM (
    SELECT region, timestamp_utc, count(*) OVER latest::INT AS n_rows,
        list_avg(list_sort(list(abs(target_mw - prediction_mw)) OVER latest, 'DESC', 'NULLS LAST')[:3]) AS top_error_mw,
        avg(target_mw) OVER latest AS mean_target_mw
    FROM {DAY_AHEAD_HISTORY}
    WINDOW latest AS (PARTITION BY region ORDER BY timestamp_utc ROWS 23 PRECEDING)
)
"""

HISTORICAL_ACCURACY = f"""
WITH holdouts AS (
    SELECT * FROM forecast_log JOIN model_runs USING (model_version, region, horizon_hours) WHERE horizon_hours = 24
    QUALIFY row_number() OVER (PARTITION BY model_version, timestamp_utc ORDER BY forecast_id) = 1
), latest AS (
    SELECT * FROM holdouts WHERE isfinite(prediction_mw)
    QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY timestamp_utc DESC) <= 24
), history AS (
    SELECT * FROM latest
    QUALIFY row_number() OVER (PARTITION BY region, timestamp_utc ORDER BY created_at_utc DESC, model_version DESC) = 1
), segments AS (
    SELECT *, unnest(['all', 'peak', 'offpeak']) AS segment, unnest([true, is_peak_hour = 1, is_peak_hour = 0]) AS own
    FROM history
), comparable AS (SELECT * FROM segments WHERE own AND isfinite(baseline_prediction_mw))
SELECT region, segment, n_published, coalesce(model.n_pairs, 0) AS n_scored, model.mae, model.mape,
    baseline.mae AS baseline_mae, baseline.mape AS baseline_mape
FROM (SELECT region, segment, count(*) FILTER (own) AS n_published FROM segments GROUP BY 1, 2)
LEFT JOIN {scores("comparable", "region, segment")} AS model USING (region, segment)
LEFT JOIN {scores("comparable", "region, segment", "baseline_prediction_mw")} AS baseline USING (region, segment)
"""

FORECASTS_WITH_ACTUALS = f"""
WITH issued AS (SELECT *, timestamp_utc + to_hours(horizon_hours) AS valid_ts_utc FROM {LATEST_FORECASTS}),
metered AS (SELECT region AS meter, timestamp_utc AS hour, raw_mw FROM {HOURLY_MEANS})
SELECT region, timestamp_utc, horizon_hours, valid_ts_utc, model_version, prediction_mw, raw_mw AS actual_mw,
    CASE WHEN raw_mw IS NOT NULL THEN 'settled'
        WHEN valid_ts_utc < (SELECT max(later.hour) FROM metered AS later WHERE later.meter = region) THEN 'missing'
        ELSE 'pending' END AS status,
    abs(raw_mw - prediction_mw) AS abs_error, abs(raw_mw - {finite("baseline_prediction_mw")}) AS baseline_abs_error
FROM issued LEFT JOIN metered ON meter = region AND hour = date_trunc('hour', valid_ts_utc)
"""
