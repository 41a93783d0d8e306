"""Reference SQL for the forecast accuracy queries."""

from loadlens.queries.common_sql import scores


def _champions(keys: str) -> str:
    return f"""(
        SELECT {keys}, model.mape, baseline.mape AS baseline_mape,
            CASE WHEN model.mape <= baseline.mape * (1 + 1e-9) THEN 'hist_gradient_boosting'
                ELSE 'seasonal_naive_t24' END AS champion
        FROM {scores("forecast_log", keys)} AS model
        JOIN {scores("forecast_log", keys, "baseline_prediction_mw")} AS baseline USING ({keys})
    )"""


REGION_METRICS = f"SELECT * FROM {scores('forecast_log', 'region, horizon_hours')}"

SEGMENT_METRICS = f"""
WITH segments AS (
    SELECT region, horizon_hours, target_mw, unnest(['peak', 'offpeak']) AS segment,
        unnest([if(is_peak_hour = 1, prediction_mw, NULL), if(is_peak_hour = 0, prediction_mw, NULL)]) AS segment_mw
    FROM forecast_log
)
SELECT * FROM {scores("segments", "region, horizon_hours, segment", "segment_mw")}
"""

POOLED_METRICS = f"""
WITH regions AS (
    SELECT horizon_hours, count(DISTINCT region) FILTER (isfinite(target_mw) AND isfinite(prediction_mw)) AS n_regions
    FROM forecast_log GROUP BY 1
)
SELECT * FROM regions JOIN {scores("forecast_log", "horizon_hours")} USING (horizon_hours)
"""

RUN_CHAMPIONS = f"SELECT * FROM {_champions('model_version, region, horizon_hours')}"

CHAMPION_STREAKS = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY region, horizon_hours ORDER BY run_ts_utc)
        - row_number() OVER (PARTITION BY region, horizon_hours, champion ORDER BY run_ts_utc) AS reign
    FROM {_champions("region, horizon_hours, run_ts_utc")}
)
SELECT region, horizon_hours, min(run_ts_utc) AS first_run_utc, max(run_ts_utc) AS last_run_utc, champion,
    count(*) AS n_runs
FROM runs GROUP BY region, horizon_hours, champion, reign
"""
