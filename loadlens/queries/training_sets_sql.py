"""SQL for the training sets and baseline error metrics."""

from loadlens.queries.common_sql import (
    CLIPPED,
    HOURLY_MEANS,
    SERIES,
    gap_filled,
    hour_grid,
    scores,
)

_LABELLED = f"""
series AS (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY timestamp_utc) AS place,
        count(*) OVER (PARTITION BY region) AS n_hours
    FROM {SERIES}
), labelled AS (
    SELECT origin.*, target.timestamp_utc AS valid_ts_utc, target.load_mw AS target_mw,
        origin.n_hours - 168 - horizon_hours AS n_complete
    FROM (SELECT *, unnest([1, 24]) AS horizon_hours FROM series) AS origin
    JOIN series AS target ON target.region = origin.region AND target.place = origin.place + horizon_hours
)"""

_HOLDOUT = f"""{_LABELLED}, holdout AS (
    SELECT labelled.*, naive.load_mw AS naive_mw, aligned.load_mw AS aligned_mw
    FROM labelled
    JOIN series AS naive ON naive.region = labelled.region AND naive.place = labelled.place - 24
    JOIN series AS aligned ON aligned.region = labelled.region AND aligned.place = labelled.place + horizon_hours - 24
    WHERE labelled.n_hours >= 240 AND labelled.place - 168 > n_complete * 4 // 5
)"""

LABELLED_HOURS = f"""
WITH {_LABELLED}
SELECT region, horizon_hours, timestamp_utc, valid_ts_utc, load_mw, target_mw FROM labelled
"""

SPLIT_HOURS = f"""
WITH {_LABELLED}
SELECT region, horizon_hours, timestamp_utc, target_mw,
    CASE WHEN place - 168 <= n_complete * 4 // 5 THEN 'train' ELSE 'test' END AS split
FROM labelled WHERE place > 168 AND n_complete >= 2
"""

SEALED_TRAINING_SET = f"""
WITH hours AS (
    SELECT region, timestamp_utc, raw_mw, row_number() OVER (PARTITION BY region ORDER BY timestamp_utc) AS place,
        168 + (count(*) OVER (PARTITION BY region) - 192) * 4 // 5 AS last_before_test
    FROM {hour_grid()} LEFT JOIN {HOURLY_MEANS} USING (region, timestamp_utc)
), bounds AS (
    SELECT region, quantile_cont(raw_mw, 0.01) AS lower_mw, quantile_cont(raw_mw, 0.99) AS upper_mw
    FROM hours WHERE place <= last_before_test AND last_before_test > 192 GROUP BY region
), series AS (
    SELECT *, {gap_filled(CLIPPED)} AS load_mw FROM hours JOIN bounds USING (region)
)
SELECT region, timestamp_utc, CASE WHEN place <= last_before_test THEN 'train' ELSE 'test' END AS split,
    lower_mw, upper_mw, lag(load_mw, 24) OVER by_time AS lag_24, lead(load_mw, 24) OVER by_time AS target_mw
FROM series
WINDOW by_time AS (PARTITION BY region ORDER BY timestamp_utc)
QUALIFY place > 168 AND target_mw IS NOT NULL AND place NOT BETWEEN last_before_test - 23 AND last_before_test
"""

HOLDOUT_HOURS = f"""
WITH {_HOLDOUT}
SELECT region, horizon_hours, timestamp_utc, target_mw, (hour(timestamp_utc) BETWEEN 16 AND 20)::INT AS is_peak_hour,
    naive_mw AS baseline_prediction_mw
FROM holdout
"""

BASELINE_ERRORS = f"""
WITH {_HOLDOUT}
SELECT region, horizon_hours, n_pairs AS n_test, mae, rmse, mape
FROM {scores("holdout", "region, horizon_hours", "naive_mw")}
"""

ALIGNED_BASELINE_ERRORS = f"""
WITH {_HOLDOUT}
SELECT region, horizon_hours, count(*) AS n_test,
    avg(abs(target_mw - naive_mw)) AS naive_mae, avg(abs(target_mw - aligned_mw)) AS aligned_mae
FROM holdout GROUP BY 1, 2
"""
