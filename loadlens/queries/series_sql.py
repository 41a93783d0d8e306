"""SQL for the hourly series and their features."""

from loadlens.queries.common_sql import (
    BOUNDS,
    CLIPPED,
    FEATURES,
    FILLED_WEATHER,
    HOURLY_MEANS,
    LONG_SERIES_FEATURES,
    WIDE_WEATHER,
    calendar,
    gap_filled,
    hour_grid,
)

HOURLY_FEATURES = f"SELECT * FROM {FEATURES}"

SILVER_TABLE = f"""
SELECT region, timestamp_utc, load_mw, {FILLED_WEATHER}, hour, day_of_week, month, is_weekend, is_peak_hour,
    lag_1, lag_24, lag_168, roll_mean_24, roll_std_24
FROM {LONG_SERIES_FEATURES}
LEFT JOIN grid_areas USING (region)
LEFT JOIN {WIDE_WEATHER} USING (station_id, timestamp_utc)
"""

SILVER_NULL_RATIOS = f"""
WITH counted AS (
    SELECT region, count(*) AS row_count,
        unnest(['load_mw', 'lag_24', 'roll_mean_24']) AS column_name,
        unnest([0, least(count(*), 24), 1]) AS null_count,
        unnest([0, 0.10, 0.05]::DOUBLE[]) AS null_limit
    FROM {hour_grid()} GROUP BY region
)
SELECT region, column_name, row_count, null_count, null_count / row_count AS null_ratio, null_limit,
    null_count / row_count <= null_limit AS passed, row_count >= 240 AS region_passed
FROM counted
"""

RESAMPLED_HOURS = f"""
SELECT region, timestamp_utc, coalesce(n_readings, 0) AS n_readings, raw_mw AS load_mw
FROM {hour_grid()} LEFT JOIN {HOURLY_MEANS} USING (region, timestamp_utc)
"""

OUTLIER_BOUNDS = f"SELECT * FROM {BOUNDS}"

REPAIRED_HOURS = f"""
SELECT *, raw_mw IS NULL AND load_mw IS NOT NULL AS was_filled
FROM (
    SELECT region, timestamp_utc, raw_mw, {gap_filled(CLIPPED)} AS load_mw
    FROM {hour_grid("load_readings")}
    LEFT JOIN {HOURLY_MEANS} USING (region, timestamp_utc)
    LEFT JOIN {BOUNDS} USING (region)
)
"""

OUTAGES = f"""
SELECT *, datediff('hour', gap_start_utc, gap_end_utc) AS gap_hours
FROM (
    SELECT region, timestamp_utc + INTERVAL 1 HOUR AS gap_start_utc,
        lead(timestamp_utc) OVER (PARTITION BY region ORDER BY timestamp_utc) AS gap_end_utc
    FROM {HOURLY_MEANS}
)
WHERE gap_end_utc > gap_start_utc
"""

LOCAL_CALENDAR = f"""
WITH zoned AS (
    SELECT region, timestamp_utc, coalesce(peak_hours, [16, 17, 18, 19, 20]) AS peak_hours,
        CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone ELSE 'UTC' END AS time_zone
    FROM {hour_grid()} LEFT JOIN grid_areas USING (region)
)
SELECT region, timestamp_utc, time_zone, {calendar("wall_clock", "peak_hours")}
FROM (SELECT *, timezone(time_zone, timestamp_utc) AS wall_clock FROM zoned)
"""
