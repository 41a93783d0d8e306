"""SQL for the weather pivots and joins."""

from loadlens.queries.common_sql import (
    FILLED_WEATHER,
    OBSERVATIONS,
    WIDE_WEATHER,
    gap_filled,
    hour_grid,
)

_STATION_HOURS = f"(SELECT region, timestamp_utc, station_id FROM {hour_grid()} LEFT JOIN grid_areas USING (region))"
_BASE_FEATURES = """['hour', 'day_of_week', 'month', 'is_weekend', 'is_peak_hour',
    'lag_1', 'lag_24', 'lag_168', 'roll_mean_24', 'roll_std_24']"""
_NAME_NOT_RESERVED = f"NOT list_contains({_BASE_FEATURES} || ['timestamp_utc', 'target_mw', 'load_mw', 'region'], measure)"

STANDARD_WEATHER = f"SELECT * FROM {WIDE_WEATHER}"

MEASURE_COVERAGE = f"""
WITH cells AS (
    SELECT station_id, timestamp_utc, measure, avg(value) AS value FROM {OBSERVATIONS} GROUP BY 1, 2, 3
), station_columns AS (
    SELECT station_id, count(DISTINCT timestamp_utc) AS n_rows,
        unnest((SELECT list(DISTINCT measure) FROM cells)) AS measure
    FROM cells GROUP BY station_id
)
SELECT station_id, measure, count(value) AS n_filled, n_rows - count(value) AS n_empty, avg(value) AS mean_value
FROM station_columns LEFT JOIN cells USING (station_id, measure)
GROUP BY station_id, measure, n_rows
"""

HOURS_WITH_WEATHER = f"""
SELECT region, timestamp_utc, station_id, {FILLED_WEATHER},
    coalesce(reports.temperature, reports.humidity, reports.wind_speed) IS NOT NULL AS matched
FROM {_STATION_HOURS} LEFT JOIN {WIDE_WEATHER} AS reports USING (station_id, timestamp_utc)
"""

HOURS_WITH_MEAN_WEATHER = f"""
WITH hourly AS (
    SELECT station_id, date_trunc('hour', timestamp_utc) AS timestamp_utc,
        avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed
    FROM {WIDE_WEATHER} GROUP BY 1, 2
)
SELECT region, timestamp_utc, station_id, {FILLED_WEATHER}
FROM {_STATION_HOURS} LEFT JOIN hourly USING (station_id, timestamp_utc)
"""

FEATURE_AVAILABILITY = f"""
WITH regions AS (
    SELECT region, station_id, count(*) AS n_hours, min(timestamp_utc) AS first_hour, max(timestamp_utc) AS last_hour
    FROM {_STATION_HOURS} GROUP BY 1, 2
), offered AS (
    SELECT region, measure, bool_or(
        timestamp_utc = date_trunc('hour', timestamp_utc) AND timestamp_utc BETWEEN first_hour AND last_hour
    ) AS reached
    FROM regions JOIN {OBSERVATIONS} USING (station_id)
    WHERE {_NAME_NOT_RESERVED}
    GROUP BY 1, 2
), listed AS (
    SELECT region, n_hours,
        {_BASE_FEATURES} || coalesce(list(measure ORDER BY measure) FILTER (measure IS NOT NULL), []) AS features,
        coalesce(list(measure ORDER BY measure) FILTER (NOT reached), []) AS null_features
    FROM regions LEFT JOIN offered USING (region) GROUP BY 1, 2
)
SELECT *, CASE WHEN len(null_features) = 0 THEN greatest(n_hours - 192, 0) ELSE 0 END AS n_complete,
    n_complete >= 2 AS trainable
FROM listed
"""

ALL_WEATHER_FEATURES = f"""
WITH cells AS (
    SELECT station_id, timestamp_utc, measure, avg(value) AS reported
    FROM {OBSERVATIONS} WHERE {_NAME_NOT_RESERVED} GROUP BY 1, 2, 3
), hours AS (
    SELECT * FROM {_STATION_HOURS} QUALIFY count(*) OVER (PARTITION BY region) >= 240
)
SELECT region, timestamp_utc, measure, {gap_filled("reported", "region, measure")} AS value
FROM hours
JOIN (SELECT DISTINCT station_id, measure FROM cells) USING (station_id)
LEFT JOIN cells USING (station_id, timestamp_utc, measure)
QUALIFY value IS NOT NULL
"""
