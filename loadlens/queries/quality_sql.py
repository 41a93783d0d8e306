"""SQL for the data quality checks on the landing tables."""

from loadlens.queries.common_sql import AS_OF

_NOT_NULL = [
    ("load_readings", "timestamp_utc"),
    ("load_readings", "load_mw"),
    ("demand_readings", "timestamp_utc"),
    ("demand_readings", "demand_mw"),
    ("weather_observations", "timestamp_utc"),
    ("forecast_log", "timestamp_utc"),
    ("forecast_log", "prediction_mw"),
]
_NULL_LIMITS = [
    ("load_readings", "load_mw", 0),
    ("demand_readings", "demand_mw", 0.05),
    ("forecast_log", "prediction_mw", 0),
]

SOURCE_TEST_RESULTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS n_failures, count(*) = count({column}) AS passed FROM {table}"""
    for table, column in _NOT_NULL
)

SERIES_FRESHNESS = f"""
WITH times(feed, series, timestamp_utc) AS (
    SELECT 'load', region, timestamp_utc FROM load_readings
    UNION ALL SELECT 'demand', region, timestamp_utc FROM demand_readings
    UNION ALL SELECT 'weather', station_id, timestamp_utc FROM weather_observations
)
SELECT feed, series, max(timestamp_utc) AS newest_utc, (epoch_us({AS_OF}) - epoch_us(newest_utc)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 6 THEN 'error' WHEN age_hours > 2 THEN 'warn' ELSE 'pass' END AS status
FROM times WHERE series IS NOT NULL GROUP BY feed, series
"""

NULL_RATIOS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, if(grouping(name) = 1, 'table', 'region') AS scope,
        coalesce(name, '*') AS region, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER (value IS NULL OR isnan(value)) AS null_count,
        if(row_count = 0, 1, null_count / row_count) AS null_ratio, {limit}::DOUBLE AS null_limit,
        null_ratio <= null_limit AS passed
    FROM (SELECT region AS name, {column} AS value FROM {table})
    GROUP BY ROLLUP (name) HAVING grouping(name) = 1 OR name IS NOT NULL"""
    for table, column, limit in _NULL_LIMITS
)

DUPLICATE_READINGS = """
SELECT region, timestamp_utc, count(*) AS n_rows, count(DISTINCT pulled_at_utc) AS n_pulls,
    count(DISTINCT load_mw) FILTER (isfinite(load_mw)) AS n_values
FROM load_readings WHERE region IS NOT NULL AND timestamp_utc IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

TABLE_PROFILES = " UNION ALL ".join(
    f"""SELECT *, sha256(schema_json) AS schema_hash FROM (
        SELECT '{table}' AS table_name, count(*) AS row_count,
            min(timestamp_utc) AS min_timestamp, max(timestamp_utc) AS max_timestamp,
            (
                SELECT '[' || string_agg(
                    '{{"dtype": "' || CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(split_part(type, ' ', 1)) END || '", "name": "' || name || '"}}', ', ' ORDER BY cid
                ) || ']'
                FROM pragma_table_info('{table}')
            ) AS schema_json
        FROM {table}
    )""" for table in dict(_NOT_NULL)
)
