"""Reference SQL for deduplication, revision tracking and incremental updates of the raw readings."""

from loadlens.queries.common_sql import (
    HOURLY_MEANS,
    LAST_UPDATE,
    latest_readings,
    valid_readings,
)

_STORED = latest_readings(where=f"pulled_at_utc < {LAST_UPDATE}")

FIRST_READINGS = f"""
SELECT region, timestamp_utc, reading_id, pulled_at_utc, load_mw,
    count(*) OVER (PARTITION BY region, timestamp_utc) AS n_rows
FROM {valid_readings()}
QUALIFY row_number() OVER (PARTITION BY region, timestamp_utc ORDER BY reading_id) = 1
"""

REVISIONS = f"""
WITH pulls AS (
    SELECT region, timestamp_utc, pulled_at_utc, arg_min(load_mw, reading_id) AS load_mw
    FROM {valid_readings()} GROUP BY 1, 2, 3
)
SELECT *, lag(pulled_at_utc) OVER by_pull AS previous_pulled_at_utc, lag(load_mw) OVER by_pull AS previous_mw
FROM pulls
WINDOW by_pull AS (PARTITION BY region, timestamp_utc ORDER BY pulled_at_utc)
QUALIFY previous_mw <> load_mw
"""

FEED_RECONCILIATION = f"""
WITH demand AS (
    SELECT region, date_trunc('hour', timestamp_utc) AS timestamp_utc, avg(demand_mw) AS demand_mw
    FROM {latest_readings("demand_readings", "demand_mw")} GROUP BY 1, 2
)
SELECT region, timestamp_utc::DATE AS reading_date,
    count(raw_mw + demand_mw)::INT AS n_both,
    (count(*) - count(demand_mw))::INT AS n_load_only,
    (count(*) - count(raw_mw))::INT AS n_demand_only,
    avg(raw_mw) FILTER (demand_mw IS NOT NULL) AS mean_load_mw,
    avg(demand_mw) FILTER (raw_mw IS NOT NULL) AS mean_demand_mw,
    avg(abs(raw_mw - demand_mw)) AS mean_abs_gap_mw
FROM {HOURLY_MEANS} FULL JOIN demand USING (region, timestamp_utc)
GROUP BY 1, 2
"""

NUMBERED_READINGS = f"""
SELECT region, timestamp_utc, row_number() OVER (PARTITION BY region ORDER BY timestamp_utc) - 1 AS row_index, load_mw
FROM {latest_readings()}
"""

UPSERTED_LOAD = f"""
SELECT region, timestamp_utc, merged.pulled_at_utc, merged.load_mw, earlier.load_mw AS previous_mw,
    CASE WHEN earlier.load_mw IS NULL THEN 'inserted' WHEN earlier.load_mw = merged.load_mw THEN 'unchanged'
        ELSE 'updated' END AS merge_action
FROM {latest_readings()} AS merged LEFT JOIN {_STORED} AS earlier USING (region, timestamp_utc)
"""

RELOADED_DATES = f"""
WITH reloaded AS {latest_readings(where="timestamp_utc >= TIMESTAMPTZ '2026-03-23 00:00:00+00'")},
untouched AS (
    SELECT * FROM {_STORED} WHERE timestamp_utc::DATE NOT IN (SELECT timestamp_utc::DATE FROM reloaded)
)
SELECT timestamp_utc::DATE AS reading_date, region, count(*) AS n_readings, avg(load_mw) AS mean_load_mw
FROM (FROM reloaded UNION ALL FROM untouched) GROUP BY 1, 2
"""

CATALOG_PARTITIONS = f"""
WITH layers(table_name, partition_spec, region, mw) AS (
    SELECT 'bronze.load_raw', 'date=' || timestamp_utc::DATE, region, load_mw FROM {valid_readings()}
    UNION ALL
    SELECT 'bronze.demand_raw', 'date=' || timestamp_utc::DATE, region, demand_mw
    FROM {valid_readings("demand_readings", "demand_mw")}
    UNION ALL
    SELECT 'gold.forecast_hourly', 'date=' || timestamp_utc::DATE || '/horizon_hours=' || horizon_hours,
        region, prediction_mw
    FROM {valid_readings("forecast_log", "prediction_mw")}
)
SELECT table_name, partition_spec, count(*) AS row_count, count(DISTINCT region) AS n_regions, sum(mw) AS total_mw
FROM layers GROUP BY 1, 2
"""

COMPACTED_PARTITIONS = f"""
WITH once AS (
    WITH load_readings AS (SELECT DISTINCT * FROM main.load_readings),
        demand_readings AS (SELECT DISTINCT * FROM main.demand_readings),
        forecast_log AS (SELECT DISTINCT * FROM main.forecast_log)
    SELECT * FROM ({CATALOG_PARTITIONS}) WHERE partition_spec >= 'date=2026-01-01'
)
SELECT table_name, partition_spec, if(once.row_count IS NULL, 'expired', 'kept') AS action,
    delivered.row_count AS rows_before, coalesce(once.row_count, 0) AS rows_after, once.total_mw
FROM ({CATALOG_PARTITIONS}) AS delivered LEFT JOIN once USING (table_name, partition_spec)
"""
