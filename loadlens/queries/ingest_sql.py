"""SQL for the JSON feeds and the backfills. DuckDB can't read ZIP or CSV files from a column."""

from loadlens.queries.common_sql import (
    latest_readings,
    parse_decimal,
    parse_iso_timestamp,
    parse_json_object,
)


def _records(table: str, json_path: str) -> str:
    return f"""(
        SELECT * EXCLUDE (body, items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS record_no
        FROM (SELECT *, json_extract({parse_json_object("body")}, '{json_path}[*]') AS items FROM {table})
    )"""


def _first_present_field(
    preferred_key: str, fallback_key: str, default: str = "NULL"
) -> str:
    """Build an expression that extracts a JSON field as text, using the first key found in any record of the payload."""
    branches = [
        f"WHEN bool_or(json_exists(item, '$.{key}')) OVER (PARTITION BY payload_id) THEN item ->> '$.{key}'"
        for key in (preferred_key, fallback_key)
    ]
    return f"CASE {' '.join(branches)} ELSE {default} END"


DEMAND_RECORDS = f"""
WITH texts AS (
    SELECT payload_id, record_no, {_first_present_field("period", "timestamp")} AS time_text,
        {_first_present_field("respondent", "region", "default_region")} AS region, {_first_present_field("value", "demand")} AS value_text
    FROM {_records("demand_payloads", "$.response.data")}
)
SELECT payload_id, record_no, {parse_iso_timestamp("time_text")} AS timestamp_utc, region, {parse_decimal("value_text")} AS demand_mw
FROM texts WHERE timestamp_utc IS NOT NULL AND demand_mw IS NOT NULL
"""

WEATHER_RECORDS = f"""
WITH texts AS (
    SELECT *, item ->> '$.date' AS time_text, item ->> '$.datatype' AS datatype, item ->> '$.value' AS value_text
    FROM {_records("weather_payloads", "$.results")}
)
SELECT payload_id, record_no, station_id, {parse_iso_timestamp("time_text")} AS timestamp_utc, datatype,
    {parse_decimal("value_text")} AS value
FROM texts
QUALIFY NOT bool_or(time_text IS NOT NULL AND timestamp_utc IS NULL) OVER (PARTITION BY payload_id)
"""

BACKFILL_WINDOWS = """
WITH sized AS (
    SELECT request_id, region, date_trunc('hour', requested_at_utc) AS range_end,
        coalesce(lookback_hours, 2160) AS n_hours, to_hours(n_hours) AS lookback,
        to_hours(least(24 * coalesce(chunk_days, 28)::BIGINT, n_hours)) AS chunk
    FROM backfill_requests WHERE coalesce(lookback_hours, 1) > 0 AND coalesce(chunk_days, 1) > 0
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY window_start_utc) - 1)::INT AS chunk_index,
    region, window_start_utc, least(window_start_utc + chunk, range_end) AS window_end_utc,
    (count(*) OVER (PARTITION BY request_id))::INT AS chunk_count
FROM (SELECT *, unnest(range(range_end - lookback, range_end, chunk)) AS window_start_utc FROM sized)
"""

BACKFILL_WINDOW_SUMMARY = f"""
SELECT request_id, chunk_index, planned.region, window_start_utc, window_end_utc, count(load_mw) AS n_readings,
    datediff('hour', window_start_utc, window_end_utc) - count(DISTINCT date_trunc('hour', timestamp_utc))
        AS n_empty_hours,
    avg(load_mw) AS mean_load_mw
FROM ({BACKFILL_WINDOWS}) AS planned
LEFT JOIN {latest_readings()} AS readings
    ON readings.region = planned.region AND timestamp_utc >= window_start_utc AND timestamp_utc < window_end_utc
GROUP BY 1, 2, 3, 4, 5
"""
