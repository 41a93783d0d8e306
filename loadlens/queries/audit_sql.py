"""Reference SQL for the audit log queries."""

from loadlens.queries.common_sql import parse_iso_timestamp, parse_json_object


def _string(path: str) -> str:
    return f"CASE WHEN json_type(document, {path}) = 'VARCHAR' THEN json_extract_string(document, {path}) END"


_RECORDS = f"""(
    SELECT * FROM (
        SELECT *, {_string("'$.job_name'")} AS job_name, {_string("'$.status'")} AS status,
            {parse_iso_timestamp("json_extract_string(document, '$.run_ts_utc')")} AS run_ts_utc,
            {_string("'$.detail.region'")} AS region,
            coalesce(json_array_length(document, '$.detail.warnings'), 0)::INT AS n_warnings
        FROM (SELECT *, {parse_json_object("line_text")} AS document FROM audit_lines)
    )
    WHERE job_name IS NOT NULL AND status IS NOT NULL AND run_ts_utc IS NOT NULL
)"""

AUDIT_RECORDS = (
    f"SELECT line_id, job_name, status, run_ts_utc, region, n_warnings FROM {_RECORDS}"
)

RUN_SUMMARY = f"""
SELECT job_name, run_ts_utc::DATE AS run_date, count(*) AS n_runs,
    count(*) FILTER (lower(status) <> 'success') AS n_failed, count(*) FILTER (n_warnings > 0) AS n_with_warnings,
    max(run_ts_utc) FILTER (lower(status) = 'success') AS last_success_utc
FROM (SELECT DISTINCT line_text, job_name, status, run_ts_utc, n_warnings FROM {_RECORDS})
GROUP BY 1, 2
"""

SCHEMA_DRIFT = f"""
WITH reports AS (
    SELECT line_id, layer, region, run_ts_utc, {_string("'$.detail.' || layer || '_schema_hash'")} AS schema_hash
    FROM (SELECT *, unnest(['load', 'demand', 'weather', 'silver']) AS layer FROM {_RECORDS} WHERE region IS NOT NULL)
)
SELECT line_id, layer, region, run_ts_utc,
    lag(schema_hash) OVER (PARTITION BY region, layer ORDER BY run_ts_utc, line_id) AS previous_hash, schema_hash
FROM reports WHERE schema_hash IS NOT NULL
QUALIFY previous_hash <> schema_hash
"""
