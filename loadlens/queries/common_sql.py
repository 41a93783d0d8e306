"""Shared SQL fragments. They require the landing tables to be registered as views and a UTC session time zone."""

AS_OF = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
LAST_UPDATE = "TIMESTAMPTZ '2026-03-25 00:00:00+00'"


def valid_readings(table: str = "load_readings", value_col: str = "load_mw") -> str:
    return f"(SELECT * FROM {table} WHERE region IS NOT NULL AND timestamp_utc IS NOT NULL AND isfinite({value_col}))"


def latest_readings(
    table: str = "load_readings", value_col: str = "load_mw", where: str = "true"
) -> str:
    return f"""(
        SELECT * FROM {valid_readings(table, value_col)} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY region, timestamp_utc ORDER BY pulled_at_utc DESC, reading_id) = 1
    )"""


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal(expr: str) -> str:
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite(f'TRY_CAST(trim({expr}) AS DOUBLE)')} END"


def parse_iso_timestamp(expr: str) -> str:
    date = r"\d{4}-\d\d-\d\d"
    time = r"\d\d:\d\d(:\d\d(\.\d+)?)?"
    offset = r"(Z|[+-]\d\d(:?\d\d)?)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{date}[T ]\d\d') THEN TRY_CAST({expr} || ':00:00' AS TIMESTAMPTZ)
        WHEN regexp_full_match({expr}, '{date}([T ]{time}{offset})?') THEN TRY_CAST({expr} AS TIMESTAMPTZ)
    END"""


def parse_json_object(expr: str) -> str:
    return rf"CASE WHEN regexp_matches({expr}, '^\s*\{{') AND json_valid({expr}) THEN TRY_CAST({expr} AS JSON) END"


def calendar(
    time_col: str = "timestamp_utc", peak_hours: str = "[16, 17, 18, 19, 20]"
) -> str:
    return f"""
        hour({time_col})::INT AS hour, (isodow({time_col}) - 1)::INT AS day_of_week, month({time_col})::INT AS month,
        (isodow({time_col}) >= 6)::INT AS is_weekend,
        coalesce(list_contains({peak_hours}, hour({time_col})), false)::INT AS is_peak_hour"""


def scores(source: str, keys: str, prediction_col: str = "prediction_mw") -> str:
    """Build a subquery that computes forecast error metrics over ``source``, grouped by ``keys``."""
    return f"""(
        WITH pairs AS (
            SELECT {keys},
                CASE WHEN isfinite({prediction_col}) THEN {finite("target_mw")} END AS y,
                CASE WHEN isfinite(target_mw) THEN {finite(prediction_col)} END AS p
            FROM {source}
        ), floored AS (
            SELECT *, abs(y - p) AS e, greatest(1000, quantile_cont(abs(y), 0.05) OVER (PARTITION BY {keys})) AS f
            FROM pairs
        )
        SELECT {keys}, count(e) AS n_pairs, avg(e) AS mae, sqrt(avg(e * e)) AS rmse,
            100 * avg(e / greatest(abs(y), f)) AS mape, 100 * avg(2 * e / greatest(abs(y) + abs(p), f)) AS smape,
            100 * sum(e) / greatest(sum(abs(y)), max(f)) AS wmape, quantile_cont(e, 0.9) AS p90_ae
        FROM floored GROUP BY {keys}
    )"""


def gap_filled(column: str, partition_key: str = "region") -> str:
    """Build an expression that forward-fills nulls in ``column`` per partition, then backward-fills leading nulls."""
    return f"""coalesce(
        last_value({column} IGNORE NULLS) OVER (PARTITION BY {partition_key} ORDER BY timestamp_utc),
        last_value({column} IGNORE NULLS) OVER (PARTITION BY {partition_key} ORDER BY timestamp_utc DESC)
    )"""


HOURLY_MEANS = f"""(
    SELECT region, date_trunc('hour', timestamp_utc) AS timestamp_utc, count(*) AS n_readings, avg(load_mw) AS raw_mw
    FROM {latest_readings()} GROUP BY 1, 2
)"""

BOUNDS = f"""(
    SELECT region, count(*) AS n_hours, quantile_cont(raw_mw, 0.01) AS lower_mw, quantile_cont(raw_mw, 0.99) AS upper_mw
    FROM {HOURLY_MEANS} GROUP BY region
)"""

CLIPPED = "CASE WHEN raw_mw < lower_mw THEN lower_mw WHEN raw_mw > upper_mw THEN upper_mw ELSE raw_mw END"


def hour_grid(source: str = valid_readings()) -> str:
    return f"""(
        SELECT region, unnest(generate_series(first_hour, last_time, INTERVAL 1 HOUR)) AS timestamp_utc
        FROM (
            SELECT region, date_trunc('hour', min(timestamp_utc)) AS first_hour, max(timestamp_utc) AS last_time
            FROM {source} WHERE region IS NOT NULL GROUP BY region
        )
    )"""


SERIES = f"""(
    SELECT region, timestamp_utc, {gap_filled(CLIPPED)} AS load_mw
    FROM {hour_grid()} LEFT JOIN {HOURLY_MEANS} USING (region, timestamp_utc) JOIN {BOUNDS} USING (region)
)"""

FEATURES = f"""(
    SELECT region, timestamp_utc, load_mw, {calendar()},
        lag(load_mw, 1) OVER hours AS lag_1, lag(load_mw, 24) OVER hours AS lag_24,
        lag(load_mw, 168) OVER hours AS lag_168,
        avg(load_mw) OVER day_before AS roll_mean_24, stddev_samp(load_mw) OVER day_before AS roll_std_24
    FROM {SERIES}
    WINDOW hours AS (PARTITION BY region ORDER BY timestamp_utc),
        day_before AS (PARTITION BY region ORDER BY timestamp_utc ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)"""

LONG_SERIES_FEATURES = (
    f"(SELECT * FROM {FEATURES} QUALIFY count(*) OVER (PARTITION BY region) >= 240)"
)

OBSERVATIONS = """(
    SELECT station_id, timestamp_utc, lower(datatype) AS measure, value FROM weather_observations
    WHERE timestamp_utc IS NOT NULL AND datatype IS NOT NULL AND isfinite(value)
)"""

WIDE_WEATHER = f"""(
    SELECT station_id, timestamp_utc,
        avg(value) FILTER (measure = 'temperature') AS temperature,
        avg(value) FILTER (measure = 'humidity') AS humidity,
        avg(value) FILTER (measure = 'wind_speed') AS wind_speed
    FROM {OBSERVATIONS} WHERE measure IN ('temperature', 'humidity', 'wind_speed') GROUP BY 1, 2
)"""

FILLED_WEATHER = ", ".join(
    f"{gap_filled(name)} AS {name}"
    for name in ("temperature", "humidity", "wind_speed")
)

LATEST_FORECASTS = f"""(
    SELECT * REPLACE ({finite("target_mw")} AS target_mw) FROM forecast_log WHERE isfinite(prediction_mw)
    QUALIFY row_number() OVER (
        PARTITION BY region, timestamp_utc, horizon_hours ORDER BY run_ts_utc DESC, forecast_id
    ) = 1
)"""
