"""SQL for the final state of the streaming sink tables after all input is processed."""

from loadlens.queries.common_sql import latest_readings
from loadlens.queries.marts_sql import DAILY_ERRORS, GRADED_FORECASTS
from loadlens.queries.publishing_sql import DAY_AHEAD_HISTORY, published
from loadlens.queries.quality_sql import SERIES_FRESHNESS

CURRENT_LOAD = f"SELECT region, timestamp_utc, reading_id, pulled_at_utc, load_mw FROM {latest_readings()}"

LATEST_FORECASTS = f"SELECT * FROM {published(DAY_AHEAD_HISTORY)}"

DAILY_ERRORS_WITH_COUNTS = f"SELECT * FROM {DAILY_ERRORS}"

RISK_ALERTS = f"""
SELECT DISTINCT forecast_id, region, timestamp_utc, horizon_hours, ape, risk_level
FROM {GRADED_FORECASTS} WHERE ape > 0.05
"""

LOAD_FRESHNESS = f"""
SELECT series AS region, newest_utc, age_hours, status FROM ({SERIES_FRESHNESS}) WHERE feed = 'load'
"""
