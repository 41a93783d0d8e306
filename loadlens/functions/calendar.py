"""Calendar features derived from a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    weekday,
)

from loadlens.functions.columns import ColumnLike
from loadlens.functions.times import epoch_hour, utc_date

CALENDAR_FEATURES = ("hour", "day_of_week", "month", "is_weekend", "is_peak_hour")
# Default evening peak hours, and the first day of the weekend (Monday = 0).
PEAK_HOURS = (16, 17, 18, 19, 20)
SATURDAY = 5


def calendar_columns(
    timestamp: ColumnLike,
    time_zone: Column | None = None,
    peak_hours: Column | None = None,
) -> dict[str, Column]:
    """Return calendar feature columns keyed by name, computed in ``time_zone`` (UTC by default).

    ``peak_hours`` is an array of hours. It defaults to ``PEAK_HOURS`` when null or omitted.
    """
    local_time = (
        timestamp if time_zone is None else from_utc_timestamp(timestamp, time_zone)
    )
    date = utc_date(local_time)
    hour = pmod(epoch_hour(local_time), 24).cast("int")
    default_peak = lit(list(PEAK_HOURS))
    effective_peak = (
        default_peak
        if peak_hours is None
        else coalesce(array_compact(peak_hours), default_peak)
    )
    return {
        "hour": hour,
        "day_of_week": weekday(date),
        "month": month(date),
        "is_weekend": (weekday(date) >= SATURDAY).cast("int"),
        "is_peak_hour": array_contains(effective_peak, hour).cast("int"),
    }
