"""Epoch-based UTC time arithmetic that is exact and independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from loadlens.functions.columns import ColumnLike, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# ISO 8601 in extended or basic format. An offset is only valid after a time component.
_DATE = r"(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
_TIME = r"(?<hour>\d\d)(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
_OFFSET = r"Z|(?<offset>[+-]\d\d(?::?\d\d)?)"
_ISO_8601_OR_ANY = rf"(?s)^(?:{_DATE}(?:[T ]{_TIME}(?:{_OFFSET})?)?\z|.*)"
_CANONICAL = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0UTC${offset}"
)
_OMITTED_PARTS = {"T:": "T0:", "::": ":0:", ":.": ":0."}


def to_utc_or_now(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return lit(to_utc_or_now(dt))


def epoch_hour(timestamp: ColumnLike) -> Column:
    """Convert ``timestamp`` to hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour: ColumnLike) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(as_column(hour) * SECONDS_PER_HOUR)


def floor_hour(timestamp: ColumnLike) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return hour_start(epoch_hour(timestamp))


def add_hours(timestamp: ColumnLike, hours: ColumnLike) -> Column:
    """Add a whole number of hours to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + as_column(hours) * MICROS_PER_HOUR)


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / SECONDS_PER_DAY))


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid.

    Date, hour and minute precision are also accepted. Values without an offset are treated as UTC.
    """
    canonical = regexp_replace(text, _ISO_8601_OR_ANY, _CANONICAL)
    for omitted_part, zero_filled in _OMITTED_PARTS.items():
        canonical = replace(canonical, lit(omitted_part), lit(zero_filled))
    return canonical.try_cast("timestamp")
