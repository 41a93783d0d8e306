"""Plan backfill windows and match them to readings without a range join.

Each window is split into UTC days, with a bitmask of the hours covered. Readings are also aggregated by region and
day, so each window day joins to at most one row, regardless of how many requests and readings a region has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, floor, getbit, lit, pmod

from loadlens.functions.times import epoch_hour, hour_start, hours_between
from loadlens.operators.groups import salted_join

# Ninety days of history, chunked into the largest windows the load feed supports.
DEFAULT_LOOKBACK_HOURS = 2160
DEFAULT_CHUNK_DAYS = 28

WINDOW_KEY = ("request_id", "chunk_index")
_WINDOW_COLUMNS = (*WINDOW_KEY, "region", "window_start_utc", "window_end_utc")


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that cannot be split into windows, with a rejection ``reason``."""
    return requests.filter("chunk_days <= 0").withColumn(
        "reason", lit("chunk_days is not positive")
    )


def plan_windows(requests: DataFrame) -> DataFrame:
    """Split each request's lookback period into consecutive windows, with the last ending at the request's hour."""
    chunks = (
        requests.selectExpr(
            "request_id",
            "region",
            "requested_at_utc",
            f"bigint(coalesce(lookback_hours, {DEFAULT_LOOKBACK_HOURS})) as hours",
            f"24L * coalesce(chunk_days, {DEFAULT_CHUNK_DAYS}) as chunk_hours",
        )
        .filter("hours > 0 and chunk_hours > 0")
        .withColumn("end_hour", epoch_hour("requested_at_utc"))
        .selectExpr(
            "*", "int((hours + chunk_hours - 1) div chunk_hours) as chunk_count"
        )
        .selectExpr("*", "explode(sequence(0, chunk_count - 1)) as chunk_index")
        .selectExpr("*", "end_hour - hours + chunk_index * chunk_hours as start_hour")
    )
    return chunks.select(
        *WINDOW_KEY,
        "region",
        hour_start("start_hour").alias("window_start_utc"),
        hour_start(expr("least(start_hour + chunk_hours, end_hour)")).alias(
            "window_end_utc"
        ),
        "chunk_count",
    )


def filter_readings_in_windows(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the readings that fall in any window for their region. Overlapping windows do not duplicate rows."""
    daily_masks = (
        _explode_window_days(windows)
        .groupBy("region", col("day").alias("_day"))
        .agg(bit_or("mask").alias("_mask"))
    )
    hour = epoch_hour("timestamp_utc")
    # Force a sort-merge join: Spark's size estimate ignores the explode fan-out, so it would broadcast the masks.
    return (
        readings.withColumn("_day", floor(hour / 24))
        .join(daily_masks.hint("merge"), ["region", "_day"])
        .filter(getbit("_mask", pmod(hour, 24).cast("int")) == 1)
        .drop("_day", "_mask")
    )


def summarize_windows(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate the current readings per window: reading count, mean load and number of empty hours."""
    daily_readings = (
        readings.groupBy("region", epoch_hour("timestamp_utc").alias("hour"))
        .agg(count("*").alias("n"), F.sum("load_mw").alias("total"))
        .groupBy("region", expr("floor(hour / 24) as day"))
        .agg(
            expr(
                "collect_list(struct(int(pmod(hour, 24)) as hour_of_day, n, total)) as hours"
            )
        )
    )
    n_hours = hours_between("window_start_utc", "window_end_utc").cast("long")
    return (
        salted_join(_explode_window_days(windows), daily_readings, ["region", "day"])
        .selectExpr(
            *_WINDOW_COLUMNS,
            "inline_outer(filter(hours, hour -> getbit(mask, hour.hour_of_day) = 1))",
        )
        .groupBy(*_WINDOW_COLUMNS)
        .agg(
            expr("coalesce(sum(n), 0) as n_readings"),
            (n_hours - count("n")).alias("n_empty_hours"),
            expr("sum(total) / sum(n) as mean_load_mw"),
        )
    )


def _explode_window_days(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per epoch ``day`` it overlaps. Bit h of ``mask`` is set if it covers hour h."""
    return (
        windows.withColumns(
            {
                "start_hour": epoch_hour("window_start_utc"),
                "end_hour": epoch_hour("window_end_utc"),
            }
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(start_hour / 24), floor((end_hour - 1) / 24))) as day",
        )
        .selectExpr(
            *_WINDOW_COLUMNS,
            "day",
            "shiftleft(1, int(least(end_hour - 24 * day, 24)))"
            " - shiftleft(1, int(greatest(start_hour - 24 * day, 0))) as mask",
        )
    )
