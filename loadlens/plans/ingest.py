"""Ingest job: load landed payloads into validated bronze tables and quarantine those that can't be decoded."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit
from pyspark.sql.types import StructType

from loadlens.errors import ContractViolationError, TooManyColumnsError
from loadlens.execution import cached, map_concurrently
from loadlens.functions.times import timestamp_literal, to_utc_or_now
from loadlens.operators.backfill import DEFAULT_CHUNK_DAYS, DEFAULT_LOOKBACK_HOURS
from loadlens.operators.groups import filter_by_values
from loadlens.operators.quality import schema_hash
from loadlens.operators.weather import MAX_MEASURES, STATION_KEY, unpivot_measures
from loadlens.plans.audit import Report, audited, format_error
from loadlens.plans.bronze import (
    merge_readings,
    merge_weather,
    records_to_bronze_rows,
    build_weather_reports,
)
from loadlens.sources.landing import Landing
from loadlens.sources.payloads import (
    explode_accepted_records,
    decode_demand,
    decode_load,
    decode_weather,
    get_payload_time_ranges,
    rejected_payloads,
)
from loadlens.storage.contracts import (
    BRONZE_DEMAND,
    BRONZE_LOAD,
    BRONZE_WEATHER,
    OPS_INGESTED_PAYLOADS,
    OPS_PAYLOAD_QUARANTINE,
)
from loadlens.storage.lake import Lake

DECODERS = {"load": decode_load, "demand": decode_demand, "weather": decode_weather}
REQUIRED_FEED = "load"
READING_TABLES = {"load": BRONZE_LOAD, "demand": BRONZE_DEMAND}


def ingest_feeds(
    landing: Landing,
    lake: Lake,
    *,
    clock: datetime | None = None,
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
    strict: bool = False,
    max_measures: int = MAX_MEASURES,
) -> Report:
    """Merge each feed's records into bronze for the ``lookback_hours`` before ``clock``, truncated to the hour.

    Ingestion is incremental: a payload is decoded again only if it has records in this window that no earlier run
    ingested. The job fails if there is no load data or the weather has more than ``max_measures`` measures. Other
    failures in optional feeds are warnings unless ``strict`` is set. An empty response from one is not a failure.
    """
    with audited(lake, "ingest") as report:
        if lookback_hours <= 0 or chunk_days <= 0:
            raise ValueError("lookback_hours and chunk_days must be positive")
        end = to_utc_or_now(clock).replace(minute=0, second=0, microsecond=0)
        start = end - timedelta(hours=lookback_hours)
        report.update(
            window_start_utc=start.isoformat(),
            window_end_utc=end.isoformat(),
            chunk_count=math.ceil(lookback_hours / (24 * chunk_days)),
        )
        landing.require(f"{REQUIRED_FEED}_payloads")

        def ingest_feed(feed: str) -> Report:
            try:
                return _land_window(
                    lake,
                    feed,
                    landing.read(f"{feed}_payloads"),
                    start,
                    end,
                    max_measures,
                )
            except Exception as error:
                if (
                    strict
                    or feed == REQUIRED_FEED
                    or isinstance(error, TooManyColumnsError)
                ):
                    raise
                return {
                    "warnings": [f"The {feed} feed was skipped. {format_error(error)}"]
                }

        for feed_report in map_concurrently(lake.spark, ingest_feed, DECODERS).values():
            report["warnings"] += feed_report.pop("warnings", [])
            report.update(feed_report)
    return report


def land_payloads(lake: Lake, feed: str, payloads: DataFrame) -> Report:
    """Decode a feed's payloads, quarantine the rejected ones and merge all accepted records into bronze."""
    with cached(DECODERS[feed](payloads)) as decoded:
        return land_decoded(lake, feed, decoded)


def land_decoded(
    lake: Lake,
    feed: str,
    decoded: DataFrame,
    predicate: Column | None = None,
    max_measures: int = MAX_MEASURES,
) -> Report:
    """Quarantine rejected payloads and merge the accepted records that match ``predicate`` into bronze."""
    n_decoded, n_rejected = decoded.agg(count("*"), count("reason")).first()
    if n_rejected:
        lake.table(OPS_PAYLOAD_QUARANTINE).append_new(rejected_payloads(decoded, feed))
    records = (
        explode_accepted_records(decoded)
        if predicate is None
        else explode_accepted_records(decoded).filter(predicate)
    )
    if feed in READING_TABLES:
        n_rows, schema = _land_readings(lake, feed, records)
    else:
        n_rows, schema = _land_weather(lake, records, max_measures)
    return dict(
        rows=n_rows,
        schema_hash=schema_hash(schema),
        decoded_payloads=n_decoded,
        rejected_payloads=n_rejected,
    )


def _land_window(
    lake: Lake,
    feed: str,
    payloads: DataFrame,
    start: datetime,
    end: datetime,
    max_measures: int,
) -> Report:
    """Ingest payloads that may have new records in the window, log them, and report on the window's bronze rows."""
    ingest_log = lake.table(OPS_INGESTED_PAYLOADS)
    window = (timestamp_literal(start), timestamp_literal(end))
    # Other feeds write to this table concurrently, so read only this feed's partition.
    ingested = (
        ingest_log.read_partitions(lake.spark.range(1).select(lit(feed).alias("feed")))
        if ingest_log.exists()
        else None
    )
    if ingested is not None:
        payloads = filter_by_values(
            payloads,
            payloads.select("payload_id").subtract(
                _fully_ingested_payloads(ingested, *window)
            ),
        )
    with cached(DECODERS[feed](payloads)) as decoded:
        in_window = (col("timestamp_utc") >= window[0]) & (
            col("timestamp_utc") < window[1]
        )
        feed_report = land_decoded(lake, feed, decoded, in_window, max_measures)
        table = lake.table(READING_TABLES.get(feed, BRONZE_WEATHER))
        if ingested is not None:
            stored = table.read_between(start, end - timedelta.resolution)
            feed_report.update(
                rows=stored.count(), schema_hash=schema_hash(stored.schema)
            )
        all_rejected = (
            feed_report["rejected_payloads"] == feed_report["decoded_payloads"] > 0
        )
        if not feed_report["rows"] and (feed == REQUIRED_FEED or all_rejected):
            raise ContractViolationError(f"There are no rows for {table.contract.name}")
        metadata_columns = {
            "feed": lit(feed),
            "window_start_utc": window[0],
            "window_end_utc": window[1],
        }
        ingest_log.append(
            get_payload_time_ranges(decoded).withColumns(metadata_columns)
        )
    return {f"{feed}_{name}": value for name, value in feed_report.items()}


def _fully_ingested_payloads(
    ingested: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return the IDs of logged payloads with no records left to ingest between ``start`` and ``end``."""
    first_ts = greatest("min_timestamp", start)
    last_ts = col("max_timestamp")
    ingested_until = col("window_end_utc")
    already_ingested = (col("window_start_utc") <= first_ts) & (
        (last_ts < ingested_until) | (end <= ingested_until)
    )
    return ingested.filter(
        (col("n_rows") == 0) | (last_ts < start) | (first_ts >= end) | already_ingested
    ).select("payload_id")


def _land_readings(lake: Lake, feed: str, records: DataFrame) -> tuple[int, StructType]:
    contract = READING_TABLES[feed]
    with cached(
        contract.conform(records_to_bronze_rows(records, f"{feed}_mw"))
    ) as bronze_df:
        n_rows = contract.check(bronze_df, allow_empty=True)
        if n_rows:
            merge_readings(lake, contract, bronze_df)
    return n_rows, bronze_df.schema


def _land_weather(
    lake: Lake, records: DataFrame, max_measures: int
) -> tuple[int, StructType]:
    with cached(build_weather_reports(records)) as reports:
        n_rows = BRONZE_WEATHER.check(reports.select(*STATION_KEY).distinct())
        return n_rows, merge_weather(lake, reports, max_measures).schema


def quarantine_payloads(landing: Landing, lake: Lake) -> None:
    """Quarantine every feed's rejected payloads without ingesting the accepted ones."""

    def quarantine_rejected(feed: str) -> None:
        rejected = rejected_payloads(
            DECODERS[feed](landing.read(f"{feed}_payloads")), feed
        )
        lake.table(OPS_PAYLOAD_QUARANTINE).append_new(rejected)

    map_concurrently(lake.spark, quarantine_rejected, DECODERS)


def unpivot_bronze_tables(lake: Lake) -> DataFrame:
    """Union the three bronze tables in long format: ``feed``, ``series``, ``timestamp_utc``, ``measure``, ``value``."""
    long_df = (
        unpivot_measures(lake.table(BRONZE_WEATHER).read_if_any())
        .filter("value is not null")
        .selectExpr(
            "'weather' as feed",
            "station_id as series",
            "timestamp_utc",
            "measure",
            "value",
        )
    )
    for feed, contract in READING_TABLES.items():
        readings = lake.table(contract).read_if_any()
        long_df = long_df.union(
            readings.selectExpr(
                f"'{feed}'", "region", "timestamp_utc", f"'{feed}_mw'", f"{feed}_mw"
            )
        )
    return long_df
