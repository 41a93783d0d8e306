"""Queries that ingest feed payloads, CSV snapshots and backfills as typed records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadlens.execution import checkpoint
from loadlens.operators.backfill import plan_windows, get_rejected_requests
from loadlens.plans import backfill
from loadlens.plans.ingest import (
    DECODERS,
    unpivot_bronze_tables,
    ingest_feeds,
    quarantine_payloads,
)
from loadlens.plans.ledger import update_ledger
from loadlens.plans.snapshots import store_snapshots
from loadlens.queries import AS_OF
from loadlens.sources.landing import Landing
from loadlens.sources.payloads import explode_accepted_records, rejected_payloads
from loadlens.sources.snapshots import (
    LOAD_COLUMN_TYPES,
    decode_snapshots,
    refused_snapshots,
    parse_typed_records,
)
from loadlens.storage.contracts import (
    OPS_BACKFILL_CHUNKS,
    OPS_PAYLOAD_LEDGER,
    OPS_PAYLOAD_QUARANTINE,
)
from loadlens.storage.lake import Lake


def zip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the load feed's CSV records, dropping those with a missing timestamp or load."""
    return _read_feed_records(spark, data_dir, "load").dropna(
        subset=["timestamp_utc", "load_mw"]
    )


def demand_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the demand feed's JSON records, dropping those with a missing timestamp or demand."""
    return _read_feed_records(spark, data_dir, "demand").dropna(
        subset=["timestamp_utc", "demand_mw"]
    )


def weather_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather feed's JSON records into long-format observations, keeping incomplete records."""
    return _read_feed_records(spark, data_dir, "weather")


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined payloads to refetch across all feeds, with their rejection reasons."""
    lake = Lake.scratch(spark, "quarantine")
    quarantine_payloads(Landing(spark, data_dir), lake)
    return lake.table(OPS_PAYLOAD_QUARANTINE).read().drop("body")


def payload_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed payload's time range, record quality counts and number of values contributed to bronze."""
    lake = Lake.scratch(spark, "ledger")
    update_ledger(Landing(spark, data_dir), lake)
    return lake.table(OPS_PAYLOAD_LEDGER).read_if_any()


def ingest_bronze(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Run the ingest job and return all bronze values in long format."""
    lake = Lake.scratch(spark, "ingest")
    ingest_feeds(Landing(spark, data_dir), lake, clock=clock)
    return unpivot_bronze_tables(lake)


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch windows for each backfill request and write rejected requests to a report."""
    requests = Landing(spark, data_dir).read("backfill_requests")
    Lake.scratch(spark, "backfill-plan").write_report(
        "refused_backfill_requests", get_rejected_requests(requests)
    )
    return plan_windows(requests)


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill job and return a summary of the readings loaded per chunk."""
    landing = Landing(spark, data_dir)
    lake = Lake.scratch(spark, "backfill")
    backfill.backfill_load(
        landing.read("backfill_requests"), landing.read("load_readings"), lake
    )
    return lake.table(OPS_BACKFILL_CHUNKS).read_if_any()


def csv_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse load snapshots into typed records and write snapshots with missing columns to a report."""
    snapshots = Landing(spark, data_dir).read("csv_snapshots").filter("feed = 'load'")
    decoded = checkpoint(decode_snapshots(snapshots))
    Lake.scratch(spark, "snapshot-scan").write_report(
        "refused_snapshots", refused_snapshots(decoded)
    )
    return parse_typed_records(decoded, LOAD_COLUMN_TYPES)


def conform_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot job and return each snapshot's columns, data types and validation result."""
    lake = Lake.scratch(spark, "snapshots")
    store_snapshots(Landing(spark, data_dir).read("csv_snapshots"), lake)
    return lake.read_report("snapshot_columns").drop("feed")


def _read_feed_records(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Return the records from a feed's accepted payloads and write rejected payloads to a report."""
    decoded = checkpoint(
        DECODERS[feed](Landing(spark, data_dir).read(f"{feed}_payloads"))
    )
    Lake.scratch(spark, f"{feed}-records").write_report(
        "rejected_payloads", rejected_payloads(decoded, feed)
    )
    return explode_accepted_records(decoded).drop("pulled_at_utc")
