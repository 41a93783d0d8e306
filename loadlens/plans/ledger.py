"""Payload ledger: track each landed payload's actual time range and whether bronze still references it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from loadlens.execution import cached, checkpoint, map_concurrently
from loadlens.operators.groups import filter_by_values, salted_join
from loadlens.operators.readings import filter_valid_readings
from loadlens.plans.audit import Report, audited
from loadlens.plans.ingest import DECODERS, READING_TABLES, land_decoded
from loadlens.sources.landing import Landing
from loadlens.sources.payloads import explode_accepted_records, get_payload_time_ranges
from loadlens.storage.contracts import (
    BRONZE_WEATHER_REPORTS,
    OPS_PAYLOAD_LEDGER,
    OPS_REGION_SPANS,
)
from loadlens.storage.lake import Lake

_STATUS = "if(is_rejected, 'rejected', if(n_rows = 0, 'empty', if(n_current = 0, 'superseded', 'current')))"
_IS_REQUESTED = "{0} >= window_start_utc and {0} < window_end_utc"


def update_ledger(landing: Landing, lake: Lake) -> Report:
    """Merge payloads not yet in the ledger into bronze, regardless of their time range, and record them.

    Existing entries that they overlap are recounted. Entries are written last, so an interrupted run is safe to retry.
    The ``stretched_regions`` report lists regions whose span is extended by records outside the requested windows.
    """
    with audited(lake, "ledger") as report:
        ledger = lake.table(OPS_PAYLOAD_LEDGER)
        existing_entries = ledger.read_if_any()

        def process_feed(feed: str) -> DataFrame:
            return _entries(
                lake,
                feed,
                landing.read(f"{feed}_payloads"),
                existing_entries.filter(col("feed") == feed),
            )

        entries = ledger.no_rows()
        for feed_entries in map_concurrently(
            lake.spark,
            process_feed,
            [f for f in DECODERS if landing.has(f"{f}_payloads")],
        ).values():
            entries = entries.union(feed_entries)
        ledger.upsert(entries)
        spans = lake.table(OPS_REGION_SPANS).read_if_any()
        extended_spans = spans.filter(
            "not (first_utc <=> first_requested_utc and last_utc <=> last_requested_utc)"
        )
        report.update(
            entries=entries.count(),
            stretched=lake.write_report("stretched_regions", extended_spans).count(),
        )
    return report


def _entries(
    lake: Lake, feed: str, payloads: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Ingest a feed's new payloads and return ledger rows for them and for earlier payloads they may supersede."""
    new_payloads = filter_by_values(
        payloads,
        payloads.select("payload_id").join(existing_entries, "payload_id", "left_anti"),
    )
    with cached(DECODERS[feed](new_payloads)) as decoded:
        land_decoded(lake, feed, decoded)
        time_ranges, n_outside = get_payload_time_ranges(decoded), lit(None)
        if "window_start_utc" in new_payloads.columns:
            windows = new_payloads.select(
                "payload_id", "window_start_utc", "window_end_utc"
            )
            _extend_region_spans(
                lake,
                salted_join(
                    filter_valid_readings(explode_accepted_records(decoded)),
                    windows,
                    ["payload_id"],
                ),
            )
            time_ranges = time_ranges.join(windows, "payload_id")
            n_outside = expr(
                f"n_rows - size(filter(times, moment -> {_IS_REQUESTED.format('moment')}))"
            )
        time_ranges = checkpoint(
            time_ranges.withColumn("n_outside", n_outside.cast("long")).drop("times")
        )
    first_ts, last_ts = _time_range(time_ranges)
    overlaps = (col("max_timestamp") >= lit(first_ts)) & (
        col("min_timestamp") <= lit(last_ts)
    )
    affected = time_ranges.unionByName(
        existing_entries.filter("status = 'current'").filter(overlaps),
        allowMissingColumns=True,
    )
    bronze_df = lake.table(
        READING_TABLES.get(feed, BRONZE_WEATHER_REPORTS)
    ).read_between(*_time_range(affected))
    n_current = F.sum("n_values") if "n_values" in bronze_df.columns else count("*")
    counts = bronze_df.groupBy(col("source_id").alias("payload_id")).agg(
        n_current.alias("n_current")
    )
    updated = (
        affected.drop("n_current")
        .join(counts, "payload_id", "left")
        .fillna({"n_current": 0})
    )
    return checkpoint(
        OPS_PAYLOAD_LEDGER.conform(
            updated.withColumns(dict(feed=lit(feed), status=expr(_STATUS)))
        )
    )


def _time_range(entries: DataFrame) -> list:
    return [
        column[0].as_py()
        for column in entries.agg(
            F.min("min_timestamp"), F.max("max_timestamp")
        ).toArrow()
    ]


def _extend_region_spans(lake: Lake, records: DataFrame) -> None:
    def aggregate_spans(spans: DataFrame) -> DataFrame:
        aggregations = {
            "first_utc": F.min,
            "last_utc": F.max,
            "first_requested_utc": F.min,
            "last_requested_utc": F.max,
        }
        return spans.groupBy("region").agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )

    requested_ts = f"if({_IS_REQUESTED.format('timestamp_utc')}, timestamp_utc, null)"
    record_bounds = records.selectExpr(
        "region", "timestamp_utc", "timestamp_utc", requested_ts, requested_ts
    )
    spans = aggregate_spans(record_bounds.toDF(*OPS_REGION_SPANS.columns))
    lake.table(OPS_REGION_SPANS).merge(
        spans, lambda stored, new: aggregate_spans(stored.union(new))
    )
