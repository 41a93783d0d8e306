"""Test payload decoding and the ingest and backfill jobs. The malformed payloads are synthetic test data."""

import json
from datetime import timedelta

import pytest

from loadlens.errors import (
    ContractViolationError,
    MissingInputError,
    TooManyColumnsError,
)
from loadlens.plans.backfill import backfill_load
from loadlens.plans.ingest import unpivot_bronze_tables, ingest_feeds
from loadlens.queries import AS_OF, ingest, streams
from loadlens.sources.payloads import (
    explode_accepted_records,
    decode_load,
    read_zip_folder,
    rejected_payloads,
)
from loadlens.storage.contracts import (
    BRONZE_LOAD,
    OPS_AUDIT,
    OPS_BACKFILL_CHUNKS,
    OPS_PAYLOAD_QUARANTINE,
)
from loadlens.storage.table import Table
from tests import brute_force
from tests.feeds import (
    make_demand_payload,
    make_load_zip,
    make_load_payload,
    make_observation,
    make_reading,
    make_series,
    make_weather_payload,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at_hour,
    get_data_file_mtimes,
    make_df,
    append_to_landing,
    collect_rows,
    crash_at_call,
)


def test_load_records_match_brute_force(spark, sample_dir):
    expected = [
        (payload["payload_id"], record_number, timestamp, region, load_mw)
        for payload, _, records in brute_force.decode_payloads(sample_dir, "load")
        for record_number, (timestamp, region, load_mw) in enumerate(records, 1)
        if timestamp is not None and load_mw is not None
    ]
    assert_same_rows(ingest.zip_csv_ingest(spark, sample_dir), expected)


def test_quarantine_matches_brute_force(spark, sample_dir):
    expected = [
        (feed, payload["payload_id"], payload["pulled_at_utc"], reason)
        for feed in ("load", "demand", "weather")
        for payload, reason, _ in brute_force.decode_payloads(sample_dir, feed)
        if reason
    ]
    assert {reason for *_, reason in expected} == {
        "unreadable",
        "no_csv",
        "missing_field",
        "bad_timestamp",
    }
    assert_same_rows(ingest.payload_quarantine(spark, sample_dir), expected)


def test_ingested_bronze_matches_brute_force_within_lookback_window(spark, sample_dir):
    expected = [
        row
        for row in brute_force.compute_bronze_values(sample_dir)
        if AS_OF - timedelta(days=90) <= row[2] < AS_OF
    ]
    assert_same_rows(ingest.ingest_bronze(spark, sample_dir), expected)


def test_streamed_bronze_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        streams.stream_ingest(spark, sample_dir),
        brute_force.compute_bronze_values(sample_dir),
    )


def test_reads_zip_files_from_folder(spark, tmp_path):
    (tmp_path / "good.ZIP").write_bytes(make_load_zip([(1, "R", 5.0)]))
    (tmp_path / "bad.zip").write_bytes(b"no archive")
    (tmp_path / "notes.txt").write_text("not a payload")
    decoded_df = decode_load(read_zip_folder(spark, str(tmp_path), "ASKED"))
    assert collect_rows(
        explode_accepted_records(decoded_df), "timestamp_utc", "region", "load_mw"
    ) == [(at_hour(1), "R", 5.0)]
    rejected_rows = collect_rows(
        rejected_payloads(decoded_df, "load"), "path", "reason", "body"
    )
    assert rejected_rows == [(f"file:{tmp_path}/bad.zip", "unreadable", b"no archive")]


def test_ingest_reports_metrics_and_is_idempotent(landing, lake):
    append_to_landing(
        landing,
        "load_payloads",
        [
            make_load_payload(make_load_zip([(1, "R", 5.0), (30, "R", 6.0)])),
            make_load_payload(b"junk"),
        ],
    )
    append_to_landing(
        landing,
        "demand_payloads",
        [
            make_demand_payload([{"period": "2026-01-01T01", "value": "7"}]),
            make_demand_payload("ñ"),
        ],
    )
    append_to_landing(
        landing,
        "weather_payloads",
        [
            make_weather_payload(
                [make_observation(1, "T", 1), make_observation(1, "t", 2)]
            )
        ],
    )
    first_report = ingest_feeds(
        landing, lake, clock=at_hour(960.5), lookback_hours=960, chunk_days=10
    )
    initial_mtimes = get_data_file_mtimes(lake.path("bronze"))
    second_report = ingest_feeds(
        landing, lake, clock=at_hour(960.5), lookback_hours=960, chunk_days=10
    )

    assert second_report == {
        name: 0 if name.endswith("_payloads") else value
        for name, value in first_report.items()
    }
    assert get_data_file_mtimes(lake.path("bronze")) == initial_mtimes
    assert (first_report["window_start_utc"], first_report["window_end_utc"]) == (
        at_hour(0).isoformat(),
        at_hour(960).isoformat(),
    )
    counts = [
        first_report[name]
        for name in ("chunk_count", "load_rows", "demand_rows", "weather_rows")
    ]
    assert (
        counts,
        first_report["warnings"],
        len(first_report["weather_schema_hash"]),
    ) == ([4, 2, 1, 1], [], 64)
    assert [
        first_report[f"{feed}_rejected_payloads"]
        for feed in ("load", "demand", "weather")
    ] == [1, 1, 0]
    assert_same_rows(
        unpivot_bronze_tables(lake).select("measure", "value"),
        [("load_mw", 5.0), ("load_mw", 6.0), ("demand_mw", 7.0), ("t", 1.5)],
    )
    assert_same_rows(
        lake.table(OPS_PAYLOAD_QUARANTINE).read().select("body"),
        [(b"junk",), ("ñ".encode(),)],
    )
    audit_rows = collect_rows(
        lake.table(OPS_AUDIT).read().orderBy("run_ts_utc"),
        "job_name",
        "status",
        "detail",
    )
    assert [(*run, json.loads(detail)) for *run, detail in audit_rows] == [
        ("ingest", "success", r) for r in (first_report, second_report)
    ]


def test_payload_is_reprocessed_only_when_new_window_adds_records(landing, lake):
    payload_hours = [(1, 12), (12, 13), (13, 20)]
    append_to_landing(
        landing,
        "load_payloads",
        [
            make_load_payload(make_load_zip([(hour, "R", 5.0) for hour in pair]))
            for pair in payload_hours
        ],
    )
    reports = [
        ingest_feeds(landing, lake, clock=at_hour(end), lookback_hours=n)
        for end, n in [(20, 10), (21, 10), (21, 21)]
    ]
    assert [
        (report["load_decoded_payloads"], report["load_rows"]) for report in reports
    ] == [(3, 2), (1, 3), (1, 4)]


def test_ingest_accepts_empty_feeds_but_rejects_too_many_measures(landing, lake):
    append_to_landing(
        landing, "load_payloads", [make_load_payload(make_load_zip([(1, "R", 5.0)]))]
    )
    append_to_landing(landing, "demand_payloads", [make_demand_payload([])])
    append_to_landing(landing, "weather_payloads", [make_weather_payload([])])
    report = ingest_feeds(landing, lake, clock=at_hour(72), strict=True)
    assert (report["demand_rows"], report["weather_rows"], report["warnings"]) == (
        0,
        0,
        [],
    )
    append_to_landing(
        landing,
        "weather_payloads",
        [make_weather_payload([make_observation(1, name, 1) for name in "abc"])],
    )
    with pytest.raises(TooManyColumnsError):
        ingest_feeds(landing, lake, clock=at_hour(72), max_measures=2)


def test_optional_feed_failure_warns_by_default_and_raises_in_strict_mode(
    landing, lake
):
    append_to_landing(
        landing, "load_payloads", [make_load_payload(make_load_zip([(1, "R", 5.0)]))]
    )
    append_to_landing(landing, "demand_payloads", [make_demand_payload("not JSON")])

    demand_warning, weather_warning = ingest_feeds(landing, lake, clock=at_hour(72))[
        "warnings"
    ]
    assert "demand" in demand_warning and "weather" in weather_warning
    assert lake.table(BRONZE_LOAD).read().count() == 1
    with pytest.raises(ContractViolationError, match="demand"):
        ingest_feeds(landing, lake, clock=at_hour(72), strict=True)
    assert_same_rows(
        lake.table(OPS_AUDIT).read().select("status", "n_warnings"),
        [("success", 2), ("failed", 0)],
    )


def test_ingest_without_load_feed_fails_and_is_audited(landing, lake):
    with pytest.raises(MissingInputError):
        ingest_feeds(landing, lake)
    [(status, detail)] = collect_rows(lake.table(OPS_AUDIT).read(), "status", "detail")
    assert status == "failed" and "load_payloads" in json.loads(detail)["error"]


def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(spark, lake):
    readings_df = make_df(
        spark,
        make_series("R", map(float, range(120))) + make_series("unasked", [1.0]),
        "load_readings",
    )
    request_rows = [
        (1, at_hour(100), "R", 72, 1),
        (2, at_hour(100.5), "R", 10, None),
        (3, at_hour(100), "R", 5, 0),
    ]
    requests_df = make_df(spark, request_rows, "backfill_requests")

    # Crash after the second step writes its readings but before it records its chunks as complete.
    with crash_at_call(Table, "append", 2), pytest.raises(SimulatedCrash):
        backfill_load(requests_df, readings_df, lake, step_days=2)
    assert lake.table(OPS_BACKFILL_CHUNKS).read().count() == 2

    assert (
        backfill_load(requests_df, readings_df, lake, step_days=2)["chunks_loaded"] == 2
    )
    chunks_df = (
        lake.table(OPS_BACKFILL_CHUNKS)
        .read()
        .select("request_id", "chunk_index", "n_readings", "mean_load_mw")
    )
    assert_same_rows(
        chunks_df,
        [(1, 0, 24, 39.5), (1, 1, 24, 63.5), (1, 2, 24, 87.5), (2, 0, 10, 94.5)],
    )
    assert_same_rows(
        lake.table(BRONZE_LOAD).read().select("load_mw"),
        [(float(hour),) for hour in range(28, 100)],
    )
    assert collect_rows(
        lake.read_report("refused_backfill_requests"), "request_id"
    ) == [(3,)]


def test_default_backfill_checkpoints_each_completed_chunk(spark, lake):
    readings_df = make_df(
        spark,
        [make_reading("R", hour, 1.0) for hour in range(0, 2160, 24)],
        "load_readings",
    )
    requests_df = make_df(
        spark, [(1, at_hour(2160), "R", None, None)], "backfill_requests"
    )
    with crash_at_call(Table, "append", 3), pytest.raises(SimulatedCrash):
        backfill_load(requests_df, readings_df, lake)
    n_completed_chunks = lake.table(OPS_BACKFILL_CHUNKS).read().count()
    assert (
        2
        <= n_completed_chunks
        == 4 - backfill_load(requests_df, readings_df, lake)["chunks_loaded"]
    )
    assert lake.table(BRONZE_LOAD).read().count() == 90
