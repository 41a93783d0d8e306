"""Tests for the payload ledger, settlement, history rebuild and table maintenance, using small hand-computed cases."""

from collections import Counter

import pytest

from loadlens.operators.readings import get_current_readings
from loadlens.operators.settlement import historical_accuracy
from loadlens.plans.bronze import to_bronze_rows
from loadlens.plans.ledger import update_ledger
from loadlens.plans.track_record import rebuild_history, store_forecast_actuals
from loadlens.plans.upkeep import expire_and_compact
from loadlens.queries import ingest
from loadlens.storage import contracts
from loadlens.storage.table import Table
from tests import brute_force
from tests.feeds import (
    make_forecast,
    make_load_zip,
    make_load_payload,
    make_model_run,
    make_reading,
)
from tests.support import (
    NAN,
    SimulatedCrash,
    assert_same_rows,
    at_hour,
    get_data_file_mtimes,
    make_df,
    append_to_landing,
    collect_records,
    collect_rows,
    crash_at_call,
)


def test_sample_ledger_matches_brute_force(spark, sample_dir):
    ledger = {
        (row["feed"], row["payload_id"]): row
        for row in collect_records(ingest.payload_ledger(spark, sample_dir))
    }
    current_counts = Counter()
    for feed in ("load", "demand", "weather"):
        for payload, rejection_reason, records in brute_force.decode_payloads(
            sample_dir, feed
        ):
            row, timestamps = ledger.pop((feed, payload["payload_id"])), [
                record[0] for record in records if None not in record
            ]
            assert (row["n_rows"], row["max_timestamp"]) == (
                len(timestamps),
                max(timestamps, default=None),
            )
            assert row["status"] in (
                ["rejected"]
                if rejection_reason
                else ["current", "superseded"] if timestamps else ["empty"]
            )
            if feed == "load":
                in_window_count = sum(
                    payload["window_start_utc"] <= ts < payload["window_end_utc"]
                    for ts in timestamps
                )
                assert row["n_outside"] == len(timestamps) - in_window_count
            current_counts[feed] += row["n_current"]
    bronze_counts = Counter(
        feed for feed, *_ in brute_force.compute_bronze_values(sample_dir)
    )
    assert not ledger and (current_counts["load"], current_counts["demand"]) == (
        bronze_counts["load"],
        bronze_counts["demand"],
    )
    assert current_counts["weather"] >= bronze_counts["weather"]


def test_incremental_run_upserts_new_and_superseded_payloads(landing, lake):
    initial_bodies = [
        make_load_zip([(1, "R", 1.0)]),
        make_load_zip([(2, "R", 2.0), (30, "R", 3.0), (-9000, "R", 4.0)]),
        make_load_zip([]),
    ]
    append_to_landing(
        landing,
        "load_payloads",
        [make_load_payload(body, pulled=100) for body in initial_bodies],
    )
    update_ledger(landing, lake)
    append_to_landing(
        landing,
        "load_payloads",
        [
            make_load_payload(
                make_load_zip([(1, "R", 5.0), (2, "R", 6.0), (2, "S", 7.0)]), pulled=101
            )
        ],
    )
    assert [update_ledger(landing, lake)["entries"] for _ in range(2)] == [3, 0]
    ledger = lake.table(contracts.OPS_PAYLOAD_LEDGER).read().orderBy("payload_id")
    expected = [
        ("superseded", 1, 0, 0),
        ("current", 3, 1, 2),
        ("empty", 0, 0, 0),
        ("current", 3, 0, 3),
    ]
    assert (
        collect_rows(ledger, "status", "n_rows", "n_outside", "n_current") == expected
    )
    assert collect_rows(lake.read_report("stretched_regions")) == [
        ("R", at_hour(-9000), at_hour(30), at_hour(1), at_hour(30))
    ]


def test_late_and_revised_readings_update_settlements(spark, lake):
    forecasts = [
        make_forecast("R", hour, 0.0, 10.0, baseline)
        for hour, baseline in [(0, 8.0), (1, NAN), (5, 8.0)]
    ]
    readings = [
        make_reading("R", 24, 11.0),
        make_reading("R", 24.5, 13.0),
        make_reading("R", 26, 1.0),
    ]
    late_readings = [
        make_reading("R", 24, 17.0, pulled=1001),
        make_reading("R", 25, 0.0),
    ]

    def run_settlement(available_readings):
        load = get_current_readings(make_df(spark, available_readings, "load_readings"))
        store_forecast_actuals(make_df(spark, forecasts, "forecast_log"), load, lake)
        settlements = (
            lake.table(contracts.GOLD_SETTLEMENTS).read().orderBy("timestamp_utc")
        )
        return collect_rows(settlements, "status", "abs_error", "baseline_abs_error")

    assert run_settlement(readings) == [
        ("settled", 2.0, 4.0),
        ("missing", None, None),
        ("pending", None, None),
    ]
    assert run_settlement(readings + late_readings) == [
        ("settled", 5.0, 7.0),
        ("settled", 10.0, None),
        ("pending", None, None),
    ]


def test_rebuilt_history_is_scored_against_baseline(spark, lake):
    runs = make_df(spark, [make_model_run("R", run) for run in (1, 2, 3)], "model_runs")
    forecasts = [
        make_forecast("R", 0, 100.0, 110.0, 130.0, run=1),
        make_forecast("R", 1, 100.0, 190.0, 100.0, run=1),
        make_forecast("R", 1, 100.0, 120.0, None, run=2, peak=None),
    ]
    for _ in range(2):
        rebuild_history(runs, make_df(spark, forecasts, "forecast_log"), lake)
    scores = (1, 10.0, 1.0, 30.0, 3.0)
    assert_same_rows(
        historical_accuracy(lake.table(contracts.GOLD_FORECASTS).read()),
        [
            ("R", "all", 2, *scores),
            ("R", "offpeak", 1, *scores),
            ("R", "peak", 0, 0, *[None] * 4),
        ],
    )
    assert_same_rows(
        lake.read_report("run_stress").select("peak_stress_index"), [(50.0,), (20.0,)]
    )
    assert collect_rows(
        lake.read_report("runs_without_predictions"), "model_version"
    ) == [("R-24-3",)]


def test_maintenance_recovers_from_crash_and_skips_compact_partitions(spark, lake):
    table = lake.table(contracts.BRONZE_LOAD)
    duplicate = make_reading("R", 25, 2.0)
    for batch in (
        [make_reading("R", 1, 1.0), duplicate, make_reading("R", 49, 4.0)],
        [duplicate, make_reading("R", 25, 3.0, pulled=1001)],
    ):
        table.add_files(to_bronze_rows(make_df(spark, batch, "load_readings")))
    compact_partition_mtimes = get_data_file_mtimes(f"{table.path}/date=2026-01-03")
    with crash_at_call(Table, "_write_partitions", 1), pytest.raises(SimulatedCrash):
        expire_and_compact(lake, clock=at_hour(72), retention_days=2)
    assert expire_and_compact(lake, clock=at_hour(72), retention_days=2)["expired"] == 1
    assert_same_rows(
        spark.table("bronze.load_raw").select("load_mw"), [(2.0,), (3.0,), (4.0,)]
    )
    mtimes_after = get_data_file_mtimes(table.path)
    assert (
        len(mtimes_after) == 3
        and compact_partition_mtimes.items() < mtimes_after.items()
    )
    assert expire_and_compact(lake, retention_days=0) == {
        "warnings": [],
        "expired": 0,
        "rewritten": 0,
    }
    assert get_data_file_mtimes(table.path) == mtimes_after
