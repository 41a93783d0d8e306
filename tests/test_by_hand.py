"""Test queries and their stored reports on small synthetic inputs against hand-computed results."""

import hashlib
import json
from datetime import date

import pytest

from loadlens import Lake
from loadlens.queries import (
    accuracy,
    audit,
    bronze,
    ingest,
    marts,
    publishing,
    quality,
    series,
    training_sets,
    weather,
)
from tests import feeds
from tests.feeds import make_demand_payload, make_forecast, make_model_run, make_reading
from tests.support import (
    NAN,
    assert_same_rows,
    at_hour,
    append_to_landing,
    collect_rows,
)


@pytest.fixture
def check(spark, landing, lake, monkeypatch):
    """Return a helper that compares selected query columns with expected rows. Reports are written to ``lake``."""
    monkeypatch.setattr(Lake, "scratch", lambda *_: lake)

    def assert_query_result(query, columns, expected, **query_kwargs):
        assert_same_rows(
            query(spark, landing.folder, **query_kwargs).select(*columns.split()),
            expected,
        )

    return assert_query_result


def test_duplicate_and_revised_readings(landing, lake, check):
    rows = [
        (0, 10.0, 5),
        (0, 11.0, 5),
        (0, 20.0, 9),
        (0.5, 40.0, 5),
        (3, 130.0, 9),
        (3, NAN, 12),
    ]
    append_to_landing(
        landing, "load_readings", [make_reading("R", *row) for row in rows]
    )
    append_to_landing(
        landing,
        "demand_readings",
        [make_reading("R", 0, 34.0), make_reading("R", 1, 1.0)],
    )
    check(bronze.dedup_readings, "load_mw n_rows", [(10.0, 3), (40.0, 1), (130.0, 1)])
    check(bronze.load_revisions, "previous_mw load_mw", [(10.0, 20.0)])
    check(
        bronze.load_demand_reconciliation,
        "n_both n_load_only n_demand_only mean_abs_gap_mw",
        [(1, 1, 1, 4.0)],
    )
    expected_actions = [(20.0, "updated"), (40.0, "unchanged"), (130.0, "inserted")]
    check(
        bronze.bronze_load_upsert,
        "load_mw merge_action",
        expected_actions,
        last_update=at_hour(6),
    )
    check(quality.check_unique, "n_rows n_pulls n_values", [(3, 2, 3), (2, 2, 1)])
    check(series.hourly_resample, "load_mw", [(30.0,), (None,), (None,), (130.0,)])
    check(
        series.clip_and_fill_load,
        "load_mw was_filled",
        [(31.0, False), (31.0, True), (31.0, True), (129.0, False)],
    )
    check(series.load_gap_report, "gap_start_utc gap_hours", [(at_hour(1), 2)])
    check(training_sets.chronological_split, "split", [])
    assert_same_rows(
        lake.read_report("unsplittable_regions"), [("R", 1, 4, 0), ("R", 24, 4, 0)]
    )


def test_weather_and_local_time(landing, check):
    append_to_landing(landing, "load_readings", feeds.make_series("R", [1.0] * 3))
    append_to_landing(landing, "grid_areas", [("R", "S", "Asia/Tokyo", [10])])
    observations = [
        (1, "Temperature", 4.0),
        (1, "temperature", 6.0),
        (2.5, "temperature", 9.0),
        (2.5, "fog", 1.0),
    ]
    append_to_landing(
        landing,
        "weather_observations",
        [("S", at_hour(hour), *fields) for hour, *fields in observations],
    )
    check(
        weather.weather_pivot,
        "timestamp_utc temperature humidity",
        [(at_hour(1), 5.0, None), (at_hour(2.5), 9.0, None)],
    )
    check(
        weather.weather_pivot_all_measures,
        "measure n_filled n_empty",
        [("fog", 1, 1), ("temperature", 2, 0)],
    )
    check(
        weather.join_weather,
        "temperature matched",
        [(5.0, False), (5.0, True), (5.0, False)],
    )
    check(weather.select_features, "null_features trainable", [(["fog"], False)])
    check(
        series.calendar_features_local, "hour is_peak_hour", [(9, 0), (10, 1), (11, 0)]
    )


def test_aligned_baseline_has_zero_error_on_daily_cycle(landing, check):
    append_to_landing(
        landing, "load_readings", feeds.make_series("R", [10.0, 30.0] * 130)
    )
    expected_errors = [(1, 20.0, 0.0), (24, 0.0, 0.0)]
    check(
        training_sets.aligned_baseline_backtest,
        "horizon_hours naive_mae aligned_mae",
        expected_errors,
    )


def test_forecast_log_and_model_run_queries(landing, check):
    rows = [
        (0, 150.0, 1, 0),
        (0, 110.0, 2, 0),
        (1, 130.0, 1, 1),
        (2, 120.0, 2, 0),
        (3, 100.0, 2, 0),
    ]
    append_to_landing(
        landing,
        "forecast_log",
        [
            make_forecast("R", h, 100.0, mw, run=run, peak=peak)
            for h, mw, run, peak in rows
        ],
    )
    importances = [("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", None)]
    append_to_landing(
        landing,
        "model_runs",
        [make_model_run("R", 1), make_model_run("R", 2, importances=importances)],
    )
    check(
        accuracy.segment_metrics,
        "segment n_pairs mae",
        [("peak", 1, 30.0), ("offpeak", 4, 20.0)],
    )
    check(publishing.top_drivers, "driver_rank feature", [(1, "c"), (2, "a"), (3, "b")])
    check(
        publishing.model_registry_export,
        "model_version commit_hash n_runs",
        [("R-24-2", "unknown", 2)],
    )
    expected_events = [
        (date(2026, 1, 1), rank, error)
        for rank, error in enumerate([30.0, 20.0, 10.0], 1)
    ]
    check(
        publishing.daily_risk_events,
        "forecast_date risk_rank abs_error",
        expected_events,
    )
    check(
        publishing.peak_stress_history,
        "n_rows peak_stress_index",
        [(1, 10.0), (2, 20.0), (3, 20.0), (4, 20.0)],
    )
    expected_actions = [
        (110.0, "replaced"),
        (130.0, "kept"),
        (120.0, "inserted"),
        (100.0, "inserted"),
    ]
    check(
        publishing.gold_history_merge,
        "prediction_mw merge_action",
        expected_actions,
        last_update=at_hour(2),
    )


def test_duplicate_json_key_uses_last_value(landing, lake, check):
    duplicate_key_json = '{"note":1,"note":2,"response":{"data":[{"period":"20260101T02","value":1,"value":7}]}}'
    append_to_landing(
        landing,
        "demand_payloads",
        [
            make_demand_payload(duplicate_key_json),
            make_demand_payload(duplicate_key_json[:-1]),
        ],
    )
    check(ingest.demand_json_ingest, "timestamp_utc demand_mw", [(at_hour(2), 7.0)])
    assert collect_rows(lake.read_report("rejected_payloads"), "reason") == [
        ("unreadable",)
    ]
    run_json = json.dumps(
        {
            "job_name": "train",
            "status": "failed",
            "run_ts_utc": "2026-01-01T01:00:00,0Z",
        }
    )
    append_to_landing(
        landing,
        "audit_lines",
        [(1, run_json[:-1] + ', "detail": {"region": "A", "region": "B"}}')],
    )
    check(audit.audit_log_table, "run_ts_utc region", [(at_hour(1), "B")])


def test_rolling_mape_weights_days_equally_and_skips_rows_missing_either_forecast(
    landing, check
):
    rows = [
        (0, 100.0, 110.0, 120.0),
        (1, 100.0, 130.0, 160.0),
        (2, 0.0, 1.0, 1.0),
        (3, 100.0, 900.0, None),
    ]
    rows += [(24 * day, 200.0, 200.0, 220.0) for day in range(2, 9)]
    append_to_landing(
        landing, "forecast_log", [make_forecast("R", *row) for row in rows]
    )
    first_week = [(20 / n, (30 + 10 * n) / n, 20 / n) for n in range(1, 8)]
    columns = "mape_7d_rolling baseline_mape_7d_rolling mape_28d_rolling"
    check(marts.rolling_mape_vs_baseline, columns, [*first_week, (0.0, 10.0, 2.5)])


def test_profiles_and_null_ratios_of_small_and_empty_tables(landing, check):
    rows = [
        make_reading("R", 1, 1.0),
        make_reading("R", 5, NAN),
        make_reading("S", None, 1.0),
        make_reading(None, 2, None),
    ]
    append_to_landing(landing, "load_readings", rows)
    empty_tables = ["demand_readings", "forecast_log", "weather_observations"]
    for name in empty_tables:
        append_to_landing(landing, name, [])
    expected_profiles = [
        ("load_readings", 4, at_hour(1), at_hour(5)),
        *((name, 0, None, None) for name in empty_tables),
    ]
    check(
        quality.table_profile,
        "table_name row_count min_timestamp max_timestamp",
        expected_profiles,
    )
    profile_df = quality.table_profile(landing.spark, landing.folder).filter(
        "table_name = 'load_readings'"
    )
    [(schema_json, schema_hash)] = collect_rows(
        profile_df, "schema_json", "schema_hash"
    )
    assert schema_json.startswith(
        '[{"dtype": "bigint", "name": "reading_id"}, {"dtype": "timestamp", "name": "pulled_'
    )
    assert schema_hash == hashlib.sha256(schema_json.encode()).hexdigest()
    expected_ratios = [
        ("table", "*", 4, 0.5, False),
        ("region", "R", 2, 0.5, False),
        ("region", "S", 1, 0.0, True),
    ]
    expected_ratios += [("table", "*", 0, 1.0, False)] * 2
    check(
        quality.check_null_ratios,
        "scope region row_count null_ratio passed",
        expected_ratios,
    )


def test_schema_drift_orders_by_run_time_and_skips_runs_without_hash(landing, check):
    def make_audit_line(hour, region, schema_hash):
        detail = {"region": region, "load_schema_hash": schema_hash}
        return json.dumps(
            dict(
                job_name="ingest",
                status="success",
                run_ts_utc=at_hour(hour).isoformat(),
                detail=detail,
            )
        )

    runs = [
        (5, "R", "a"),
        (1, "R", "a"),
        (2, "R", "a"),
        (3, "R", None),
        (4, "R", "b"),
        (6, "S", "c"),
    ]
    append_to_landing(
        landing,
        "audit_lines",
        [(line_id, make_audit_line(*run)) for line_id, run in enumerate(runs)],
    )
    expected_changes = [(4, "load", "a", "b"), (0, "load", "b", "a")]
    check(
        audit.audit_schema_drift,
        "line_id layer previous_hash schema_hash",
        expected_changes,
    )


def test_sparse_measure_is_filled_across_entire_series(landing, check):
    append_to_landing(landing, "load_readings", feeds.make_series("R", [1.0] * 240))
    append_to_landing(landing, "grid_areas", [("R", "S", None, None)])
    append_to_landing(
        landing,
        "weather_observations",
        [("S", at_hour(100), "Fog", 3.0), ("S", at_hour(100), "fog", 5.0)],
    )
    check(
        weather.silver_all_measures,
        "timestamp_utc measure value",
        [(at_hour(hour), "fog", 4.0) for hour in range(240)],
    )
