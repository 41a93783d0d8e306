"""Test the output tables, reports and input validation of the silver, publish and audit jobs."""

import json
from pathlib import Path

import pytest

from loadlens.errors import MissingInputError
from loadlens.plans.audit import import_audit_lines
from loadlens.plans.health import check_lake
from loadlens.plans.publish import merge_history, publish_forecasts
from loadlens.plans.silver import (
    FeatureOptions,
    build_silver,
    build_silver_rows_from_landing,
)
from loadlens.queries import quality
from loadlens.storage import contracts
from tests.feeds import make_forecast, make_model_run, make_series
from tests.support import (
    NAN,
    assert_same_rows,
    at_hour,
    make_df,
    read_json_documents,
    append_to_landing,
    collect_rows,
)


def test_silver_withholds_regions_with_short_history_and_tolerates_missing_weather(
    landing, lake
):
    append_to_landing(
        landing,
        "load_readings",
        make_series("long", [1.0] * 240)
        + make_series("short", [1.0] * 239)
        + make_series("tiny", [1.0]),
    )
    report = build_silver(landing, lake)

    assert (
        report["silver_rows"],
        report["withheld_regions"],
        len(report["warnings"]),
    ) == (240, 2, 1)
    assert report["null_ratios"] == {
        "load_mw": 0.0,
        "lag_24": 0.1,
        "roll_mean_24": 1 / 240,
    }
    silver_table = lake.table(contracts.SILVER_FEATURES)
    assert collect_rows(
        silver_table.read().groupBy("region", "temperature").count()
    ) == [("long", None, 240)]
    assert len(list(Path(silver_table.path).glob("date=*"))) == 10
    assert_same_rows(
        lake.read_report("withheld_regions").select(
            "region", "column_name", "null_limit"
        ),
        [
            ("short", "lag_24", 0.1),
            ("tiny", "lag_24", 0.1),
            ("tiny", "roll_mean_24", 0.05),
        ],
    )


def test_silver_supports_local_time_and_hourly_weather_alignment(landing):
    append_to_landing(landing, "load_readings", make_series("R", [1.0] * 240))
    append_to_landing(landing, "grid_areas", [("R", "S", "America/Los_Angeles", None)])
    append_to_landing(
        landing,
        "weather_observations",
        [("S", at_hour(0.25), "PM2.5", 1.0), ("S", at_hour(0.75), "pm2.5", 2.0)],
    )
    aligned_local_options = FeatureOptions(
        ["pm2.5"], align_weather=True, local_time=True
    )
    for options, expected in [
        (FeatureOptions(["pm2.5"]), (0, 1, 0, None)),
        (aligned_local_options, (16, 12, 1, 1.5)),
    ]:
        first_hour_df = build_silver_rows_from_landing(landing, options=options).filter(
            "lag_1 is null"
        )
        assert collect_rows(
            first_hour_df, "hour", "month", "is_peak_hour", "`pm2.5`"
        ) == [expected]


@pytest.mark.parametrize("job", [build_silver, publish_forecasts])
def test_job_with_missing_input_fails_and_is_audited(landing, lake, job):
    for source in (landing, lake):
        with pytest.raises(MissingInputError):
            job(source, lake)
    assert (
        collect_rows(lake.table(contracts.OPS_AUDIT).read(), "status")
        == [("failed",)] * 2
    )


def test_publish_upserts_history_replaces_latest_and_is_idempotent(landing, lake):
    append_to_landing(
        landing,
        "model_runs",
        [
            make_model_run("R", 100),
            make_model_run("empty"),
            make_model_run("hourly", horizon=1),
        ],
    )
    append_to_landing(
        landing,
        "forecast_log",
        [make_forecast("R", hour, 100.0, 100.0 + hour, run=100) for hour in range(30)],
    )
    report = publish_forecasts(landing, lake, clock=at_hour(100))
    assert (report["most_stressed_region"], report["peak_stress_index"]) == (
        "R",
        pytest.approx(28.0),
    )
    assert len(report["paths"]) == 5 and all(
        Path(path).exists() for path in report["paths"]
    )
    assert_same_rows(
        lake.read_report("unpublished_regions").select("region", "reason"),
        [("empty", "no_predictions"), ("hourly", "no_run_for_horizon")],
    )

    append_to_landing(landing, "model_runs", [make_model_run("R", 101)])
    append_to_landing(
        landing,
        "forecast_log",
        [make_forecast("R", hour, 100.0, 90.0, run=101) for hour in (29, 30)],
    )
    for _ in range(2):
        publish_forecasts(landing, lake, clock=at_hour(101))

    expected_history = [(at_hour(hour), 100.0 + hour) for hour in range(6, 29)] + [
        (at_hour(29), 90.0),
        (at_hour(30), 90.0),
    ]
    assert_same_rows(
        lake.table(contracts.GOLD_FORECASTS)
        .read()
        .select("timestamp_utc", "prediction_mw"),
        expected_history,
    )
    events_df = (
        lake.table(contracts.GOLD_RISK_EVENTS)
        .read()
        .select("timestamp_utc", "risk_rank")
    )
    assert_same_rows(events_df, [(at_hour(29), 1), (at_hour(30), 2)])
    metrics_df = (
        lake.table(contracts.GOLD_METRICS)
        .read()
        .filter("region = 'R'")
        .select("run_ts_utc", "n_pairs", "mae")
    )
    assert_same_rows(metrics_df, [(at_hour(100), 30, 14.5), (at_hour(101), 2, 10.0)])
    documents = read_json_documents(lake.path("documents", "serving_h24"))
    stress_indices = sorted(
        (document["region"], document["peak_stress_index"]) for document in documents
    )
    assert stress_indices == [("R", 10.0), ("empty", 0.0), ("hourly", 0.0)]


def test_merge_history_quarantines_forecasts_with_missing_prediction_once(spark, lake):
    invalid_forecast = make_forecast("R", 1, 5.0, NAN, run=2)
    forecasts_df = make_df(
        spark,
        [make_forecast("R", 1, 5.0, 6.0, run=1), invalid_forecast, invalid_forecast],
        "forecast_log",
    )
    for _ in range(2):
        merge_history(lake, forecasts_df)
    assert collect_rows(
        lake.table(contracts.GOLD_FORECASTS).read(), "prediction_mw"
    ) == [(6.0,)]
    assert collect_rows(
        lake.table(contracts.OPS_FORECAST_QUARANTINE).read(), "forecast_id"
    ) == [(invalid_forecast[0],)]


def test_import_audit_lines_is_idempotent(spark, lake):
    # Both lines are synthetic test data; the second is deliberately truncated.
    detail = {"region": "R", "nested": {"list": [1, "ñ"]}}
    line = json.dumps(
        {
            "job_name": "silver",
            "status": "success",
            "run_ts_utc": at_hour(1).isoformat(),
            "detail": detail,
        }
    )
    lines_df = make_df(spark, [(1, line), (2, line[:-1])], "audit_lines")
    for _ in range(2):
        import_audit_lines(lines_df, lake)
    assert [
        json.loads(text)
        for (text,) in collect_rows(lake.table(contracts.OPS_AUDIT).read(), "detail")
    ] == [detail]
    assert collect_rows(lake.table(contracts.OPS_AUDIT_QUARANTINE).read()) == [
        (2, line[:-1])
    ]


def test_job_output_tables_pass_quality_checks(spark, sample_dir):
    results = collect_rows(
        quality.stored_table_tests(spark, sample_dir),
        "table_name",
        "n_rows > 0 and passed",
    )
    assert {
        "silver.load_weather_hourly",
        "gold.forecast_hourly",
        "gold.grid_risk_events",
    } < dict(results).keys()
    assert all(passed for _, passed in results)


def test_health_check_detects_duplicate_keys_and_nulls(spark, lake):
    rows = [
        ("R", at_hour(1), load_mw, at_hour(2), 1, 1) for load_mw in (None, 1.0, 2.0)
    ]
    lake.table(contracts.BRONZE_LOAD).overwrite(
        make_df(spark, rows, contracts.BRONZE_LOAD.schema)
    )
    failures_df = (
        check_lake(lake)
        .filter("not passed")
        .select("column_name", "test_name", "n_rows", "n_failures")
    )
    assert_same_rows(
        failures_df, [("load_mw", "not_null", 3, 1), ("timestamp_utc", "unique", 3, 1)]
    )
