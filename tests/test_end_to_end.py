"""End-to-end CLI tests, from raw payloads to marts, on 500 hours of synthetic data for one region."""

import contextlib
import io
import json
from pathlib import Path

import pytest

from loadlens import Lake, Landing, cli
from loadlens.errors import ContractViolationError
from loadlens.operators.features import BASE_FEATURES
from loadlens.operators.metrics import METRICS
from loadlens.plans.end_to_end import region_overview, run_end_to_end
from loadlens.storage.contracts import (
    GOLD_FORWARD_FORECASTS,
    OPS_AUDIT,
    SILVER_FEATURES,
)
from tests.feeds import (
    make_load_zip,
    make_load_payload,
    make_observation,
    make_weather_payload,
)
from tests.support import (
    assert_same_rows,
    at_hour,
    read_json_documents,
    append_to_landing,
    collect_rows,
)

HOURS = range(500)
CLOCK = at_hour(500).isoformat()


def load_at(hour):
    timestamp = at_hour(hour)
    return (
        20_000
        + (1500 if 16 <= timestamp.hour <= 20 else 600)
        + (350 if timestamp.weekday() < 5 else -250)
        + 0.8 * hour
    )


def weather_at(hour):
    day_fraction = hour % 24 / 23
    return {
        "TEMPERATURE": 58 + 18 * day_fraction,
        "HUMIDITY": 65 - 15 * day_fraction,
        "WIND_SPEED": 5 + 0.4 * (hour % 10),
    }


def run_job(lake, *cli_args):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        assert cli.main([*cli_args, "--lake", lake.root], lake.spark) == 0
    return json.loads(output.getvalue())


@pytest.fixture(scope="module")
def finished_lake(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("end-to-end")
    landing = Landing(spark, str(base_dir / "landing"))
    lake = Lake(spark, str(base_dir / "the lake"))
    records = [*((hour, "WEST", load_at(hour)) for hour in HOURS), (3, "TINY", 1.0)]
    observations = [
        make_observation(hour, *measure)
        for hour in HOURS
        for measure in weather_at(hour).items()
    ]
    append_to_landing(
        landing, "load_payloads", [make_load_payload(make_load_zip(records))]
    )
    append_to_landing(landing, "weather_payloads", [make_weather_payload(observations)])
    append_to_landing(landing, "grid_areas", [("WEST", "S", None, None)])
    fast_training_args = ["--trees", "8", "--learning-rate", "0.6"]
    run_job(
        lake,
        "run",
        "--landing",
        landing.folder,
        "--clock",
        CLOCK,
        "--commit",
        "abc123",
        *fast_training_args,
    )
    return lake


def test_row_counts_for_each_stage(finished_lake):
    tiny, west = collect_rows(region_overview(finished_lake).orderBy("region"))
    assert tiny == ("TINY", 1, 0, 0, 0, 0, 0, None, None, None, None, None)
    assert west[:8] == ("WEST", 500, 500, 246, 62, 24, 3, at_hour(475))
    baseline_mae, mae, champion, peak_stress_index = west[8:]
    assert (
        mae < baseline_mae
        and champion == "hist_gradient_boosting"
        and peak_stress_index >= 0
    )
    silver_stats = collect_rows(
        finished_lake.table(SILVER_FEATURES).read(),
        "min(load_mw)",
        "max(load_mw)",
        "count(humidity)",
    )
    assert_same_rows(silver_stats, [(20_392.392, 22_230.008, 500)])


def test_every_stage_is_summarised_and_audited(finished_lake):
    [path] = Path(finished_lake.path("run_summaries")).glob("*.json")
    summary = json.loads(path.read_text())
    assert (summary["ingest"]["load_rows"], summary["silver"]["silver_rows"]) == (
        501,
        500,
    )
    assert (summary["train"]["horizons"], summary["publish"]["forecast_rows"]) == (
        [1, 24],
        24,
    )
    audit_df = finished_lake.table(OPS_AUDIT).read().orderBy("run_ts_utc").limit(4)
    stages = ["ingest", "silver", "train", "publish"]
    assert collect_rows(audit_df, "job_name", "status") == [
        (stage, "success") for stage in stages
    ]


def test_serving_document_contents(finished_lake):
    [document] = read_json_documents(finished_lake.path("documents", "serving_h24"))
    assert [
        len(document[name])
        for name in ("next24h_forecast", "risk_windows", "top_drivers")
    ] == [24, 3, 5]
    assert (
        document["next24h_forecast"][0]["timestamp_utc"]
        == "2026-01-19T20:00:00.000000Z"
    )


def test_downstream_jobs_after_pipeline_run(spark, finished_lake):
    assert run_job(finished_lake, "forecast")["forecast_rows"] == 24
    forecast_range = collect_rows(
        finished_lake.table(GOLD_FORWARD_FORECASTS).read(),
        "min(valid_ts_utc)",
        "max(valid_ts_utc)",
    )
    assert forecast_range == [(at_hour(500), at_hour(523))]
    assert run_job(finished_lake, "marts", "--clock", CLOCK) == {
        "n_tests": 12,
        "failed_tests": [],
    }
    assert "bronze.weather_raw" in run_job(finished_lake, "register")["tables"]
    assert collect_rows(spark.table("bronze.weather_raw"), "count(wind_speed)") == [
        (500,)
    ]
    assert run_job(finished_lake, "freshness", "--clock", CLOCK) == {
        "pass": 2,
        "error": 1,
    }
    review = run_job(finished_lake, "review-runs")
    assert review == {
        "n_runs": 5,
        "n_failed": 0,
        "n_with_warnings": 1,
        "n_schema_changes": 0,
    }


def test_failed_stage_skips_downstream_stages(landing, lake):
    append_to_landing(landing, "load_payloads", [make_load_payload(None)])
    with pytest.raises(ContractViolationError):
        run_end_to_end(landing, lake, clock=at_hour(500))
    assert collect_rows(lake.table(OPS_AUDIT).read(), "job_name", "status") == [
        ("ingest", "failed")
    ]
    assert not lake.table(SILVER_FEATURES).exists()
