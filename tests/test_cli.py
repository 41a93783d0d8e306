"""Test that CLI options are passed to the jobs. The end-to-end tests run the jobs themselves through the CLI."""

from unittest import mock

import pytest

from loadlens import cli
from loadlens.plans.silver import FeatureOptions
from loadlens.storage.contracts import BRONZE_LOAD, BUCKETABLE_TABLES
from tests.feeds import make_reading
from tests.support import at_hour, make_df, append_to_landing, collect_rows


@pytest.mark.parametrize(
    ("arguments", "job", "expected"),
    [
        (
            "ingest --landing x --clock 2026-01-01T05:00+02 --strict",
            "ingest_feeds",
            {"clock": at_hour(3), "strict": True},
        ),
        (
            "silver --landing x --measures fog",
            "build_silver",
            {"options": FeatureOptions(["fog"])},
        ),
        (
            "run --landing x --all-measures",
            "run_end_to_end",
            {"options": FeatureOptions(None)},
        ),
        ("upkeep --retention-days 0", "expire_and_compact", {"retention_days": 0}),
        (
            "publish --horizon 1",
            "publish_forecasts",
            {"horizon_hours": 1, "clock": None},
        ),
    ],
)
def test_options_are_passed_to_job(spark, lake, arguments, job, expected):
    with mock.patch.object(cli, job, autospec=True, return_value={}) as mock_job:
        assert cli.main([*arguments.split(), "--lake", lake.root], spark) == 0
    assert {name: mock_job.call_args.kwargs[name] for name in expected} == expected


def test_stream_stops_after_processing_available_data(spark, landing, lake):
    for hour in (1, 2):
        append_to_landing(landing, "load_readings", [make_reading("R", hour, 1.0)])
    cli.main(
        [
            "stream",
            "load",
            "--landing",
            landing.folder,
            "--lake",
            lake.root,
            "--files-per-batch",
            "1",
        ],
        spark,
    )
    assert collect_rows(lake.table(BRONZE_LOAD).read(), "timestamp_utc") == [
        (at_hour(1),),
        (at_hour(2),),
    ]


def test_failed_table_check_returns_nonzero_exit_code(spark, lake, capsys):
    lake.table(BRONZE_LOAD).overwrite(
        make_df(spark, [("R", at_hour(1), None, at_hour(2), 1, 1)], BRONZE_LOAD.schema)
    )
    assert cli.main(["check", "--lake", lake.root], spark) == 1
    assert "load_mw" in capsys.readouterr().out


def test_streaming_tables_can_be_bucketed_before_first_write(spark, lake):
    assert (
        cli.main(["split", "--lake", lake.root, "--region-buckets", "300"], spark) == 0
    )
    assert {
        lake.table(contract).contract.region_buckets for contract in BUCKETABLE_TABLES
    } == {300}
