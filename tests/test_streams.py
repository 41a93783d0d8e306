"""Check that streaming results match batch results with late data, restarts and replayed micro-batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loadlens.plans.ingest import unpivot_bronze_tables
from loadlens.queries import series_sql, streams_sql
from loadlens.queries.publishing import PUBLISHED_VALUES
from loadlens.queries.series import SILVER_COLUMNS
from loadlens.storage import contracts
from loadlens.streaming.bronze import start_ingest, start_load_upsert
from loadlens.streaming.features import start_silver_refresh
from loadlens.streaming.forecasts import (
    start_publishing,
    start_quality_mart,
    start_risk_alerts,
)
from loadlens.streaming.freshness import start_freshness_watch
from loadlens.streaming.runner import await_streams, start_stream
from tests.feeds import (
    make_forecast,
    make_observation,
    make_reading,
    make_series,
    make_weather_payload,
)
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    at_hour,
    get_data_file_mtimes,
    delete_last_commit,
    append_to_landing,
    collect_rows,
)


@pytest.fixture
def deliver(landing, lake):
    """Return a helper that appends each batch and reruns the stream, then replays the last batch to simulate recovery."""

    def run_batches(table_name, batches, start_query):
        for batch in batches:
            append_to_landing(landing, table_name, batch)
            await_streams(start_query(landing.stream(table_name)))
        delete_last_commit(Path(lake.path("checkpoints")))
        await_streams(start_query(landing.stream(table_name)))

    return run_batches


def test_late_arriving_older_pull_does_not_overwrite_newer_data(landing, lake, deliver):
    first_reading_in_pull = make_reading("R", 2, 1.0, pulled=50)
    batches = [
        [
            make_reading("R", 1, 2.0, pulled=60),
            make_reading("R", 2, 3.0, pulled=50),
            make_reading("R", 3, 4.0),
            make_reading("R", 30, 5.0),
        ],
        [
            make_reading("R", 1, 6.0, pulled=59),
            first_reading_in_pull,
            make_reading("R", 3, NAN, pulled=2000),
            make_reading("S", 1, 7.0),
        ],
    ]
    deliver(
        "load_readings", batches, lambda readings: start_load_upsert(readings, lake)
    )
    stored_df = (
        lake.table(contracts.BRONZE_LOAD).read().orderBy("region", "timestamp_utc")
    )
    assert collect_rows(stored_df, "load_mw") == [
        (2.0,),
        (1.0,),
        (4.0,),
        (5.0,),
        (7.0,),
    ]


def test_weather_pull_can_span_batches_and_add_measures(landing, lake, deliver):
    # The malformed payload is synthetic test data.
    batches = [
        [
            make_weather_payload(
                [
                    make_observation(hour, "T", value)
                    for hour, value in [(1, 1), (1, 2), (2, 5), (30, 8)]
                ]
            )
        ],
        [
            make_weather_payload(
                '{"results": [], "results": [{"date": "2026-01-01T01", "datatype": "t", "value": 6}]}'
            ),
            make_weather_payload(
                [make_observation(2, "T", 99), make_observation(2, "pm2.5", 4)],
                pulled=999,
            ),
            make_weather_payload('{"results": ['),
        ],
    ]
    deliver(
        "weather_payloads",
        batches,
        lambda payloads: start_ingest("weather", payloads, lake),
    )
    expected = [
        (at_hour(1), "t", 3.0),
        (at_hour(2), "t", 5.0),
        (at_hour(2), "pm2.5", 4.0),
        (at_hour(30), "t", 8.0),
    ]
    assert_same_rows(unpivot_bronze_tables(lake).drop("feed", "series"), expected)
    assert collect_rows(
        lake.table(contracts.OPS_PAYLOAD_QUARANTINE).read(), "reason"
    ) == [("unreadable",)]


def test_silver_refresh_applies_late_and_revised_readings(landing, lake, deliver):
    load_values = [1000.0 + i for i in range(240)]
    append_to_landing(landing, "grid_areas", [("grows", "S", None, None)])
    append_to_landing(
        landing,
        "weather_observations",
        [("S", at_hour(-1), "temperature", 1.0), ("S", at_hour(9), "temperature", 2.0)],
    )
    append_to_landing(
        landing,
        "load_readings",
        make_series("grows", load_values[:239])
        + make_series("revised", load_values)
        + make_series("quiet", load_values),
    )
    await_streams(start_silver_refresh(landing.stream("load_readings"), landing, lake))
    silver_table = lake.table(contracts.SILVER_FEATURES)
    assert_same_rows(
        silver_table.read().select("region").distinct(), [("revised",), ("quiet",)]
    )

    # The revisions shift the lower clipping bound, which also changes hourly rows on another date.
    late_readings = [
        make_reading("grows", -1, 5.0),
        *make_series("revised", [0.0] * 5, first_hour=200, pulled=1001),
    ]
    deliver(
        "load_readings",
        [late_readings],
        lambda readings: start_silver_refresh(readings, landing, lake),
    )
    assert_matches_sql(
        silver_table.read().select(*SILVER_COLUMNS),
        series_sql.SILVER_TABLE,
        landing.folder,
    )


def test_silver_refresh_rewrites_only_affected_region_bucket(
    landing, lake, monkeypatch
):
    monkeypatch.setattr("loadlens.streaming.features.REGIONS_PER_BUCKET", 2)
    append_to_landing(
        landing, "grid_areas", [(region, None, None, None) for region in "ABCDEF"]
    )
    append_to_landing(landing, "weather_observations", [])
    append_to_landing(
        landing,
        "load_readings",
        [
            row
            for region in "ABCDEF"
            for row in make_series(region, map(float, range(9, 249)))
        ],
    )
    await_streams(start_silver_refresh(landing.stream("load_readings"), landing, lake))
    silver_table = lake.table(contracts.SILVER_FEATURES)
    mtimes_before = get_data_file_mtimes(silver_table.path)

    append_to_landing(
        landing,
        "load_readings",
        make_series("A", [0.0] * 5, first_hour=200, pulled=1001),
    )
    await_streams(start_silver_refresh(landing.stream("load_readings"), landing, lake))
    changed_files = (
        mtimes_before.items() ^ get_data_file_mtimes(silver_table.path).items()
    )
    assert (
        len({Path(path).parent.name for path, _ in changed_files})
        == 1
        < len({Path(path).parent.name for path in mtimes_before})
    )
    assert_matches_sql(
        silver_table.read().select(*SILVER_COLUMNS),
        series_sql.SILVER_TABLE,
        landing.folder,
    )
    assert (
        collect_rows(lake.table(contracts.SILVER_SPANS).read(), "n_hours")
        == [(240,)] * 6
    )


@pytest.fixture
def forecast_batches():
    duplicate_forecast = make_forecast("R", 28, 100.0, 150.0, run=10)
    return [
        [
            duplicate_forecast,
            make_forecast("quiet", 1, 10.0, 12.0),
            *(make_forecast("R", i, 100.0, 100.0 + i, run=10) for i in range(28)),
        ],
        [
            duplicate_forecast,
            make_forecast("R", 0, 100.0, 500.0, run=11),
            make_forecast("R", 27, 100.0, 700.0, run=9),
            make_forecast("R", 26, None, 100.0, run=11),
            make_forecast("R", 29, 100.0, 106.0, run=11),
            make_forecast("R", 30, 100.0, 106.0, horizon=1),
        ],
    ]


def test_publishes_latest_forecasts_across_batches(
    landing, lake, deliver, forecast_batches
):
    deliver(
        "forecast_log",
        forecast_batches,
        lambda forecasts: start_publishing(forecasts, lake),
    )
    published_df = (
        lake.table(contracts.GOLD_LATEST_FORECASTS)
        .read()
        .select("region", "timestamp_utc", *PUBLISHED_VALUES)
    )
    assert_matches_sql(published_df, streams_sql.LATEST_FORECASTS, landing.folder)


def test_quality_mart_counts_duplicate_rows_but_not_replayed_batches(
    landing, lake, deliver, forecast_batches
):
    deliver(
        "forecast_log",
        forecast_batches,
        lambda forecasts: start_quality_mart(forecasts, lake),
    )
    mart_df = lake.table(contracts.GOLD_DAILY_QUALITY).read()
    assert_matches_sql(mart_df, streams_sql.DAILY_ERRORS_WITH_COUNTS, landing.folder)


def test_risk_alerts_are_deduplicated_per_forecast(
    landing, lake, deliver, forecast_batches
):
    deliver(
        "forecast_log",
        forecast_batches,
        lambda forecasts: start_risk_alerts(forecasts, lake),
    )
    assert_matches_sql(
        lake.table(contracts.GOLD_RISK_ALERTS).read(),
        streams_sql.RISK_ALERTS,
        landing.folder,
    )


def test_alert_deduplication_reads_only_matching_date_partitions(landing, lake):
    old_forecast, duplicate_forecast, new_forecast = (
        make_forecast("R", hour, 100.0, 150.0) for hour in (1, 30, 31)
    )
    alerts_table = lake.table(contracts.GOLD_RISK_ALERTS)
    append_to_landing(landing, "forecast_log", [old_forecast, duplicate_forecast])
    await_streams(start_risk_alerts(landing.stream("forecast_log"), lake))
    # Deliberately corrupt the first day's partition so that any batch reading it fails.
    [first_day_file] = get_data_file_mtimes(f"{alerts_table.path}/date=2026-01-01")
    Path(first_day_file).write_bytes(b"not a Parquet file")
    append_to_landing(landing, "forecast_log", [duplicate_forecast, new_forecast])
    await_streams(start_risk_alerts(landing.stream("forecast_log"), lake))
    assert_same_rows(
        alerts_table.read_between(at_hour(24), at_hour(47)).select("forecast_id"),
        [duplicate_forecast[:1], new_forecast[:1]],
    )


def test_freshness_retains_regions_without_new_readings(lake, deliver):
    batches = [
        [
            make_reading("silent", 1, 1.0),
            make_reading("late", 7, None),
            make_reading("timeless", None, 1.0),
        ],
        [make_reading("late", 2, 1.0), make_reading("new", 8, 1.0)],
    ]
    deliver(
        "load_readings",
        batches,
        lambda readings: start_freshness_watch(readings, lake, clock=at_hour(10)),
    )
    assert_same_rows(
        lake.table(contracts.OPS_LOAD_FRESHNESS).read().drop("newest_utc"),
        [
            ("silent", 9.0, "error"),
            ("late", 3.0, "warn"),
            ("new", 2.0, "pass"),
            ("timeless", None, "error"),
        ],
    )


def test_freshness_updates_when_feed_is_idle(landing, lake):
    append_to_landing(landing, "load_readings", [make_reading("R", 1, 1.0)])
    for hour, expected in [
        (2, (1.0, "pass")),
        (5, (4.0, "warn")),
        (91, (90.0, "error")),
    ]:
        await_streams(
            start_freshness_watch(
                landing.stream("load_readings"), lake, clock=at_hour(hour)
            )
        )
        assert collect_rows(
            lake.table(contracts.OPS_LOAD_FRESHNESS).read(), "age_hours", "status"
        ) == [expected]


def test_await_streams_stops_other_queries_on_failure(landing, lake):
    append_to_landing(landing, "load_readings", [make_reading("R", 1, 1.0)])
    healthy_query = start_stream(
        landing.stream("load_readings"),
        lake,
        "healthy",
        lambda batch: None,
        every="1 second",
    )
    failing_query = start_stream(
        landing.stream("load_readings"), lake, "failing", lambda batch: 1 / 0
    )
    with pytest.raises(StreamingQueryException):
        await_streams(healthy_query, failing_query)
    assert not healthy_query.isActive
