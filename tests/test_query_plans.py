"""Check physical plan properties that affect scalability."""

import contextlib
import io
import re

import pytest

from loadlens import Landing
from loadlens.operators.backfill import filter_readings_in_windows, plan_windows
from loadlens.operators.marts import risk_windows
from loadlens.queries import (
    AS_OF,
    accuracy,
    audit,
    bronze,
    publishing,
    quality,
    series,
    training_sets,
    weather,
)
from loadlens.sources.payloads import decode_demand, decode_load, rejected_payloads


@pytest.fixture(autouse=True)
def tables_count_as_large(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (series.hourly_features, 3),
        (series.silver_contract_report, 3),
        (series.approx_quantile_bounds, 1),
        (bronze.dedup_readings, 1),
        (weather.weather_pivot, 1),
        (accuracy.segment_metrics, 1),
        (publishing.top_drivers, 0),
        (publishing.peak_stress_history, 2),
        (quality.check_unique, 2),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(
    spark, sample_dir, query, shuffles
):
    plan = get_query_plan(query(spark, sample_dir))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )
    assert plan.count("Exchange") == shuffles


def test_raw_readings_are_hash_aggregated_before_shuffle(spark, sample_dir):
    pre_shuffle_plan = get_query_plan(
        series.hourly_features(spark, sample_dir)
    ).rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(
        risk_windows(Landing(spark, sample_dir).read("forecast_log"), AS_OF),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp_utc", plan)
    assert "model_version" not in plan


def test_documents_are_parsed_once_when_filtered(spark, sample_dir):
    landing = Landing(spark, sample_dir)
    assert (
        get_query_plan(
            rejected_payloads(decode_demand(landing.read("demand_payloads")), "demand")
        ).count("from_json")
        == 1
    )
    assert (
        get_query_plan(
            rejected_payloads(decode_load(landing.read("load_payloads")), "load")
        ).count("FEFF")
        == 1
    )
    assert (
        get_query_plan(audit.audit_run_summary(spark, sample_dir)).count("from_json")
        == 1
    )


def test_baseline_backtest_uses_one_window_to_repair_and_one_to_label_and_split(
    spark, sample_dir
):
    assert (
        get_query_plan(
            training_sets.aligned_baseline_backtest(spark, sample_dir)
        ).count("- Window ")
        == 2
    )


def test_null_ratios_scan_each_table_once(spark, sample_dir):
    assert (
        get_query_plan(quality.check_null_ratios(spark, sample_dir)).count("FileScan")
        == 3
    )


def test_backfill_windows_are_not_broadcast_even_for_few_requests(spark, sample_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    landing = Landing(spark, sample_dir)
    filtered_df = filter_readings_in_windows(
        landing.read("load_readings"), plan_windows(landing.read("backfill_requests"))
    )
    assert "Broadcast" not in get_query_plan(filtered_df)
