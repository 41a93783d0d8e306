"""Test features, labels and metrics against hand-computed values."""

import statistics

import pytest

from loadlens.operators.features import BASE_FEATURES, feature_columns, hourly_features
from loadlens.operators.marts import daily_quality, with_errors
from loadlens.operators.metrics import METRICS, error_metrics, run_champions
from loadlens.operators.readings import get_current_readings
from loadlens.operators.series import (
    hourly_means,
    outlier_bounds,
    repair_series,
    series_spans,
)
from loadlens.operators.supervised import (
    build_leakage_free_training_set,
    build_training_set,
    unsplittable_regions,
    with_targets,
)
from tests.feeds import make_forecast, make_reading, make_series
from tests.support import (
    NAN,
    assert_same_rows,
    at_hour,
    make_df,
    collect_records,
    collect_rows,
)


def load(spark, readings):
    return get_current_readings(make_df(spark, readings, "load_readings"))


def test_deduplicates_by_latest_pull_then_lowest_id_across_bigint_range(spark):
    edge_cases = [
        (-(2**63), 1, 1.0),
        (2**63 - 1, 1.000000001, 2.0),
        (2**63 - 2, 1.000000001, 3.0),
        (0, 2, NAN),
    ]
    readings = [
        (reading_id, at_hour(pull_hour), "R", at_hour(0), value)
        for reading_id, pull_hour, value in edge_cases
    ]
    assert collect_rows(load(spark, readings)) == [("R", at_hour(0), 3.0)]


def test_lag_and_rolling_features_on_linear_series(spark):
    linear_df = load(spark, make_series("R", [10_000.0 + i for i in range(200)]))
    assert_same_rows(
        outlier_bounds(hourly_means(linear_df)), [("R", 200, 10_001.99, 10_197.01)]
    )

    rows = collect_records(hourly_features(linear_df).orderBy("timestamp_utc"))
    window_features = ["lag_1", "lag_24", "lag_168", "roll_mean_24", "roll_std_24"]
    assert [sum(row[name] is None for row in rows) for name in window_features] == [
        1,
        24,
        168,
        1,
        2,
    ]
    assert [rows[0]["load_mw"], rows[-1]["load_mw"]] == pytest.approx(
        [10_001.99, 10_197.01]
    )
    expected = [10_179, 10_156, 10_012, 10_167.5, statistics.stdev(range(24))]
    assert [rows[180][name] for name in window_features] == pytest.approx(expected)


def test_gap_after_outlier_is_forward_filled_with_clipped_value(spark):
    readings = [
        make_reading("R", 0.25, 0.0),
        make_reading("R", 0.75, 20.0),
        make_reading("R", 1, 1010.0),
        make_reading("R", 4, 10.0),
    ]
    expected = [
        ("R", at_hour(hour), value)
        for hour, value in enumerate([10.0, 990.0, 990.0, 990.0, 10.0])
    ]
    assert_same_rows(repair_series(load(spark, readings)), expected)


def test_targets_are_computed_per_region(spark):
    rows = [
        (region, at_hour(i), base + i)
        for region, base in (("A", 100.0), ("B", 500.0))
        for i in range(30)
    ]
    labelled_df = with_targets(
        make_df(spark, rows, "region string, timestamp_utc timestamp, load_mw double"),
        [24],
    )
    expected = [
        (region, base + i)
        for region, base in (("A", 124.0), ("B", 524.0))
        for i in range(6)
    ]
    assert_same_rows(labelled_df.select("region", "target_mw"), expected)


def test_horizon_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        with_targets(load(spark, []), [0])


def test_day_ahead_train_test_split_requires_at_least_194_hours(spark):
    readings_df = make_df(
        spark,
        [row for n in (193, 194, 400) for row in make_series(str(n), [1.0] * n)],
        "load_readings",
    )
    split_counts_df = (
        build_training_set(hourly_features(get_current_readings(readings_df)), [24])
        .groupBy("region", "split")
        .count()
    )
    assert_same_rows(
        split_counts_df,
        [
            ("194", "train", 1),
            ("194", "test", 1),
            ("400", "train", 166),
            ("400", "test", 42),
        ],
    )
    assert collect_rows(unsplittable_regions(series_spans(readings_df))) == [
        ("193", 24, 193, 1)
    ]


def test_leakage_free_training_rows_are_independent_of_test_period(spark):
    base_values = [1000.0 + i % 37 for i in range(400)]
    first_test_hour = 168 + 166
    perturbed_values = base_values[:first_test_hour] + [
        value * (-50) ** (i % 3)
        for i, value in enumerate(base_values[first_test_hour:])
    ]
    train_df = build_leakage_free_training_set(
        load(
            spark,
            make_series("calm", base_values) + make_series("wild", perturbed_values),
        )
    ).filter("split = 'train'")
    duplicate_counts_df = (
        train_df.groupBy(train_df.drop("region").columns)
        .count()
        .groupBy("count")
        .count()
    )
    assert collect_rows(duplicate_counts_df.toDF("copies", "n_hours")) == [
        (2, 166 - 24)
    ]


def test_extra_numeric_columns_are_selected_as_features(spark):
    base_ddl = ", ".join(f"{name} double" for name in reversed(BASE_FEATURES))
    extra_ddl = "wind double, `pm2.5` int, note string, load_mw double, target_mw double, horizon_hours int"
    assert feature_columns(make_df(spark, [], f"{extra_ddl}, {base_ddl}")) == [
        *BASE_FEATURES,
        "pm2.5",
        "wind",
    ]


def test_percentage_error_denominator_floor_applies_to_metrics_but_not_marts(spark):
    pairs = [
        (0.0, 1.0),
        (0.2, 0.1),
        (10.0, 8.0),
        (1000.0, 900.0),
        (NAN, 1.0),
        (1.0, None),
    ]
    forecasts_df = make_df(
        spark,
        [make_forecast("R", hour, *pair) for hour, pair in enumerate(pairs)],
        "forecast_log",
    )
    [scores] = collect_rows(
        error_metrics(forecasts_df, ["region"]), "n_pairs", *METRICS
    )
    assert scores == pytest.approx(
        (4, 25.775, 50.012523, 2.5775, 2.786579, 10.205900, 70.6)
    )
    assert collect_rows(daily_quality(forecasts_df), "mape") == [
        (pytest.approx(26.666667),)
    ]


def test_champion_is_model_on_tie_and_baseline_on_missing_score(spark):
    runs = {
        "tie": (9.0, 11.0),
        "worse": (8.0, 11.0),
        "no model": (None, 11.0),
        "no baseline": (10.0, NAN),
    }
    forecasts_df = make_df(
        spark,
        [make_forecast(region, 0, 10.0, *values) for region, values in runs.items()],
        "forecast_log",
    )
    model_champion_regions = collect_rows(
        run_champions(forecasts_df, ["region"]).filter(
            "champion = 'hist_gradient_boosting'"
        ),
        "region",
    )
    assert model_champion_regions == [("tie",)]


def test_risk_level_thresholds_are_exclusive(spark):
    expected_levels = {
        (100.0, 105.0): "LOW",
        (100.0, 105.1): "MEDIUM",
        (100.0, 90.0): "MEDIUM",
        (100.0, 110.1): "HIGH",
    }
    expected_levels |= {(0.0, 5.0): "LOW", (-100.0, 50.0): "LOW", (None, 1.0): "LOW"}
    forecasts_df = make_df(
        spark,
        [make_forecast("R", 0, *pair) for pair in expected_levels],
        "forecast_log",
    )
    assert collect_rows(with_errors(forecasts_df), "risk_level") == [
        (level,) for level in expected_levels.values()
    ]
