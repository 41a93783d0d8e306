"""Check that approximate percentiles are within their rank error and all other metrics are exact."""

import math
import statistics

import pytest

from loadlens.queries import accuracy, marts, marts_sql, series
from loadlens.queries.common_sql import valid_readings
from tests.support import assert_matches_sql, collect_records, collect_rows, run_sql


def assert_near_rank(estimate, values, quantile, relative_error=0.001):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((quantile - relative_error) * n), 1)
    max_rank = min(math.ceil((quantile + relative_error) * n), n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_outlier_bounds_are_within_rank_error(spark, sample_dir):
    loads_by_region = dict(
        collect_rows(
            run_sql(
                f"SELECT region, list(load_mw) FROM {valid_readings()} GROUP BY 1",
                sample_dir,
            )
        )
    )
    estimates = collect_rows(series.approx_quantile_bounds(spark, sample_dir))
    assert {region: n for region, n, _, _ in estimates} == {
        region: len(values) for region, values in loads_by_region.items()
    }
    for region, _, lower, upper in estimates:
        assert_near_rank(lower, loads_by_region[region], 0.01)
        assert_near_rank(upper, loads_by_region[region], 0.99)


def test_approx_pooled_metrics_match_reference(spark, sample_dir):
    sql = """
        SELECT timestamp_utc::DATE, horizon_hours, list([abs(target_mw), abs(target_mw - prediction_mw)])
        FROM forecast_log WHERE isfinite(target_mw) AND isfinite(prediction_mw) GROUP BY 1, 2
    """
    pairs = {
        (day, horizon): values
        for day, horizon, values in collect_rows(run_sql(sql, sample_dir))
    }
    for row in collect_records(accuracy.approx_pooled_metrics(spark, sample_dir)):
        targets, errors = zip(*pairs.pop((row["forecast_date"], row["horizon_hours"])))
        assert_near_rank(row["p90_ae"], errors, 0.9)
        assert_near_rank(row["p05_abs_target"], targets, 0.05)
        mape = 100 * statistics.fmean(
            e / max(y, 1000, row["p05_abs_target"]) for y, e in zip(targets, errors)
        )
        assert (row["n_pairs"], row["mae"], row["mape"]) == pytest.approx(
            (len(errors), statistics.fmean(errors), mape)
        )
    assert not pairs


def test_performance_mart_matches_reference_and_is_sorted(spark, sample_dir):
    mart_df = marts.fct_forecast_model_performance(spark, sample_dir)
    assert_matches_sql(
        mart_df.drop("p90_absolute_error"),
        marts_sql.PERFORMANCE_MART_EXACT_COLUMNS,
        sample_dir,
    )

    sql = f"""
        SELECT region, forecast_date, horizon_hours, list(absolute_error) FROM {marts_sql.GRADED_FORECASTS}
        WHERE absolute_error IS NOT NULL GROUP BY 1, 2, 3
    """
    errors = {
        tuple(key): values for *key, values in collect_rows(run_sql(sql, sample_dir))
    }
    daily_rows = collect_rows(
        mart_df, "region", "forecast_date", "horizon_hours", "p90_absolute_error"
    )
    for *key, p90_error in daily_rows:
        if tuple(key) in errors:
            assert_near_rank(p90_error, errors[tuple(key)], 0.9)
        else:
            assert p90_error is None
    sort_keys = [(-day.toordinal(), horizon) for _, day, horizon, _ in daily_rows]
    assert sort_keys == sorted(sort_keys)
