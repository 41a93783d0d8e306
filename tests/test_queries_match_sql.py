"""Check that each query with a SQL equivalent returns the same rows as that SQL on the sample tables."""

import pytest

from loadlens.queries import (
    accuracy,
    accuracy_sql,
    audit,
    audit_sql,
    bronze,
    bronze_sql,
    ingest,
    ingest_sql,
    marts,
    marts_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    series,
    series_sql,
    streams,
    streams_sql,
    training_sets,
    training_sets_sql,
    weather,
    weather_sql,
)
from tests.support import assert_matches_sql

CASES = [
    (ingest.backfill_load, ingest_sql.BACKFILL_WINDOW_SUMMARY),
    (ingest.demand_json_ingest, ingest_sql.DEMAND_RECORDS),
    (ingest.weather_json_ingest, ingest_sql.WEATHER_RECORDS),
    (ingest.backfill_windows, ingest_sql.BACKFILL_WINDOWS),
    (bronze.dedup_readings, bronze_sql.FIRST_READINGS),
    (bronze.bronze_load_upsert, bronze_sql.UPSERTED_LOAD),
    (bronze.reload_bronze_dates, bronze_sql.RELOADED_DATES),
    (bronze.time_order, bronze_sql.NUMBERED_READINGS),
    (bronze.load_revisions, bronze_sql.REVISIONS),
    (bronze.load_demand_reconciliation, bronze_sql.FEED_RECONCILIATION),
    (bronze.register_contract_tables, bronze_sql.CATALOG_PARTITIONS),
    (bronze.expire_and_compact, bronze_sql.COMPACTED_PARTITIONS),
    (series.build_silver, series_sql.SILVER_TABLE),
    (series.hourly_features, series_sql.HOURLY_FEATURES),
    (series.silver_contract_report, series_sql.SILVER_NULL_RATIOS),
    (series.hourly_resample, series_sql.RESAMPLED_HOURS),
    (series.quantile_bounds, series_sql.OUTLIER_BOUNDS),
    (series.clip_and_fill_load, series_sql.REPAIRED_HOURS),
    (series.load_gap_report, series_sql.OUTAGES),
    (series.calendar_features_local, series_sql.LOCAL_CALENDAR),
    (weather.weather_pivot, weather_sql.STANDARD_WEATHER),
    (weather.weather_pivot_all_measures, weather_sql.MEASURE_COVERAGE),
    (weather.join_weather, weather_sql.HOURS_WITH_WEATHER),
    (weather.join_weather_hour_aligned, weather_sql.HOURS_WITH_MEAN_WEATHER),
    (weather.select_features, weather_sql.FEATURE_AVAILABILITY),
    (weather.silver_all_measures, weather_sql.ALL_WEATHER_FEATURES),
    (training_sets.multi_horizon_supervised, training_sets_sql.LABELLED_HOURS),
    (training_sets.chronological_split, training_sets_sql.SPLIT_HOURS),
    (training_sets.leak_free_training_set, training_sets_sql.SEALED_TRAINING_SET),
    (training_sets.seasonal_naive_backtest, training_sets_sql.BASELINE_ERRORS),
    (
        training_sets.aligned_baseline_backtest,
        training_sets_sql.ALIGNED_BASELINE_ERRORS,
    ),
    (accuracy.forecast_metrics, accuracy_sql.REGION_METRICS),
    (accuracy.segment_metrics, accuracy_sql.SEGMENT_METRICS),
    (accuracy.select_champion, accuracy_sql.RUN_CHAMPIONS),
    (accuracy.champion_history, accuracy_sql.CHAMPION_STREAKS),
    (accuracy.pooled_forecast_metrics, accuracy_sql.POOLED_METRICS),
    (publishing.publish_gold, publishing_sql.PUBLISHED_FORECASTS),
    (publishing.serving_snapshot, publishing_sql.SERVING_DOCUMENTS),
    (publishing.forecast_metrics_daily, publishing_sql.PUBLISHED_METRICS),
    (publishing.top_drivers, publishing_sql.TOP_DRIVERS),
    (publishing.model_registry_export, publishing_sql.CURRENT_MODELS),
    (publishing.gold_history_merge, publishing_sql.MERGED_HISTORY),
    (publishing.gold_track_record, publishing_sql.HISTORICAL_ACCURACY),
    (publishing.settle_forecasts, publishing_sql.FORECASTS_WITH_ACTUALS),
    (publishing.daily_risk_events, publishing_sql.DAILY_RISK_EVENTS),
    (publishing.peak_stress_history, publishing_sql.PEAK_STRESS_HISTORY),
    (marts.build_marts, marts_sql.MART_TESTS),
    (marts.stg_load_weather_hourly, marts_sql.STAGING_VIEW),
    (marts.fct_forecast_quality, marts_sql.QUALITY_MART),
    (marts.fct_grid_risk_windows, marts_sql.RISK_MART),
    (marts.rolling_mape_vs_baseline, marts_sql.MAPE_AGAINST_BASELINE),
    (quality.source_tests, quality_sql.SOURCE_TEST_RESULTS),
    (quality.source_freshness, quality_sql.SERIES_FRESHNESS),
    (quality.check_null_ratios, quality_sql.NULL_RATIOS),
    (quality.check_unique, quality_sql.DUPLICATE_READINGS),
    (quality.table_profile, quality_sql.TABLE_PROFILES),
    (audit.audit_log_table, audit_sql.AUDIT_RECORDS),
    (audit.audit_run_summary, audit_sql.RUN_SUMMARY),
    (audit.audit_schema_drift, audit_sql.SCHEMA_DRIFT),
    (streams.stream_load_upsert, streams_sql.CURRENT_LOAD),
    (streams.stream_silver_refresh, series_sql.SILVER_TABLE),
    (streams.stream_publish_gold, streams_sql.LATEST_FORECASTS),
    (streams.stream_forecast_quality, streams_sql.DAILY_ERRORS_WITH_COUNTS),
    (streams.stream_risk_alerts, streams_sql.RISK_ALERTS),
    (streams.stream_source_freshness, streams_sql.LOAD_FRESHNESS),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)
