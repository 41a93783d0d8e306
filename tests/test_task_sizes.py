"""Check that large inputs increase task count rather than task size, without changing results."""

from collections import Counter
from pathlib import Path

import pytest

from loadlens import Lake, Landing, execution
from loadlens.operators import groups
from loadlens.operators.readings import READING_KEY, deduplicate_readings
from loadlens.operators.supervised import build_leakage_free_training_set
from loadlens.plans import upkeep
from loadlens.plans.bronze import to_bronze_rows, upsert_load
from loadlens.plans.silver import build_silver, build_silver_rows_from_landing
from loadlens.queries import (
    bronze,
    bronze_sql,
    series_sql,
    streams,
    streams_sql,
    training_sets,
    training_sets_sql,
)
from loadlens.queries.series import get_latest_load
from loadlens.storage.contracts import BRONZE_LOAD, SILVER_FEATURES
from loadlens.storage.table import Table
from tests.feeds import make_series
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at_hour,
    get_data_file_mtimes,
    make_df,
    append_to_landing,
)

NUM_TASKS = 12


@pytest.fixture(autouse=True)
def the_sample_counts_as_large(monkeypatch, lake):
    monkeypatch.setattr(execution, "_INPUT_BYTES_PER_TASK", 1000, raising=False)
    monkeypatch.setattr(execution, "_MAX_TASKS_PER_CORE", 1, raising=False)
    monkeypatch.setattr(execution, "core_count", lambda _: NUM_TASKS)
    monkeypatch.setattr(Lake, "scratch", lambda *_: lake)


@pytest.fixture
def nothing_is_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_feature_build_scales_task_count_after_weather_shuffle_join(
    spark, sample_dir, nothing_is_broadcast
):
    assert (
        build_silver_rows_from_landing(
            Landing(spark, sample_dir)
        ).rdd.getNumPartitions()
        == NUM_TASKS
    )


def test_leakage_free_training_set_scales_task_count(spark, sample_dir):
    assert (
        build_leakage_free_training_set(
            get_latest_load(spark, sample_dir)
        ).rdd.getNumPartitions()
        == NUM_TASKS
    )
    training_df = training_sets.leak_free_training_set(spark, sample_dir)
    assert_matches_sql(training_df, training_sets_sql.SEALED_TRAINING_SET, sample_dir)


def test_deduplication_scales_task_count(spark, sample_dir):
    assert (
        deduplicate_readings(
            Landing(spark, sample_dir).read("load_readings")
        ).rdd.getNumPartitions()
        == NUM_TASKS
    )
    assert_matches_sql(
        bronze.reload_bronze_dates(spark, sample_dir),
        bronze_sql.RELOADED_DATES,
        sample_dir,
    )


def test_skewed_reading_key_is_distributed_across_tasks(landing, monkeypatch):
    monkeypatch.setattr(groups, "MAX_GROUP_ROWS_PER_TASK", 100)
    append_to_landing(
        landing,
        "load_readings",
        [(n, at_hour(n), "R", at_hour(0), float(n)) for n in range(2000)],
    )
    readings_df = landing.read("load_readings")
    assert (
        groups.repartition_for_grouping(readings_df, READING_KEY)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == NUM_TASKS
    )
    assert deduplicate_readings(readings_df).select("load_mw").collect() == [(1999.0,)]


def test_series_repair_and_split_scale_task_count(spark, sample_dir):
    split_df = training_sets.chronological_split(spark, sample_dir)
    assert split_df.rdd.getNumPartitions() == NUM_TASKS
    assert_matches_sql(split_df, training_sets_sql.SPLIT_HOURS, sample_dir)


def test_compaction_deduplicates_and_scales_file_count(spark, lake, monkeypatch):
    monkeypatch.setattr(upkeep, "MIN_ROWS_PER_FILE", 8, raising=False)
    table = lake.table(BRONZE_LOAD)
    bronze_df = to_bronze_rows(
        make_df(spark, make_series("R", [1.0] * 30), "load_readings")
    )
    table.add_files(bronze_df.union(bronze_df))
    upkeep.expire_and_compact(lake, retention_days=0)
    assert_same_rows(table.read().select(bronze_df.columns), bronze_df)
    n_partial_day_files, n_full_day_files = sorted(
        Counter(Path(path).parent for path in get_data_file_mtimes(table.path)).values()
    )
    assert n_partial_day_files == 1 < n_full_day_files <= 3


def test_load_upsert_scales_task_count(spark, sample_dir, lake, monkeypatch):
    assert_matches_sql(
        bronze.bronze_load_upsert(spark, sample_dir),
        bronze_sql.UPSERTED_LOAD,
        sample_dir,
    )
    partition_counts = []
    monkeypatch.setattr(
        Table,
        "rewrite",
        lambda _, df: partition_counts.append(df.rdd.getNumPartitions()),
    )
    upsert_load(lake, Landing(spark, sample_dir).read("load_readings"))
    assert partition_counts == [NUM_TASKS]


def test_large_micro_batch_deduplication_scales_task_count(
    spark, sample_dir, monkeypatch
):
    partition_counts, original_merge = [], Table.merge

    def spy_on_merge(table, df, resolve):
        partition_counts.append(df.rdd.getNumPartitions())
        original_merge(table, df, resolve)

    monkeypatch.setattr(Table, "merge", spy_on_merge)
    assert_matches_sql(
        streams.stream_load_upsert(spark, sample_dir),
        streams_sql.CURRENT_LOAD,
        sample_dir,
    )
    assert partition_counts == [NUM_TASKS]


def test_large_first_batch_write_is_balanced_across_tasks(spark, landing, lake):
    reading_keys = [
        (f"R{region}", at_hour(hour)) for region in range(100) for hour in range(24)
    ]
    append_to_landing(
        landing,
        "load_readings",
        [(n, at_hour(30), *key, float(n)) for n, key in enumerate(reading_keys)],
    )
    assert streams.stream_load_upsert(spark, landing.folder).count() == len(
        reading_keys
    )
    task_id_expr = "regexp_extract(_metadata.file_name, 'part-([0-9]+)') as task"
    task_row_counts = (
        spark.read.parquet(lake.table(BRONZE_LOAD).path)
        .selectExpr(task_id_expr)
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(task_row_counts) == NUM_TASKS
        and max(n_rows for _, n_rows in task_row_counts)
        < 2 * len(reading_keys) / NUM_TASKS
    )


def test_feature_write_tasks_align_with_region_buckets(
    spark, sample_dir, lake, nothing_is_broadcast
):
    lake.split_by_region(SILVER_FEATURES, 5)
    assert_matches_sql(
        streams.stream_silver_refresh(spark, sample_dir),
        series_sql.SILVER_TABLE,
        sample_dir,
    )
    data_files = map(Path, get_data_file_mtimes(lake.table(SILVER_FEATURES).path))
    task_bucket_pairs = {
        (int(path.name.split("-")[1]), path.parent.name) for path in data_files
    }
    assert len(task_bucket_pairs) > 5 and task_bucket_pairs <= {
        (task, f"region_bucket={task % 5}") for task in range(10)
    }


def test_sorting_and_row_numbering_scale_task_count(spark, sample_dir, lake):
    numbered_df = bronze.time_order(spark, sample_dir)
    assert len(get_data_file_mtimes(lake.root)) == NUM_TASKS
    assert_matches_sql(numbered_df, bronze_sql.NUMBERED_READINGS, sample_dir)


def test_revision_detection_scales_task_count(spark, sample_dir):
    revisions_df = bronze.load_revisions(spark, sample_dir)
    assert revisions_df.rdd.getNumPartitions() == NUM_TASKS
    assert_matches_sql(revisions_df, bronze_sql.REVISIONS, sample_dir)
