"""Test that skew handling for hot keys produces the same results as the standard code path."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from loadlens.operators import groups, quantiles
from loadlens.operators.quantiles import Quantile, with_quantiles
from loadlens.operators.sequences import (
    find_streaks,
    with_previous_values,
    with_row_index,
    with_trailing_columns,
)
from loadlens.queries import (
    accuracy,
    accuracy_sql,
    audit,
    audit_sql,
    publishing,
    publishing_sql,
)
from tests.support import assert_matches_sql, assert_same_rows, make_df, collect_rows


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the skew threshold so that any group with more than 100 rows is treated as hot."""
    for module in (groups, quantiles):
        monkeypatch.setattr(module, "MAX_GROUP_ROWS_PER_TASK", 100)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs shuffle like large ones."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


def test_quantiles_are_exact_for_hot_groups(spark, small_tasks):
    rng = np.random.default_rng(3)
    values_by_key = {
        "spread": rng.lognormal(0, 5, 60_000).tolist(),
        "few values": rng.choice([-1.0, 0.0, 7.5], 5_000).tolist(),
        "one value": [4.0] * 500,
        "split at the rank": [1.0] * 100 + [2.0] * 100,
        None: rng.normal(0, 1, 101).tolist(),
        "mostly null": [None] * 300 + [1.0, 3.0],
        "all null": [None] * 200,
        "small": [5.0, 1.0, 2.0],
    }
    probabilities = [0, 0.05, 0.5, 0.9, 1]
    df = make_df(
        spark,
        [(key, value) for key in values_by_key for value in values_by_key[key]],
        "key string, v double",
    )
    result_df = with_quantiles(
        df.repartition(7),
        ["key"],
        {f"q{i}": Quantile("v", q) for i, q in enumerate(probabilities)},
    )

    expected = []
    for key, group in values_by_key.items():
        non_null_values = [value for value in group if value is not None]
        expected.append(
            (
                key,
                *(
                    np.quantile(non_null_values, probabilities).tolist()
                    if non_null_values
                    else [None] * 5
                ),
                len(group),
            )
        )
    assert_same_rows(result_df.groupBy(result_df.drop("v").columns).count(), expected)


SKEW_AWARE_QUERIES = [
    (accuracy.segment_metrics, accuracy_sql.SEGMENT_METRICS),
    (audit.audit_schema_drift, audit_sql.SCHEMA_DRIFT),
    (publishing.peak_stress_history, publishing_sql.PEAK_STRESS_HISTORY),
    (publishing.forecast_metrics_daily, publishing_sql.PUBLISHED_METRICS),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    SKEW_AWARE_QUERIES,
    ids=[query.__name__ for query, _ in SKEW_AWARE_QUERIES],
)
def test_results_match_sql_with_hot_groups_and_low_broadcast_limit(
    spark, sample_dir, small_tasks, uncoalesced, monkeypatch, query, sql
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 10)
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize("broadcast_limit", [10, 1], ids=["broadcast", "salted"])
def test_join_summary_preserves_row_count_and_spreads_hot_group_across_partitions(
    spark, small_tasks, uncoalesced, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = spark.range(1000, numPartitions=10).selectExpr(
        "greatest(id % 10 - 7, 0) as key"
    )
    joined_df = groups.join_summary(
        df, make_df(spark, [(0, "a"), (1, "b")], "key bigint, label string"), ["key"]
    )
    assert_same_rows(
        joined_df.groupBy("key", "label").count(),
        [(0, "a", 800), (1, "b", 100), (2, None, 100)],
    )
    assert (
        max(
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        )
        < 800
    )


@pytest.fixture(scope="module")
def sequence_rows():
    """Return sorted ``(key, position, value)`` rows, skewed so that one key has most of them."""
    rng = random.Random(5)
    group_sizes = {"hot": 900, "one": 1, "two": 2, "warm": 60}
    return [
        (key, position, rng.choice("aaab"))
        for key, size in group_sizes.items()
        for position in sorted(rng.sample(range(2_000), size))
    ]


@pytest.fixture
def sequence(spark, uncoalesced, sequence_rows):
    return make_df(
        spark, sequence_rows, "key string, position int, value string"
    ).repartition(5)


def test_sampling_distinguishes_skewed_from_uniform_keys(spark):
    df = spark.range(1_200_000).selectExpr(
        "id % 10 as even", "if(id % 3 = 0, null, id) as skewed"
    )
    assert groups.find_hot_groups(df, ["even"]) is None
    hot_df, regular_df = groups.find_hot_groups(df, ["skewed"]).split(df)
    assert (hot_df.count(), regular_df.count()) == (400_000, 800_000)


def test_hot_key_can_include_timestamp_column(spark, small_tasks):
    df = spark.range(300).selectExpr(
        "'R' as region", "timestamp_micros(greatest(id, 200)) as timestamp_utc"
    )
    hot_df, _ = groups.find_hot_groups(df, df.columns).split(df)
    assert hot_df.count() == 201


def group_by_key(rows):
    return [list(group) for _, group in itertools.groupby(rows, lambda row: row[0])]


def test_row_index_is_contiguous_across_slices(sequence, sequence_rows):
    expected = [
        (*row, index)
        for group in group_by_key(sequence_rows)
        for index, row in enumerate(group)
    ]
    assert_same_rows(with_row_index(sequence, ["key"], ["position"]), expected)


def test_lag_values_cross_slice_boundaries(sequence, sequence_rows, small_tasks):
    hot_groups = groups.find_hot_groups(sequence, ["key"])
    assert hot_groups.largest == 900
    expected = [
        (*row, group[index - 1][1] if index else None)
        for group in group_by_key(sequence_rows)
        for index, row in enumerate(group)
    ]
    assert_same_rows(
        with_previous_values(
            sequence, ["key"], ["position"], {"before": "position"}, hot_groups
        ),
        expected,
    )


@pytest.mark.parametrize(
    "reach", [5, 300], ids=["within a slice", "across several slices"]
)
def test_trailing_window_frames_cross_slice_boundaries(
    sequence, sequence_rows, small_tasks, reach
):
    def build_rolling_sum(window):
        return {"total": F.sum("position").over(window.rowsBetween(-reach, 0))}

    expected = [
        (
            *row,
            sum(
                position for _, position, _ in group[max(index - reach, 0) : index + 1]
            ),
        )
        for group in group_by_key(sequence_rows)
        for index, row in enumerate(group)
    ]
    hot_groups = groups.find_hot_groups(sequence, ["key"])
    assert_same_rows(
        with_trailing_columns(
            sequence, ["key"], ["position"], reach, build_rolling_sum, hot_groups
        ),
        expected,
    )


@pytest.mark.parametrize("slice_width", [3, 40])
def test_streaks_merge_across_slices_only_when_adjacent(
    sequence, sequence_rows, slice_width
):
    streaks = [
        list(streak)
        for _, streak in itertools.groupby(sequence_rows, lambda row: (row[0], row[2]))
    ]
    expected = [
        (streak[0][0], streak[0][2], streak[0][1], streak[-1][1], len(streak))
        for streak in streaks
    ]
    assert_same_rows(
        find_streaks(
            sequence, ["key"], "position", "value", expr(f"position div {slice_width}")
        ),
        expected,
    )
