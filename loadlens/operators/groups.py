"""Skew-aware grouping, deduplication and join operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, max_by, struct

from loadlens.execution import checkpoint, repartition_by_size, estimate_task_count
from loadlens.functions.columns import quoted

MAX_GROUP_ROWS_PER_TASK = 250_000
MAX_BROADCAST_ROWS = 100_000
MAX_IN_LIST_VALUES = 200

# Expected number of sampled rows for a group of size MAX_GROUP_ROWS_PER_TASK.
_HOT_GROUP_SAMPLE_ROWS = 100


def deduplicate_by_precedence(
    rows: DataFrame, keys: Sequence[str], precedence: Column, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``precedence`` in each group, along with any extra ``aggregates``.

    With map-side partial aggregation, a hot key shuffles only one row per task.
    """
    non_key_columns = struct(
        *(quoted(name) for name in rows.columns if name not in keys)
    )
    deduplicated = rows.groupBy(*keys).agg(
        max_by(non_key_columns, precedence).alias("_best"), *aggregates
    )
    return deduplicated.select("*", "_best.*").drop("_best")


@dataclass(frozen=True)
class HotGroups:
    """Skewed groups that are too large for a single task.

    ``table`` holds each group's keys in ``_group`` (a struct, for null-safe equality) and the number of tasks it
    needs in ``_tasks``. It is small enough to broadcast. ``largest`` is the largest group's estimated row count.
    """

    keys: Sequence[str]
    table: DataFrame
    largest: int

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each group's task count as ``_tasks``, defaulting to 1 for groups that are not hot."""
        labelled = rows.withColumn("_group", struct(*self.keys)).join(
            broadcast(self.table), "_group", "left"
        )
        return labelled.drop("_group").fillna({"_tasks": 1})

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into hot-group rows and the remaining rows."""
        labelled = self.label(rows)
        return labelled.filter("_tasks > 1").drop("_tasks"), labelled.filter(
            "_tasks = 1"
        ).drop("_tasks")


def find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Detect hot groups from a small sample. Triggers a separate Spark job.

    The result only selects between equivalent plans. A group that the sample misses, or that is not among the
    ``MAX_BROADCAST_ROWS`` largest, is still fully processed, just without skew handling.
    """
    sampled_keys = rows.select(struct(*keys).alias("_group")).sample(
        _HOT_GROUP_SAMPLE_ROWS / MAX_GROUP_ROWS_PER_TASK, seed=0
    )
    return _collect_hot_groups(
        sampled_keys.groupBy("_group").agg(
            expr(f"int(ceil(count(*) / {_HOT_GROUP_SAMPLE_ROWS})) as _tasks")
        ),
        keys,
    )


def repartition_for_grouping(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` so each task's aggregation hash table fits in memory, assuming mostly unique keys.

    The aggregation reuses this shuffle, unless a hot group rules out partitioning by key.
    """
    if estimate_task_count(rows) and find_hot_groups(rows, keys):
        return repartition_by_size(rows)
    return repartition_by_size(rows, *keys)


def find_hot_groups_from_counts(
    group_counts: DataFrame, keys: Sequence[str], n_rows: Column
) -> HotGroups | None:
    """Detect hot groups from ``group_counts``, which has one row per group with its size given by ``n_rows``."""
    n_tasks = ceil(n_rows / MAX_GROUP_ROWS_PER_TASK).cast("int")
    return _collect_hot_groups(
        group_counts.select(struct(*keys).alias("_group"), n_tasks.alias("_tasks")),
        keys,
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a narrow ``summary`` that has at most one row per join key.

    The summary is checkpointed and counted, then broadcast if small enough. Otherwise, ``salted_join`` is used.
    """
    summary = checkpoint(summary)
    if summary.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(summary), list(keys), how)
    return salted_join(rows, summary, keys, how)


def filter_by_values(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``rows`` to the values in ``wanted``, which must have a single string or integer column.

    Pushes down an IN list, or a range predicate if there are many values, to enable data skipping on sorted files.
    """
    [column_name] = wanted.columns
    wanted = checkpoint(wanted.dropna().distinct())
    values = [value for (value,) in wanted.take(MAX_IN_LIST_VALUES + 1)]
    if len(values) <= MAX_IN_LIST_VALUES:
        return rows.filter(col(column_name).isin(values))
    rows_in_range = rows.filter(
        col(column_name).between(
            *wanted.agg(F.min(column_name), F.max(column_name)).first()
        )
    )
    return join_summary(rows_in_range, wanted, [column_name], "left_semi")


def salted_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a many-to-one join, salting the hot keys in ``rows``. Right and full outer joins are not supported."""
    hot_groups = find_hot_groups(rows, keys)
    if hot_groups is None:
        return rows.join(summary, list(keys), how)
    # Salt by partition id, because a row hash would send all exact duplicates to the same task.
    salted = hot_groups.label(rows).selectExpr(
        "* except (_tasks)", "spark_partition_id() % _tasks as _salt"
    )
    replicated = hot_groups.label(summary).selectExpr(
        "* except (_tasks)", "explode(sequence(0, _tasks - 1)) as _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _collect_hot_groups(
    task_counts: DataFrame, keys: Sequence[str]
) -> HotGroups | None:
    hot_groups = (
        task_counts.filter("_tasks > 1")
        .orderBy(desc("_tasks"))
        .limit(MAX_BROADCAST_ROWS)
        .toArrow()
    )
    if not hot_groups.num_rows:
        return None
    max_group_rows = hot_groups["_tasks"][0].as_py() * MAX_GROUP_ROWS_PER_TASK
    return HotGroups(
        keys, task_counts.sparkSession.createDataFrame(hot_groups), max_group_rows
    )
