"""Helpers for reusing intermediate results and running concurrent jobs, resilient to executor loss."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loadlens.storage import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6
# With less input than this per core, a scan is likely to leave cores idle.
_MIN_SCAN_BYTES_PER_CORE = 32 * 2**20
# About 500,000 readings in Parquet, which take a few hundred megabytes as hash tables or sorted features.
_INPUT_BYTES_PER_TASK = 4 * 2**20
_MIN_SIZED_TASKS = 8
_MAX_TASKS_PER_CORE = 256
# Spark's size estimate defaults to exabytes when an input's size is unknown.
_UNKNOWN_BYTES = 2**50
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Also makes sure that checkpoints have a place to go. Only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="loadlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write within the context.

    Otherwise, Spark keeps the files on executor disks until the plan is garbage collected.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in the shared directory for the duration of the context.

    Use for expensive results that are read repeatedly. Unlike a cache, this survives executor loss and keeps
    downstream query plans small.
    """
    spark = rows.sparkSession
    with files.working_folder(spark, ensure_shared_dir(spark), "staged") as path:
        rows.write.parquet(path, partitionBy=list(partition_by))
        yield spark.read.schema(rows.schema).parquet(path)


def stage_if(condition: bool, rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Stage ``rows`` if ``condition`` is true.

    Use before an overwrite so that a failed computation leaves the existing output intact.
    """
    return staged(rows) if condition else nullcontext(rows)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` in bytes. Inputs of unknown size are treated as very large."""
    return sum(_input_sizes(rows))


def known_input_bytes(rows: DataFrame) -> int | None:
    """Return ``estimate_input_bytes(rows)``, or None if any input's size is unknown."""
    return size if (size := estimate_input_bytes(rows)) < _UNKNOWN_BYTES else None


def _input_sizes(rows: DataFrame) -> list[int]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    ]


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate the task count needed for each partition to fit in memory. Return None if Spark's default suffices.

    Spark sizes tasks by compressed bytes, but readings are about 30 times larger in a hash table or a sort.
    """
    sizes = [] if rows.isStreaming else _input_sizes(rows)
    tasks = math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_BYTES) / _INPUT_BYTES_PER_TASK
    )
    cores = core_count(rows.sparkSession)
    return (
        cores * min(math.ceil(tasks / cores), _MAX_TASKS_PER_CORE)
        if tasks >= _MIN_SIZED_TASKS
        else None
    )


def repartition_by_size(
    rows: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition large inputs by ``keys``, or round-robin if no keys are given.

    ``tasks`` defaults to ``estimate_task_count(rows)``. Grouping by the same keys needs no additional shuffle.
    """
    tasks = tasks or estimate_task_count(rows)
    return rows.repartition(tasks, *keys) if tasks else rows


def spread(
    rows: DataFrame, bytes_per_core: int = _MIN_SCAN_BYTES_PER_CORE
) -> DataFrame:
    """Repartition small inputs across all cores for expensive processing. The scan already splits large inputs."""
    cores = core_count(rows.sparkSession)
    return (
        rows.repartition(cores)
        if estimate_input_bytes(rows) < cores * bytes_per_core
        else rows
    )


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run the Spark jobs of each ``work(item)`` concurrently. Wait for all of them before raising the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(work), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently."""
    map_concurrently(spark, lambda step: step(), steps)
