"""Helpers for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from loadlens.execution import ensure_shared_dir
from loadlens.storage import files

Batches = Iterator[pa.RecordBatch]

_LIBRARY = __name__.partition(".")[0]
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on every executor, including executors added later."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_module_sources(resources.files(_LIBRARY), _LIBRARY):
            archive.writestr(name, source)
    path = files.make_unique_path(ensure_shared_dir(spark), _LIBRARY) + ".zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute this package to the executors, then apply ``func`` with ``mapInArrow``."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
