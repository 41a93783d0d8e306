"""Test data builders and assertions that ignore row order and compare floats within a tolerance."""

from __future__ import annotations

import itertools
import json
import math
import os
import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadlens.sources.landing import SCHEMAS, Landing

# A Thursday.
START = datetime(2026, 1, 1, tzinfo=timezone.utc)
NAN, INF = math.nan, math.inf
RELATIVE_ERROR, ABSOLUTE_ERROR = 1e-9, 1e-7


def at_hour(hours: float) -> datetime:
    """Return ``START`` offset by the given number of hours."""
    return START + timedelta(hours=hours)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of a landing table."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_to_landing(
    landing: Landing, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Append ``rows`` to a landing table as a new Parquet file."""
    table_dir = Path(landing.path(table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, table_name), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.selectExpr(*columns) if columns else result).toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns)))


def collect_records(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against the landing tables in ``data_dir`` and any additional ``tables``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query result."""
    actual = _sorted(result.toArrow())
    expected = _sorted(run_sql(sql, data_dir))
    assert (actual.column_names, actual.num_rows) == (
        expected.column_names,
        expected.num_rows,
    )
    for name in actual.column_names:
        got, wanted = actual[name], expected[name]
        if pa.types.is_nested(got.type):
            assert _is_close(got.to_pylist(), wanted.to_pylist()), name
        elif pa.types.is_floating(got.type):
            assert got.is_null().equals(wanted.is_null()), name
            np.testing.assert_allclose(
                got.to_numpy(),
                wanted.to_numpy(),
                RELATIVE_ERROR,
                ABSOLUTE_ERROR,
                err_msg=name,
            )
        else:
            assert got.equals(wanted), name


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at_call(
    target_class: type, method_name: str, call_number: int
) -> AbstractContextManager:
    """Return a context manager that patches a method to raise ``SimulatedCrash`` instead of running its nth call."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(target_class, method_name, wrapper)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete a stream's latest commit to simulate a crash after processing a batch but before committing it."""
    last_commit = max(
        checkpoint_dir.glob("*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def get_data_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map each Parquet file under ``directory`` to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def read_json_documents(directory: str) -> list[dict]:
    """Read all documents from the JSON Lines files in ``directory``."""
    return [
        json.loads(line)
        for path in Path(directory).glob("*.json")
        for line in path.read_text().splitlines()
    ]


def _sorted(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in floats_last])


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so that rounded floats only break ties."""
    exact_values = [
        _to_sort_string(value)
        for value in row
        if value is not None and not isinstance(value, float | list | dict)
    ]
    return (
        exact_values,
        [round(value, 5) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _to_sort_string(value: object) -> str:
    return str(value.timestamp() if isinstance(value, datetime) else value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=RELATIVE_ERROR, abs_tol=ABSOLUTE_ERROR)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _is_close(list(got.items()), list(wanted.items()))
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted


def get_sample_data_dir(scale_factor: str) -> Path:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)
