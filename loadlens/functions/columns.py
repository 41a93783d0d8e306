"""Helpers for referencing columns and avoiding repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a regular column's expression into every filter pushed past it. Wrapping the
    expressions in a generator prevents this.
    """
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
