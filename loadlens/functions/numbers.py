"""Parsing and cleaning of numeric feed values. Anything other than a finite number is treated as missing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import greatest, isnotnull, least, lit, nanvl, when

from loadlens.functions.columns import ColumnLike, as_column

# Spark's built-in cast also accepts "12d", "0x1p3" and "NaN", none of which is a valid measurement.
_DECIMAL = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def is_finite(value: ColumnLike) -> Column:
    """Check that ``value`` is neither NaN nor infinite, returning null for null. Supports Parquet filter pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    # x % inf is x for finite x and NaN otherwise. This evaluates ``value`` only once.
    return nanvl(as_column(value) % math.inf, lit(None))


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding whitespace. Return null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def clip(value: ColumnLike, lower: ColumnLike, upper: ColumnLike) -> Column:
    """Clamp ``value`` to the bounds, preserving nulls, which ``least`` and ``greatest`` alone would skip."""
    return when(isnotnull(value), least(greatest(value, lower), upper))
