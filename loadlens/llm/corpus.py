"""Helpers for preparing operator input columns and passing other columns through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_count, struct

from loadlens.execution import spread

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Text processing is expensive per byte, so this much input justifies a dedicated core.
_BYTES_PER_CORE = 4 * 2**20


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls as empty strings, in enough partitions to use every core."""
    return spread(
        docs.selectExpr(
            "bigint(doc_id) as doc_id", "coalesce(string(text), '') as text"
        ),
        _BYTES_PER_CORE,
    )


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct to avoid name collisions between input and temporary columns."""
    return spread(docs, _BYTES_PER_CORE).select(struct("*").alias("row"))


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")
