"""Splitting of CSV files that are too large for one row into parts that are each a self-contained CSV file.

Spark reads a file's lines in parallel, but quoted fields can contain newlines, and a task cannot know whether its
first line starts inside quotes. Each chunk of lines (``run``) is therefore evaluated for both starting states, and
only the two resulting flags per chunk are shuffled together to find safe split points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    concat_ws,
    count_if,
    first,
    lit,
    nullifzero,
    sort_array,
    struct,
)

from loadlens.execution import checkpoint, staged
from loadlens.functions.columns import with_columns_no_pushdown
from loadlens.functions.documents import csv_has_unclosed_quote, csv_records

# Use a prime so that records spanning a fixed number of lines don't cross every chunk boundary.
LINES_PER_PART = 9973


def split_csv_into_parts(
    lines_df: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Split a text scan of CSV files into parts with ``path``, ``saved_at_utc``, ``body`` and ``records_before``.

    Each body is the file's header followed by complete records. ``records_before`` is null in a file's first part.
    """
    numbered_df = lines_df.selectExpr(
        "_metadata.file_path as path",
        "_metadata.file_modification_time as saved_at_utc",
        "_metadata.file_block_start as block",
        "monotonically_increasing_id() as line",
        r"value || '\n' as text",
    ).selectExpr("*", f"struct(block, line div {lines_per_part} as place) as run")
    with staged(
        _concat_text_by_group(numbered_df, "run", in_order_of="line")
    ) as chunks_df:
        parts_df = checkpoint(
            _concat_text_by_group(
                chunks_df.join(_assign_parts(chunks_df), ["path", "run"]),
                "part",
                in_order_of="run",
            )
        )
    with_header_df = parts_df.join(
        _get_part_headers_and_offsets(parts_df), ["path", "part"]
    )
    return with_header_df.select(
        "path",
        "saved_at_utc",
        concat_ws("\n", "header", "text").alias("body"),
        "records_before",
    )


def _concat_text_by_group(
    df: DataFrame, group_column: str, in_order_of: str
) -> DataFrame:
    sorted_texts = sort_array(collect_list(struct(in_order_of, "text")))["text"]
    return df.groupBy("path", "saved_at_utc", group_column).agg(
        array_join(sorted_texts, "").alias("text")
    )


def _assign_parts(chunks_df: DataFrame) -> DataFrame:
    """Assign each chunk to a ``part``, starting a new part after every chunk that ends outside quotes.

    A chunk whose final quote state is independent of its starting state resets the tracking. After a reset, each
    chunk flagged as ``opens`` toggles the quote state, so the parity of their running count gives the current state.
    """
    opens_quote = csv_has_unclosed_quote("text")
    resets_state = opens_quote == csv_has_unclosed_quote(concat(lit('"'), "text"))
    return (
        chunks_df.select(
            "path", "run", opens_quote.alias("opens"), resets_state.alias("settles")
        )
        .withColumn(
            "stretch",
            count_if("settles").over(Window.partitionBy("path").orderBy("run")),
        )
        .withColumn(
            "closed",
            count_if("opens").over(Window.partitionBy("path", "stretch").orderBy("run"))
            % 2
            == 0,
        )
        .select(
            "path",
            "run",
            count_if("closed").over(_preceding_rows_window("run")).alias("part"),
        )
    )


def _get_part_headers_and_offsets(parts_df: DataFrame) -> DataFrame:
    """Return each part's ``header`` and ``records_before``. Drop empty parts, but keep one for an empty file."""
    counts_df = with_columns_no_pushdown(
        parts_df, records=csv_records("text")
    ).selectExpr(
        "path", "part", "size(records) as n_records", "get(records, 0) as first_record"
    )
    window_columns = {
        "header": first("first_record", ignorenulls=True).over(
            _preceding_rows_window("part")
        ),
        "records_before": nullifzero(
            F.sum("n_records").over(_preceding_rows_window("part"))
        )
        - 1,
        "in_file": F.sum("n_records").over(Window.partitionBy("path")),
    }
    return counts_df.withColumns(window_columns).filter(
        "n_records > 0 or part = 0 and in_file = 0"
    )


def _preceding_rows_window(order_column: str) -> WindowSpec:
    return (
        Window.partitionBy("path")
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
