"""Parsing of saved CSV extracts. Each file has its own header, so columns are resolved by name per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from loadlens.execution import spread
from loadlens.functions.columns import ColumnLike, as_column, with_columns_no_pushdown
from loadlens.functions.documents import csv_cell, csv_fields, csv_index, csv_records
from loadlens.functions.numbers import parse_decimal
from loadlens.functions.times import parse_timestamp
from loadlens.sources.csv_parts import LINES_PER_PART, split_csv_into_parts

MAX_WHOLE_FILE_BYTES = 8 * 2**20

# Required columns per feed. Unlisted feeds only require the timestamp.
REQUIRED_COLUMNS = {
    "load": ("timestamp_utc", "region", "load_mw"),
    "demand": ("timestamp_utc", "region", "demand_mw"),
}
DEFAULT_REQUIRED_COLUMNS = ("timestamp_utc",)

# Types are inferred from column names: exact matches first, then the pattern for doubles, defaulting to string.
COLUMNS_BY_TYPE = {
    "timestamp": ("timestamp_utc", "run_ts_utc"),
    "date": ("date",),
    "int": (
        "horizon_hours",
        "is_peak_hour",
        "is_weekend",
        "hour",
        "day_of_week",
        "month",
    ),
}
DOUBLE_COLUMN_PATTERN = r"(_mw|_error)\z|^(lag_|roll_)"

LOAD_COLUMN_TYPES = (
    ("timestamp_utc", "timestamp"),
    ("region", "string"),
    ("load_mw", "double"),
)

_PARSERS = {
    "timestamp": parse_timestamp,
    "double": parse_decimal,
    "date": lambda text: regexp_extract(text, r"^\d{4}-\d\d-\d\d\z", 0).try_cast(
        "date"
    ),
    "int": lambda text: text.try_cast("int"),
    "string": lambda text: text,
}


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    feed: str,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Read the CSV files under a folder as snapshots of ``feed``, keyed by path.

    A file over ``max_whole_bytes`` is read in parallel and split into multiple rows that decode to the same records.
    """
    options = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
    files_df = spark.read.load(folder, "binaryFile", **options)
    is_large = col("_metadata.file_size") > max_whole_bytes
    extracts_df = files_df.filter(~is_large).selectExpr(
        "path",
        "modificationTime as saved_at_utc",
        "string(content) as body",
        "bigint(null) as records_before",
    )
    if not files_df.filter(is_large).isEmpty():
        lines_df = spark.read.text(folder, lineSep="\n", **options).filter(is_large)
        extracts_df = extracts_df.unionByName(
            split_csv_into_parts(lines_df, lines_per_part)
        )
    return extracts_df.select(
        xxhash64("path").alias("snapshot_id"), lit(feed).alias("feed"), "*"
    )


def decode_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Decode each snapshot or snapshot part into ``header``, data ``lines``, ``required`` and ``missing_columns``."""
    required_columns = lit(list(DEFAULT_REQUIRED_COLUMNS))
    for feed, column_names in REQUIRED_COLUMNS.items():
        required_columns = when(col("feed") == feed, lit(list(column_names))).otherwise(
            required_columns
        )
    lines_df = with_columns_no_pushdown(
        spread(snapshots_df), lines=coalesce(csv_records("body"), array())
    )
    with_header_df = with_columns_no_pushdown(
        lines_df,
        header=coalesce(csv_fields(get("lines", 0)), array()),
        required=required_columns,
    )
    return with_header_df.selectExpr(
        *_get_id_columns(snapshots_df),
        "header",
        "required",
        "array_except(required, header) as missing_columns",
        "slice(lines, 2, size(lines)) as lines",
        (
            "records_before"
            if "records_before" in snapshots_df.columns
            else "int(null) as records_before"
        ),
    )


def refused_snapshots(decoded_df: DataFrame) -> DataFrame:
    """Return the snapshots that are missing required columns, with the full list in ``missing_columns``."""
    return (
        _filter_first_parts(decoded_df)
        .filter("size(missing_columns) > 0")
        .select(*_get_id_columns(decoded_df), "missing_columns")
    )


def infer_type_from_name(column_name: ColumnLike) -> Column:
    """Infer a column's Spark data type from its name."""
    name_col = as_column(column_name)
    exact_matches = [
        when(name_col.isin(*names), data_type)
        for data_type, names in COLUMNS_BY_TYPE.items()
    ]
    return coalesce(
        *exact_matches,
        when(name_col.rlike(DOUBLE_COLUMN_PATTERN), "double"),
        lit("string"),
    )


def describe_snapshot_columns(decoded_df: DataFrame) -> DataFrame:
    """Describe each snapshot's schema, with one row per present or required column."""
    column_names = explode(array_remove(array_union("header", "required"), ""))
    return (
        _filter_first_parts(decoded_df)
        .select("*", column_names.alias("column_name"))
        .select(
            "snapshot_id",
            "feed",
            "column_name",
            expr(
                "int(nullif(array_position(header, column_name), 0)) as column_position"
            ),
            infer_type_from_name("column_name").alias("data_type"),
            expr("array_contains(required, column_name) as is_required"),
            expr("size(missing_columns) = 0 as accepted"),
        )
    )


def parse_typed_records(
    decoded_df: DataFrame, column_types: Sequence[tuple[str, str]]
) -> DataFrame:
    """Parse accepted snapshots into records with the declared columns. Empty, missing and invalid values become null.

    Spark column names are case-insensitive, so colliding names are suffixed with underscores.
    """
    used_names = {"snapshot_id", "record_no"}
    typed_columns = []
    for name, data_type in column_types:
        output_name = name
        while output_name.lower() in used_names:
            output_name += "_"
        used_names.add(output_name.lower())
        typed_columns.append(
            _PARSERS[data_type](csv_cell("fields", csv_index("header", name))).alias(
                output_name
            )
        )
    lines_df = decoded_df.filter("size(missing_columns) = 0").selectExpr(
        "snapshot_id", "header", "records_before", "posexplode(lines) as (place, line)"
    )
    records_df = with_columns_no_pushdown(lines_df, fields=csv_fields("line"))
    return records_df.select(
        "snapshot_id",
        expr("coalesce(records_before, 0) + place + 1 as record_no"),
        *typed_columns,
    )


def _filter_first_parts(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("records_before is null")


def _get_id_columns(snapshots_df: DataFrame) -> list[str]:
    """Return the columns that identify a snapshot. Only snapshots read from a folder have a ``path``."""
    return [
        name for name in ("snapshot_id", "feed", "path") if name in snapshots_df.columns
    ]
