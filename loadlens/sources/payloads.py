"""Decoders for the load, demand and weather feed payloads.

A payload is accepted or rejected as a whole, so each decoder keeps one row per payload and adds two columns:
``reason``, which is null for an accepted payload, and ``records``. Validation itself requires no shuffle.
Use ``explode_accepted_records`` and ``rejected_payloads`` to split the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from loadlens.execution import spread
from loadlens.functions.columns import with_columns_no_pushdown
from loadlens.functions.documents import (
    csv_cell,
    csv_fields,
    csv_index,
    csv_records,
    json_records,
    with_json_object,
)
from loadlens.functions.numbers import parse_decimal
from loadlens.functions.times import parse_timestamp
from loadlens.sources.archives import with_first_csv

# Payload rejection reasons.
UNREADABLE = "unreadable"
NO_CSV = "no_csv"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

# Column names in the load feed's CSV files.
LOAD_TIME_COLUMN = "INTERVALSTARTTIME_GMT"
LOAD_REGION_COLUMN = "TAC_AREA_NAME"
LOAD_VALUE_COLUMN = "MW"

# Candidate JSON keys in the demand feed's records, in order of preference.
DEMAND_TIME_KEYS = ("period", "timestamp")
DEMAND_REGION_KEYS = ("respondent", "region")
DEMAND_VALUE_KEYS = ("value", "demand")


def read_zip_folder(spark: SparkSession, folder: str, default_region: str) -> DataFrame:
    """Read the ZIP files under a folder as load payloads, keyed by path, with modification time as the pull time."""
    archives_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    return archives_df.select(
        xxhash64("path").alias("payload_id"),
        col("modificationTime").alias("pulled_at_utc"),
        lit(default_region).alias("default_region"),
        col("content").alias("body"),
        "path",
    )


def decode_load(payloads: DataFrame) -> DataFrame:
    """Decode zipped CSV files into records of ``timestamp_utc``, ``region`` and ``load_mw``.

    A single invalid timestamp rejects the whole payload, since it suggests that the file is malformed.
    """
    unzipped_df = with_first_csv(
        spread(payloads.select(*_get_id_columns(payloads), "default_region", "body"))
    )
    lines_df = with_columns_no_pushdown(unzipped_df, lines=csv_records("csv_text"))
    header = csv_fields(coalesce(get("lines", 0), lit("")))
    indexed_df = with_columns_no_pushdown(
        lines_df,
        time_index=csv_index(header, LOAD_TIME_COLUMN),
        region_index=csv_index(header, LOAD_REGION_COLUMN),
        value_index=csv_index(header, LOAD_VALUE_COLUMN),
    )

    def parse_record(fields: Column) -> Column:
        raw_timestamp = csv_cell(fields, "time_index")
        region = when(expr("region_index < 0"), col("default_region")).otherwise(
            csv_cell(fields, "region_index")
        )
        return struct(
            parse_timestamp(raw_timestamp).alias("timestamp_utc"),
            region.alias("region"),
            parse_decimal(get(fields, "value_index")).alias("load_mw"),
            isnotnull(raw_timestamp).alias("has_time"),
        )

    reason = (
        when(~col("is_readable"), UNREADABLE)
        .when(isnull("lines"), NO_CSV)
        .when(expr("time_index < 0 or value_index < 0"), MISSING_FIELD)
        .when(_has_invalid_time(), BAD_TIMESTAMP)
    )
    data_rows = transform(expr("slice(lines, 2, size(lines))"), csv_fields)
    return _build_decoded_payloads(
        indexed_df, transform(data_rows, parse_record), reason
    )


def decode_demand(payloads: DataFrame) -> DataFrame:
    """Decode JSON responses into records of ``timestamp_utc``, ``region`` and ``demand_mw``.

    Field names are resolved once per payload, using the first candidate key present in any of its records.
    """
    with_keys_df = with_columns_no_pushdown(
        _with_json_rows(payloads, "$.response.data"),
        time_key=_coalesce_keys(DEMAND_TIME_KEYS),
        region_key=_coalesce_keys(DEMAND_REGION_KEYS),
        value_key=_coalesce_keys(DEMAND_VALUE_KEYS),
    )

    def parse_record(fields: Column) -> Column:
        return struct(
            parse_timestamp(try_element_at(fields, "time_key")).alias("timestamp_utc"),
            nvl2(
                "region_key", try_element_at(fields, "region_key"), "default_region"
            ).alias("region"),
            parse_decimal(try_element_at(fields, "value_key")).alias("demand_mw"),
        )

    is_missing_key = expr("size(rows) > 0 and (time_key is null or value_key is null)")
    reason = when(~col("is_readable"), UNREADABLE).when(is_missing_key, MISSING_FIELD)
    return _build_decoded_payloads(
        with_keys_df, transform("rows", parse_record), reason
    )


def decode_weather(payloads: DataFrame) -> DataFrame:
    """Decode JSON responses into records of ``station_id``, ``timestamp_utc``, ``datatype`` and ``value``."""

    def parse_record(fields: Column) -> Column:
        return struct(
            "station_id",
            parse_timestamp(fields["date"]).alias("timestamp_utc"),
            fields["datatype"].alias("datatype"),
            parse_decimal(fields["value"]).alias("value"),
            isnotnull(fields["date"]).alias("has_time"),
        )

    reason = when(~col("is_readable"), UNREADABLE).when(
        _has_invalid_time(), BAD_TIMESTAMP
    )
    return _build_decoded_payloads(
        _with_json_rows(payloads, "$.results"), transform("rows", parse_record), reason
    )


def explode_accepted_records(decoded_df: DataFrame) -> DataFrame:
    """Explode accepted payloads to one row per record. ``record_no`` is the 1-based position in the payload."""
    records_df = decoded_df.selectExpr(
        "*", "posexplode(if(reason is null, records, null)) as (place, record)"
    )
    return records_df.selectExpr(
        "payload_id", "place + 1 as record_no", "record.*", "pulled_at_utc"
    ).drop("has_time")


def rejected_payloads(decoded_df: DataFrame, feed: str) -> DataFrame:
    """Return the rejected payloads with their ``reason`` and unmodified ``body``."""
    return decoded_df.filter("reason is not null").select(
        lit(feed).alias("feed"), *_get_id_columns(decoded_df), "reason", "body"
    )


def get_payload_time_ranges(decoded_df: DataFrame) -> DataFrame:
    """Return the timestamps, count and time range of each payload's accepted records that have no null fields."""
    field_names = decoded_df.schema["records"].dataType.elementType.names
    is_complete = " and ".join(f"record.{name} is not null" for name in field_names)
    timestamps = expr(
        f"coalesce(filter(if(reason is null, records, null), record -> {is_complete}).timestamp_utc, array())"
    )
    return with_columns_no_pushdown(decoded_df, times=timestamps).selectExpr(
        *(
            "payload_id",
            "pulled_at_utc",
            "reason is not null as is_rejected",
            "times",
            "bigint(size(times)) as n_rows",
        ),
        *("array_min(times) as min_timestamp", "array_max(times) as max_timestamp"),
    )


def _get_id_columns(payloads: DataFrame) -> list[str]:
    """Return the columns that identify a payload. Only payloads read from a folder have a ``path``."""
    return [
        name
        for name in ("payload_id", "pulled_at_utc", "path")
        if name in payloads.columns
    ]


def _with_json_rows(payloads: DataFrame, json_path: str) -> DataFrame:
    parsed_df = with_json_object(spread(payloads), "body")
    return with_columns_no_pushdown(
        parsed_df,
        is_readable=isnotnull("document"),
        rows=json_records("document", json_path),
    )


def _coalesce_keys(keys: tuple[str, ...]) -> Column:
    candidates = [
        when(expr(f"exists(rows, row -> map_contains_key(row, '{key}'))"), key)
        for key in keys
    ]
    return coalesce(*candidates)


def _has_invalid_time() -> Column:
    return expr(
        "exists(records, record -> record.has_time and record.timestamp_utc is null)"
    )


def _build_decoded_payloads(
    payloads: DataFrame, records: Column, reason: Column
) -> DataFrame:
    validated_df = with_columns_no_pushdown(payloads, records=records).withColumn(
        "reason", reason
    )
    rejected_body = expr("if(reason is null, null, binary(body)) as body")
    return validated_df.select(
        *_get_id_columns(payloads), "reason", "records", rejected_body
    )
