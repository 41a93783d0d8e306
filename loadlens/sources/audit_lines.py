"""Parsing of the JSON Lines audit log of previous job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, to_json, try_variant_get, unhex

from loadlens.execution import spread
from loadlens.functions.columns import with_columns_no_pushdown
from loadlens.functions.documents import json_string, with_json_object
from loadlens.functions.times import parse_timestamp

_IS_VALID = "job_name is not null and status is not null and run_ts_utc is not null"


def decode_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line and add its audit record fields as columns. ``detail`` remains a JSON string."""
    return with_columns_no_pushdown(
        with_json_object(spread(lines_df), "line_text"),
        job_name=json_string("document", "$.job_name"),
        status=json_string("document", "$.status"),
        run_ts_utc=parse_timestamp(
            try_variant_get("document", "$.run_ts_utc", "string")
        ),
        region=json_string("document", "$.detail.region"),
        n_warnings=expr(
            "coalesce(array_size(try_variant_get(document, '$.detail.warnings', 'array<variant>')), 0)"
        ),
        detail=to_json(try_variant_get("document", "$.detail", "variant")),
    ).drop("document")


def get_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the lines that are well-formed JSON objects with a job name, a status and a valid run timestamp."""
    return decoded_df.filter(_IS_VALID)


def get_invalid_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation."""
    return decoded_df.filter(f"not ({_IS_VALID})").select("line_id", "line_text")


def deduplicate_runs(records_df: DataFrame) -> DataFrame:
    """Deduplicate run outcomes by line text, using a hash to avoid shuffling the full text."""
    digest = unhex(sha2("line_text", 256)).alias("digest")
    return (
        records_df.select(digest, "job_name", "status", "run_ts_utc", "n_warnings")
        .distinct()
        .drop("digest")
    )
