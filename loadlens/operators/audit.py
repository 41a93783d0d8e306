"""Reports on the audit records of past job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_parse_json,
)

from loadlens.execution import checkpoint
from loadlens.functions.columns import with_columns_no_pushdown
from loadlens.functions.documents import json_string
from loadlens.functions.times import utc_date
from loadlens.operators.groups import find_hot_groups
from loadlens.operators.sequences import with_previous_values

HASHED_LAYERS = ("load", "demand", "weather", "silver")


def run_summary(records: DataFrame) -> DataFrame:
    """Count runs, failures and runs with warnings per job and UTC day. Any status other than success is a failure."""
    return (
        records.selectExpr("*", "status rlike '(?i)^success\\\\z' as succeeded")
        .groupBy("job_name", utc_date("run_ts_utc").alias("run_date"))
        .agg(
            expr("count(*) as n_runs"),
            expr("count_if(not succeeded) as n_failed"),
            expr("count_if(n_warnings > 0) as n_with_warnings"),
            expr("max(run_ts_utc) filter (where succeeded) as last_success_utc"),
        )
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Return the records whose schema hash differs from the previous one for the same region and layer."""
    hashes_by_layer = map_from_arrays(
        lit(list(HASHED_LAYERS)),
        array(
            *(
                json_string("_detail", f"$.{layer}_schema_hash")
                for layer in HASHED_LAYERS
            )
        ),
    )
    # Checkpoint so the log is parsed only once, even though the hashes are read multiple times.
    schema_hashes = checkpoint(
        with_columns_no_pushdown(
            records.filter("region is not null"), _detail=try_parse_json("detail")
        )
        .select(
            "line_id",
            "region",
            "run_ts_utc",
            explode(hashes_by_layer).alias("layer", "schema_hash"),
        )
        .filter("schema_hash is not null")
    )
    keys = ["region", "layer"]
    order_by = ["run_ts_utc", "line_id"]
    return (
        with_previous_values(
            schema_hashes,
            keys,
            order_by,
            {"previous_hash": "schema_hash"},
            find_hot_groups(schema_hashes, keys),
        )
        .filter("schema_hash != previous_hash")
        .select(
            "line_id", "layer", "region", "run_ts_utc", "previous_hash", "schema_hash"
        )
    )
