"""Snapshot job: validate saved CSV extracts and write the valid ones to one typed table per feed."""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import quote

from pyspark.sql import DataFrame

from loadlens.errors import TooManyColumnsError
from loadlens.execution import cached, map_concurrently
from loadlens.sources.snapshots import (
    decode_snapshots,
    refused_snapshots,
    describe_snapshot_columns,
    parse_typed_records,
)
from loadlens.storage.lake import Lake

MAX_COLUMNS = 10_000


def snapshot_table_path(lake: Lake, feed: str) -> str:
    """Return the path of a feed's snapshot table. The feed name is URL-encoded, since it comes from the data."""
    return lake.path("bronze", f"snapshots_{quote(feed, safe='')}")


def store_snapshots(
    snapshots: DataFrame, lake: Lake, *, max_columns: int = MAX_COLUMNS
) -> list[str]:
    """Write each feed's accepted extracts with their merged schema, and return the output paths.

    The ``snapshot_columns`` report describes every extract, and ``refused_snapshots`` lists the rejected ones.
    Raises ``TooManyColumnsError`` if there are more than ``max_columns`` distinct columns.
    """
    with cached(decode_snapshots(snapshots)) as decoded:
        columns = describe_snapshot_columns(decoded)
        lake.write_report("snapshot_columns", columns)
        lake.write_report("refused_snapshots", refused_snapshots(decoded))
        schemas = _feed_schemas(columns, max_columns)

        def write_feed(feed: str) -> None:
            records = parse_typed_records(
                decoded.filter(decoded.feed == feed), schemas[feed]
            )
            records.write.parquet(snapshot_table_path(lake, feed), mode="overwrite")

        map_concurrently(lake.spark, write_feed, schemas)
    return [snapshot_table_path(lake, feed) for feed in schemas]


def _feed_schemas(
    columns: DataFrame, max_columns: int
) -> dict[str, list[tuple[str, str]]]:
    """Return each feed's column names and types, with required columns first."""
    accepted_columns = columns.filter("accepted").selectExpr(
        "feed", "not is_required as is_extra", "column_name", "data_type"
    )
    distinct_columns = (
        accepted_columns.distinct()
        .orderBy(*accepted_columns.columns)
        .take(max_columns + 1)
    )
    if len(distinct_columns) > max_columns:
        raise TooManyColumnsError(
            f"The snapshots have more than {max_columns} distinct columns, too many to store"
        )
    schemas = defaultdict(list)
    for column in distinct_columns:
        schemas[column.feed].append((column.column_name, column.data_type))
    return schemas
