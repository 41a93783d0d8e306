"""Table maintenance job: expire old partitions, deduplicate rows, and compact small files from hourly writes."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from loadlens.errors import MissingInputError
from loadlens.execution import (
    checkpoint,
    map_concurrently,
    core_count,
    estimate_task_count,
)
from loadlens.functions.times import to_utc_or_now
from loadlens.operators.groups import repartition_for_grouping
from loadlens.plans.audit import Report, audited
from loadlens.storage.catalog import drop_partitions, partition_spec, register_table
from loadlens.storage.contracts import BRONZE_DEMAND, BRONZE_LOAD, GOLD_FORECASTS
from loadlens.storage.lake import Lake
from loadlens.storage.table import Table

DEFAULT_RETENTION_DAYS = 90
SMALL_FILE_BYTES = 4 * 2**20
MIN_ROWS_PER_FILE = 1_000_000

_TABLES = (BRONZE_LOAD, BRONZE_DEMAND, GOLD_FORECASTS)
# The deduplication key is a table's key plus whichever of these columns it has.
_RECORD_ID_COLUMNS = ("source_id", "record_no", "forecast_id")


def expire_and_compact(
    lake: Lake,
    *,
    clock: datetime | None = None,
    retention_days: int = DEFAULT_RETENTION_DAYS,
) -> Report:
    """Expire and compact bronze load, bronze demand and the gold history. The ``upkeep`` report has a row per partition.

    Partitions dated more than ``retention_days`` before ``clock`` are dropped from the catalog; 0 disables expiry. Their
    files are not deleted: the report lists their ``path`` for storage lifecycle rules. Other partitions are rewritten,
    through the table's journal, only if they contain duplicates or multiple small files.
    """
    with audited(lake, "upkeep") as report:
        if retention_days < 0:
            raise ValueError("retention_days must not be negative")
        tables = {
            table.contract.name: table
            for table in map(lake.table, _TABLES)
            if table.exists()
        }
        if not tables:
            raise MissingInputError(f"No tables under {lake.root}")
        cutoff_date = (
            to_utc_or_now(clock).date() - timedelta(days=retention_days)
            if retention_days
            else None
        )
        table_reports = map_concurrently(
            lake.spark,
            lambda name: _expire_and_compact(lake, tables[name], cutoff_date),
            tables,
        )
        partition_report = lake.write_report(
            "upkeep", reduce(DataFrame.union, table_reports.values())
        )
        totals = partition_report.selectExpr(
            "count_if(action = 'expired') as expired",
            "count_if(rewritten) as rewritten",
        )
        report.update(totals.first().asDict())
    return report


def _expire_and_compact(
    lake: Lake, table: Table, cutoff_date: date | None
) -> DataFrame:
    contract = table.contract
    partition_columns = list(table.contract.partition_by)
    dedup_key = [
        *contract.key,
        *(name for name in _RECORD_ID_COLUMNS if name in contract.columns),
    ]
    table.complete_stopped_writes()
    register_table(lake, contract)
    table_df = lake.spark.table(contract.name).select(
        "*", "_metadata.file_path", "_metadata.file_size"
    )
    file_stats = (
        table_df.groupBy(*partition_columns, "file_path", "file_size")
        .count()
        .groupBy(*partition_columns)
        .agg(
            F.sum("count").alias("rows_before"),
            count_if(col("file_size") < SMALL_FILE_BYTES).alias("n_small"),
        )
    )
    # A hash collision only causes an unnecessary partition rewrite; both records are kept.
    key_hashes = table_df.select(
        *partition_columns, xxhash64(*dedup_key).alias("delivery")
    )
    distinct_hashes = repartition_for_grouping(
        key_hashes, key_hashes.columns
    ).distinct()
    distinct_counts = distinct_hashes.groupBy(*partition_columns).agg(
        count("*").alias("n_distinct")
    )
    partitions = checkpoint(
        file_stats.join(distinct_counts, partition_columns)
        .withColumn(
            "action", when(col("date") < lit(cutoff_date), "expired").otherwise("kept")
        )
        .withColumn(
            "rewritten",
            expr("action = 'kept' and (n_small > 1 or n_distinct < rows_before)"),
        )
    )
    partitions_to_compact = partitions.filter("rewritten")
    if not partitions_to_compact.isEmpty():
        table.rewrite_as_dealt(
            _compact_partitions(table, partitions_to_compact, dedup_key)
        )
        lake.spark.catalog.refreshTable(contract.name)
    drop_partitions(lake, contract, partitions.filter("action = 'expired'"))
    return partitions.select(
        lit(contract.name).alias("table_name"),
        partition_spec(contract).alias("partition_spec"),
        *("action", "rows_before", "rewritten"),
        concat(lit(f"{table.path}/"), partition_spec(contract)).alias("path"),
    )


def _compact_partitions(
    table: Table, partitions: DataFrame, dedup_key: list[str]
) -> DataFrame:
    """Return the partitions' deduplicated rows. One shuffle both co-locates duplicates and groups rows by output file."""
    partition_columns = list(table.contract.partition_by)
    df = table.read_partitions(partitions)
    file_counts = partitions.selectExpr(
        *partition_columns, f"greatest(n_distinct div {MIN_ROWS_PER_FILE}, 1) as _files"
    )
    return (
        df.withColumns(table.contract.derived_partitions())
        .join(broadcast(file_counts), partition_columns, "left")
        .withColumn("_file", pmod(xxhash64(*table.contract.key), col("_files")))
        .repartition(
            estimate_task_count(df) or core_count(table.spark),
            *partition_columns,
            "_file",
        )
        .dropDuplicates(list(dict.fromkeys([*partition_columns, "_file", *dedup_key])))
        .select(df.columns)
    )
