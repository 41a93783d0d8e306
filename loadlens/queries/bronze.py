"""Deduplication, revision tracking and incremental updates of the raw readings."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, when

from loadlens.execution import checkpoint, run_concurrently
from loadlens.functions.times import timestamp_literal, utc_date
from loadlens.operators.publishing import filter_valid_forecasts
from loadlens.operators.readings import (
    READING_KEY,
    get_current_readings,
    get_first_readings,
    reconcile_feeds,
    find_revisions,
    filter_valid_readings,
)
from loadlens.operators.sequences import with_row_index
from loadlens.plans import upkeep
from loadlens.plans.bronze import to_bronze_rows, overwrite_load_dates, upsert_load
from loadlens.plans.catalog import store_and_register
from loadlens.queries import AS_OF, LAST_UPDATE
from loadlens.sources.landing import Landing
from loadlens.storage.catalog import partition_spec
from loadlens.storage.contracts import (
    BRONZE_DEMAND,
    BRONZE_LOAD,
    GOLD_FORECASTS,
    SILVER_ORDERED_LOAD,
    TableContract,
)
from loadlens.storage.lake import Lake

RELOAD_OVERLAP = timedelta(days=2)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate load readings by region and timestamp, keeping the first one reported."""
    return get_first_readings(Landing(spark, data_dir).read("load_readings"))


def load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of a load reading by a later pull."""
    return find_revisions(Landing(spark, data_dir).read("load_readings"))


def load_demand_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the coverage and values of the load and demand feeds, per region and day."""
    landing = Landing(spark, data_dir)
    return reconcile_feeds(
        get_current_readings(landing.read("load_readings")),
        get_current_readings(landing.read("demand_readings"), "demand_mw"),
    )


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each region's current readings by timestamp, write them in that order, and read them back."""
    load = get_current_readings(Landing(spark, data_dir).read("load_readings"))
    table = Lake.scratch(spark, "time-order").table(SILVER_ORDERED_LOAD)
    table.overwrite(with_row_index(load, ["region"], ["timestamp_utc"]))
    return table.read()


def bronze_load_upsert(
    spark: SparkSession, data_dir: str, last_update: datetime = LAST_UPDATE
) -> DataFrame:
    """Upsert readings pulled since ``last_update`` into bronze load, and return each row with its merge action."""
    readings = Landing(spark, data_dir).read("load_readings")
    lake = Lake.scratch(spark, "load-upsert")
    was_stored = col("pulled_at_utc") < timestamp_literal(last_update)
    table = lake.table(BRONZE_LOAD)
    updates = readings.filter(~was_stored)
    upsert_load(lake, readings.filter(was_stored))
    matched_df = table.read_partitions_of(updates).join(
        updates.select(*READING_KEY).distinct(), list(READING_KEY), "semi"
    )
    pre_merge_df = checkpoint(
        matched_df.selectExpr(*READING_KEY, "load_mw as previous_mw")
    )
    upsert_load(lake, updates)
    previous_mw = when(was_stored, col("load_mw")).otherwise(col("previous_mw"))
    action = "if(previous_mw is null, 'inserted', if(previous_mw = load_mw, 'unchanged', 'updated'))"
    merged_df = (
        table.read()
        .join(pre_merge_df, list(READING_KEY), "left")
        .withColumn("previous_mw", previous_mw)
    )
    return merged_df.selectExpr(
        *READING_KEY,
        "pulled_at_utc",
        "load_mw",
        "previous_mw",
        f"{action} as merge_action",
    )


def reload_bronze_dates(
    spark: SparkSession, data_dir: str, last_update: datetime = LAST_UPDATE
) -> DataFrame:
    """Reload bronze load from ``last_update - RELOAD_OVERLAP`` onward, and summarize the table per date and region."""
    readings = Landing(spark, data_dir).read("load_readings")
    lake = Lake.scratch(spark, "reload")
    overwrite_load_dates(
        lake, readings.filter(col("pulled_at_utc") < timestamp_literal(last_update))
    )
    overwrite_load_dates(
        lake,
        readings.filter(
            col("timestamp_utc") >= timestamp_literal(last_update - RELOAD_OVERLAP)
        ),
    )
    return (
        lake.table(BRONZE_LOAD)
        .read()
        .groupBy(utc_date("timestamp_utc").alias("reading_date"), "region")
        .agg(count("*").alias("n_readings"), avg("load_mw").alias("mean_load_mw"))
    )


def register_contract_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the load, demand and forecast tables, and summarize their partitions in the catalog."""
    tables = _landing_rows_by_contract(Landing(spark, data_dir))
    store_and_register(Lake.scratch(spark, "catalog"), tables)
    return _catalog_partitions(spark)


def expire_and_compact(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Append two batches split at ``LAST_UPDATE``, run table maintenance, and return the outcome per partition."""
    lake = Lake.scratch(spark, "upkeep")

    def append_batches(contract: TableContract, df: DataFrame) -> None:
        in_first_batch = col(
            "run_ts_utc" if contract is GOLD_FORECASTS else "pulled_at_utc"
        ) < timestamp_literal(LAST_UPDATE)
        for batch in (df.filter(in_first_batch), df.filter(~in_first_batch)):
            lake.table(contract).add_files(batch)

    run_concurrently(
        spark,
        *(
            partial(append_batches, *table)
            for table in _landing_rows_by_contract(Landing(spark, data_dir))
        ),
    )
    upkeep.expire_and_compact(lake, clock=clock)
    join_key = ["table_name", "partition_spec"]
    comparison = lake.read_report("upkeep").join(
        _catalog_partitions(spark), join_key, "left"
    )
    outcome = comparison.selectExpr(
        *join_key,
        "action",
        "rows_before",
        "coalesce(row_count, 0) as rows_after",
        "total_mw",
    )
    return lake.write_report("upkeep_outcome", outcome)


def _landing_rows_by_contract(
    landing: Landing,
) -> list[tuple[TableContract, DataFrame]]:
    return [
        (
            BRONZE_LOAD,
            to_bronze_rows(filter_valid_readings(landing.read("load_readings"))),
        ),
        (
            BRONZE_DEMAND,
            to_bronze_rows(
                filter_valid_readings(landing.read("demand_readings"), "demand_mw")
            ),
        ),
        (GOLD_FORECASTS, filter_valid_forecasts(landing.read("forecast_log"))),
    ]


def _catalog_partitions(spark: SparkSession) -> DataFrame:
    contracts_by_measure = {
        "load_mw": BRONZE_LOAD,
        "demand_mw": BRONZE_DEMAND,
        "prediction_mw": GOLD_FORECASTS,
    }
    return reduce(
        DataFrame.union,
        [
            _partition_summary(spark, contract, name)
            for name, contract in contracts_by_measure.items()
        ],
    )


def _partition_summary(
    spark: SparkSession, contract: TableContract, measure: str
) -> DataFrame:
    aggregates = {
        "row_count": count("*"),
        "n_regions": count_distinct("region"),
        "total_mw": F.sum(measure),
    }
    return (
        spark.table(contract.name)
        .groupBy(*contract.partition_by)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            lit(contract.name).alias("table_name"),
            partition_spec(contract).alias("partition_spec"),
            *aggregates,
        )
    )
