"""Merge new pulls into the bronze tables. Shared by the batch and streaming jobs.

Bronze rows carry lineage columns that identify their pull. Merges resolve conflicts from the rows alone, so the
result is the same however the input is ordered, batched or replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, rank

from loadlens.execution import cached, repartition_by_size
from loadlens.operators.groups import deduplicate_by_precedence
from loadlens.operators.readings import (
    READING_KEY,
    filter_valid_readings,
    deduplicate_readings,
    deduplicate_readings_by_date,
)
from loadlens.operators.weather import (
    MAX_MEASURES,
    STATION_KEY,
    find_measures,
    pivot_measures,
    filter_valid_observations,
)
from loadlens.storage.contracts import (
    BRONZE_LOAD,
    BRONZE_WEATHER,
    BRONZE_WEATHER_REPORTS,
    TableContract,
)
from loadlens.storage.lake import Lake

_CELL_KEY = (*STATION_KEY, "measure")


def to_bronze_rows(readings: DataFrame) -> DataFrame:
    """Add the bronze lineage columns, treating each reading as a single-record source."""
    return readings.withColumnRenamed("reading_id", "source_id").withColumn(
        "record_no", lit(1)
    )


def records_to_bronze_rows(records: DataFrame, value_column: str) -> DataFrame:
    """Convert valid payload records to deduplicated bronze rows."""
    return deduplicate_bronze_rows(
        filter_valid_readings(records, value_column).withColumnRenamed(
            "payload_id", "source_id"
        )
    )


def deduplicate_bronze_rows(df: DataFrame) -> DataFrame:
    """Deduplicate by region and timestamp, keeping the first record of the latest pull."""
    return deduplicate_by_precedence(
        df, READING_KEY, expr("struct(pulled_at_utc, ~source_id, ~record_no)")
    )


def merge_readings(lake: Lake, contract: TableContract, df: DataFrame) -> None:
    """Upsert rows, unique by region and timestamp, into bronze load or demand. Older pulls never replace newer ones."""
    lake.table(contract).merge(df, _merge_latest_rows)


def upsert_load(lake: Lake, readings: DataFrame) -> None:
    """Upsert late-arriving and revised load readings into bronze, rewriting only the affected date partitions."""
    readings_by_date = deduplicate_readings_by_date(readings)
    if readings_by_date is None:
        merge_readings(
            lake, BRONZE_LOAD, to_bronze_rows(deduplicate_readings(readings))
        )
    else:
        lake.table(BRONZE_LOAD).filled_as_dealt().merge(
            to_bronze_rows(readings_by_date), _merge_latest_rows
        )


def overwrite_load_dates(lake: Lake, readings: DataFrame) -> None:
    """Overwrite the bronze load partitions for the dates present in ``readings``."""
    lake.table(BRONZE_LOAD).replace_partitions(
        to_bronze_rows(deduplicate_readings(readings))
    )


def build_weather_reports(records: DataFrame) -> DataFrame:
    """Return per-payload sums and counts from the latest pull of each station, timestamp and measure."""
    per_payload = (
        filter_valid_observations(records)
        .groupBy(*_CELL_KEY, "pulled_at_utc", col("payload_id").alias("source_id"))
        .agg(F.sum("value").alias("total"), count("*").alias("n_values"))
    )
    return _filter_latest_pull(per_payload)


def merge_weather(
    lake: Lake, reports: DataFrame, max_measures: int = MAX_MEASURES
) -> DataFrame:
    """Merge the output of ``build_weather_reports`` into bronze and return the wide rows for the affected dates.

    Each value is a mean over one pull, whose payloads may arrive separately or be redelivered. Reports are therefore
    stored per payload, and the wide table's date partitions are recomputed from them.
    """
    table = lake.table(BRONZE_WEATHER_REPORTS)
    with cached(reports):
        table.merge(reports, _merge_weather_reports)
        affected_reports = table.read_partitions_of(reports)
    means_df = affected_reports.groupBy(*_CELL_KEY).agg(
        expr("sum(total) / sum(n_values) as value")
    )
    wide_df = pivot_measures(means_df, find_measures(affected_reports, max_measures))
    lake.table(BRONZE_WEATHER).replace_partitions(wide_df)
    return wide_df


def _merge_latest_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    return deduplicate_bronze_rows(
        repartition_by_size(stored.unionByName(new), *READING_KEY)
    )


def _merge_weather_reports(stored: DataFrame, new: DataFrame) -> DataFrame:
    return _filter_latest_pull(stored.unionByName(new)).dropDuplicates(
        BRONZE_WEATHER_REPORTS.key
    )


def _filter_latest_pull(reports: DataFrame) -> DataFrame:
    # Spark also applies a rank filter before the shuffle, so frequently re-pulled keys don't cause skew.
    recency_rank = rank().over(
        Window.partitionBy(*_CELL_KEY).orderBy(desc("pulled_at_utc"))
    )
    return (
        reports.withColumn("_recency", recency_rank)
        .filter("_recency = 1")
        .drop("_recency")
    )
