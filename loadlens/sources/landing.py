"""The landing zone where collectors write their raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadlens.errors import MissingInputError
from loadlens.storage import files

_READING_SCHEMA = (
    "reading_id bigint, pulled_at_utc timestamp, region string, timestamp_utc timestamp"
)
_PAYLOAD_SCHEMA = "payload_id bigint, pulled_at_utc timestamp"

SCHEMAS = {
    "load_readings": f"{_READING_SCHEMA}, load_mw double",
    "demand_readings": f"{_READING_SCHEMA}, demand_mw double",
    "weather_observations": "station_id string, timestamp_utc timestamp, datatype string, value double",
    "grid_areas": "region string, station_id string, time_zone string, peak_hours array<int>",
    "forecast_log": (
        "forecast_id bigint, model_version string, run_ts_utc timestamp, region string, timestamp_utc timestamp,"
        " horizon_hours int, target_mw double, prediction_mw double, baseline_prediction_mw double, is_peak_hour int"
    ),
    "model_runs": (
        "model_version string, region string, horizon_hours int, created_at_utc timestamp, model_name string,"
        " commit_hash string, importances array<struct<feature: string, importance: double>>,"
        " artifacts struct<model_path: string, prediction_path: string>"
    ),
    "load_payloads": (
        f"{_PAYLOAD_SCHEMA}, default_region string, window_start_utc timestamp, window_end_utc timestamp, body binary"
    ),
    "demand_payloads": f"{_PAYLOAD_SCHEMA}, default_region string, body string",
    "weather_payloads": f"{_PAYLOAD_SCHEMA}, station_id string, body string",
    "csv_snapshots": "snapshot_id bigint, saved_at_utc timestamp, feed string, body string",
    "backfill_requests": (
        "request_id bigint, requested_at_utc timestamp, region string, lookback_hours int, chunk_days int"
    ),
    "audit_lines": "line_id bigint, line_text string",
}


@dataclass(frozen=True)
class Landing:
    """Landing zone reader. Each table in ``SCHEMAS`` is a file or directory at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def require(self, name: str) -> str:
        """Return the table's path, or raise ``MissingInputError`` if it does not exist."""
        if not self.has(name):
            raise MissingInputError(f"No {name} at {self.path(name)}")
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema, which avoids schema inference from the Parquet footers."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.require(name))

    def read_if_any(self, name: str) -> DataFrame | None:
        """Read an optional table, or return ``None`` if it does not exist."""
        return self.read(name) if self.has(name) else None

    def read_as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for schema validation."""
        return self.spark.read.parquet(self.require(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream that picks up new files as they arrive."""
        self.require(name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source treats a plain path as a directory. Use a glob so that a single file also works.
        return reader.parquet(files.join(self.folder, f"{{{name}.parquet}}"))
