"""Data contracts that define each table's schema, key, partitioning and null ratio limits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, trunc

from loadlens.errors import ContractViolationError
from loadlens.functions.calendar import CALENDAR_FEATURES
from loadlens.functions.columns import quoted
from loadlens.functions.times import utc_date
from loadlens.operators.features import HISTORY_FEATURES
from loadlens.operators.metrics import METRICS
from loadlens.operators.quality import null_ratios

APPEND_ID = "append_id"


@dataclass(frozen=True)
class TableContract:
    """The data contract for the table ``<database>.<table>``.

    ``columns`` are required. An ``open`` table also preserves extra columns. Besides its own columns, a table
    may be partitioned by ``date`` or ``month_start``, both derived from ``time_column``, or by ``region_bucket``.
    Region cardinality is too high to partition by directly, so files are sorted by the key, which starts with region.
    An ``append_only`` table has ``append_id`` as an extra, innermost partition level. A ``splittable`` table can
    be subpartitioned into any number of ``region_buckets`` with ``Lake.split_by_region``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    time_column: str = "timestamp_utc"
    null_limits: Mapping[str, float] = field(default_factory=dict)
    open: bool = False
    append_only: bool = False
    splittable: bool = False
    region_buckets: int = 16

    @property
    def schema(self) -> str:
        """The required columns as DDL."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def never_null(self) -> list[str]:
        """The columns whose null limit is 0."""
        return [name for name, limit in self.null_limits.items() if limit == 0]

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast and reorder columns to match the contract, or raise an error listing all missing required columns."""
        missing_columns = [name for name in self.columns if name not in df.columns]
        if missing_columns:
            raise ContractViolationError(
                f"Rows for {self.name} lack the required columns {', '.join(missing_columns)}"
            )
        cast_exprs = [
            f"cast({name} as {data_type}) as {name}"
            for name, data_type in self.columns.items()
        ]
        extra_columns = [
            quoted(name)
            for name in df.columns
            if self.open and name not in self.columns
        ]
        return df.selectExpr(*cast_exprs, *extra_columns)

    def check(self, df: DataFrame, *, allow_empty: bool = False) -> int:
        """Validate ``df`` and return its row count. Raise on missing required columns or exceeded null limits."""
        df = self.conform(df)
        if not self.null_limits:
            return df.count()
        results = null_ratios(df, self.null_limits).collect()
        row_count = results[0].row_count
        if row_count == 0 and not allow_empty:
            raise ContractViolationError(f"There are no rows for {self.name}")
        violations = [
            f"{r.column_name} {r.null_ratio:.4f} > {r.null_limit}"
            for r in results
            if not r.passed
        ]
        if violations and row_count:
            raise ContractViolationError(
                f"Rows for {self.name} have too many nulls: {', '.join(violations)}"
            )
        return row_count

    def in_buckets(self, num_buckets: int) -> TableContract:
        """Return a copy of the contract with ``num_buckets`` region buckets as the innermost partition level."""
        partition_by = tuple(dict.fromkeys([*self.partition_by, "region_bucket"]))
        return replace(self, partition_by=partition_by, region_buckets=num_buckets)

    def derived_partitions(self) -> dict[str, Column]:
        """Return expressions for the partition columns that are derived rather than declared in the schema."""
        return {
            name: self._derive(name)
            for name in self.partition_by
            if name not in self.columns
        }

    def _derive(self, name: str) -> Column:
        if name == "region_bucket":
            return pmod(F.hash("region"), self.region_buckets)
        date = utc_date(self.time_column)
        return {"date": date, "month_start": trunc(date, "month")}[name]


_SERIES_KEY_COLUMNS = {"region": "string", "timestamp_utc": "timestamp"}
_STATION_KEY_COLUMNS = {"station_id": "string", "timestamp_utc": "timestamp"}
_FORECAST_KEY_COLUMNS = {**_SERIES_KEY_COLUMNS, "horizon_hours": "int"}
_ISSUED_FORECAST_COLUMNS = {
    **_FORECAST_KEY_COLUMNS,
    "model_version": "string",
    "run_ts_utc": "timestamp",
    "forecast_id": "bigint",
    "target_mw": "double",
    "prediction_mw": "double",
    "baseline_prediction_mw": "double",
    "is_peak_hour": "int",
}
_RISK_COLUMNS = {"abs_error": "double", "risk_rank": "int"}
# Lineage columns for bronze tables. ``source_id`` identifies a payload or a single reading.
_PULL_COLUMNS = {"pulled_at_utc": "timestamp", "source_id": "bigint"}

BRONZE_LOAD = TableContract(
    "bronze.load_raw",
    {**_SERIES_KEY_COLUMNS, "load_mw": "double", **_PULL_COLUMNS, "record_no": "int"},
    key=tuple(_SERIES_KEY_COLUMNS),
    partition_by=("date",),
    null_limits={"load_mw": 0.0},
)
BRONZE_DEMAND = TableContract(
    "bronze.demand_raw",
    {**_SERIES_KEY_COLUMNS, "demand_mw": "double", **_PULL_COLUMNS, "record_no": "int"},
    key=tuple(_SERIES_KEY_COLUMNS),
    partition_by=("date",),
    null_limits={"demand_mw": 0.05},
)
BRONZE_WEATHER = TableContract(
    "bronze.weather_raw",
    _STATION_KEY_COLUMNS,
    key=tuple(_STATION_KEY_COLUMNS),
    partition_by=("date",),
    open=True,
)
BRONZE_WEATHER_REPORTS = TableContract(
    "bronze.weather_reports",
    {
        **_STATION_KEY_COLUMNS,
        "measure": "string",
        **_PULL_COLUMNS,
        "total": "double",
        "n_values": "bigint",
    },
    key=(*_STATION_KEY_COLUMNS, "measure", "source_id"),
    partition_by=("date",),
)

SILVER_FEATURES = TableContract(
    "silver.load_weather_hourly",
    {
        **_SERIES_KEY_COLUMNS,
        "load_mw": "double",
        **dict.fromkeys(HISTORY_FEATURES, "double"),
        **dict.fromkeys(CALENDAR_FEATURES, "int"),
    },
    key=tuple(_SERIES_KEY_COLUMNS),
    partition_by=("date",),
    null_limits={"load_mw": 0.0, "lag_24": 0.10, "roll_mean_24": 0.05},
    open=True,
    splittable=True,
)
SILVER_SPANS = TableContract(
    "silver.series_spans",
    {
        "region": "string",
        **dict.fromkeys(("first_hour", "last_hour", "n_hours"), "bigint"),
    },
    key=("region",),
    splittable=True,
)
SILVER_ORDERED_LOAD = TableContract(
    "silver.load_in_time_order",
    {**_SERIES_KEY_COLUMNS, "row_index": "bigint", "load_mw": "double"},
    key=tuple(_SERIES_KEY_COLUMNS),
)
SILVER_TRAINING_SET = TableContract(
    "silver.training_set",
    {
        **SILVER_FEATURES.columns,
        "horizon_hours": "int",
        "valid_ts_utc": "timestamp",
        "target_mw": "double",
    },
    key=tuple(_FORECAST_KEY_COLUMNS),
    partition_by=("horizon_hours",),
)
SILVER_SEALED_TRAINING_SET = TableContract(
    "silver.sealed_training_set",
    {
        **SILVER_TRAINING_SET.columns,
        "split": "string",
        "lower_mw": "double",
        "upper_mw": "double",
    },
    key=tuple(_SERIES_KEY_COLUMNS),
)

GOLD_FORECASTS = TableContract(
    "gold.forecast_hourly",
    _ISSUED_FORECAST_COLUMNS,
    key=tuple(_FORECAST_KEY_COLUMNS),
    partition_by=("date", "horizon_hours"),
    null_limits={"prediction_mw": 0.0},
)
GOLD_LATEST_FORECASTS = TableContract(
    "gold.latest_forecasts",
    {**_ISSUED_FORECAST_COLUMNS, **_RISK_COLUMNS, "peak_stress_index": "double"},
    key=tuple(_FORECAST_KEY_COLUMNS),
    partition_by=("horizon_hours", "region_bucket"),
    null_limits=GOLD_FORECASTS.null_limits,
    splittable=True,
)
GOLD_RISK_EVENTS = TableContract(
    "gold.grid_risk_events",
    {**_ISSUED_FORECAST_COLUMNS, **_RISK_COLUMNS},
    key=tuple(_FORECAST_KEY_COLUMNS),
    partition_by=("horizon_hours",),
)
GOLD_METRICS = TableContract(
    "gold.forecast_metrics_daily",
    {
        "region": "string",
        "run_ts_utc": "timestamp",
        "horizon_hours": "int",
        "model_version": "string",
        "n_pairs": "bigint",
        **dict.fromkeys(METRICS, "double"),
    },
    key=("region", "horizon_hours", "run_ts_utc"),
    partition_by=("date",),
    time_column="run_ts_utc",
)
GOLD_LIVE_FORECASTS = TableContract(
    "gold.live_forecasts",
    {
        **_FORECAST_KEY_COLUMNS,
        "valid_ts_utc": "timestamp",
        "model_version": "string",
        "prediction_mw": "double",
        "baseline_prediction_mw": "double",
    },
    key=tuple(_FORECAST_KEY_COLUMNS),
    partition_by=("date",),
    splittable=True,
)
GOLD_FORWARD_FORECASTS = TableContract(
    "gold.forward_forecasts",
    {
        **GOLD_LIVE_FORECASTS.columns,
        "champion": "string",
        "mape": "double",
        "baseline_mape": "double",
    },
    key=tuple(_FORECAST_KEY_COLUMNS),
    partition_by=("date",),
    null_limits=GOLD_FORECASTS.null_limits,
)
GOLD_SETTLEMENTS = TableContract(
    "gold.settled_forecasts",
    {
        **_FORECAST_KEY_COLUMNS,
        "valid_ts_utc": "timestamp",
        "model_version": "string",
        "prediction_mw": "double",
        "actual_mw": "double",
        "status": "string",
        "abs_error": "double",
        "baseline_abs_error": "double",
    },
    key=tuple(_FORECAST_KEY_COLUMNS),
    partition_by=("date", "horizon_hours"),
)
GOLD_RISK_ALERTS = TableContract(
    "gold.risk_alerts",
    {
        "forecast_id": "bigint",
        **_FORECAST_KEY_COLUMNS,
        "ape": "double",
        "risk_level": "string",
    },
    key=("forecast_id",),
    partition_by=("date",),
    append_only=True,
)
GOLD_DAILY_QUALITY = TableContract(
    "gold.forecast_quality",
    {
        "region": "string",
        "forecast_date": "date",
        "horizon_hours": "int",
        "n_rows": "bigint",
        **dict.fromkeys(("mae", "rmse", "mape"), "double"),
    },
    key=("region", "forecast_date", "horizon_hours"),
    partition_by=("forecast_date",),
)

OPS_AUDIT = TableContract(
    "ops.pipeline_run_audit",
    {
        "line_id": "bigint",
        "job_name": "string",
        "status": "string",
        "run_ts_utc": "timestamp",
        "region": "string",
        "n_warnings": "int",
        "detail": "string",
    },
    key=("line_id",),
    partition_by=("month_start",),
    append_only=True,
    time_column="run_ts_utc",
)
OPS_AUDIT_QUARANTINE = TableContract(
    "ops.audit_quarantine",
    {"line_id": "bigint", "line_text": "string"},
    key=("line_id",),
    append_only=True,
)
OPS_PAYLOAD_QUARANTINE = TableContract(
    "ops.payload_quarantine",
    {
        "feed": "string",
        "payload_id": "bigint",
        "pulled_at_utc": "timestamp",
        "reason": "string",
        "body": "binary",
    },
    key=("feed", "payload_id"),
    partition_by=("feed",),
    append_only=True,
)
_PAYLOAD_KEY_COLUMNS = {"feed": "string", "payload_id": "bigint"}
_PAYLOAD_STATS_COLUMNS = {
    "n_rows": "bigint",
    "min_timestamp": "timestamp",
    "max_timestamp": "timestamp",
}
OPS_PAYLOAD_LEDGER = TableContract(
    "ops.payload_ledger",
    {
        **_PAYLOAD_KEY_COLUMNS,
        "pulled_at_utc": "timestamp",
        "status": "string",
        **_PAYLOAD_STATS_COLUMNS,
        "n_outside": "bigint",
        "n_current": "bigint",
    },
    key=tuple(_PAYLOAD_KEY_COLUMNS),
    partition_by=("feed", "month_start"),
    time_column="pulled_at_utc",
)
OPS_INGESTED_PAYLOADS = TableContract(
    "ops.ingested_payloads",
    {
        **_PAYLOAD_KEY_COLUMNS,
        **_PAYLOAD_STATS_COLUMNS,
        "window_start_utc": "timestamp",
        "window_end_utc": "timestamp",
    },
    key=(*_PAYLOAD_KEY_COLUMNS, "window_start_utc", "window_end_utc"),
    partition_by=("feed",),
    append_only=True,
)
OPS_REGION_SPANS = TableContract(
    "ops.region_spans",
    {
        "region": "string",
        **dict.fromkeys(
            ("first_utc", "last_utc", "first_requested_utc", "last_requested_utc"),
            "timestamp",
        ),
    },
    key=("region",),
)
OPS_FORECAST_QUARANTINE = TableContract(
    "ops.forecast_quarantine",
    _ISSUED_FORECAST_COLUMNS,
    key=("forecast_id",),
    append_only=True,
)
OPS_BACKFILL_CHUNKS = TableContract(
    "ops.backfill_chunks",
    {
        "request_id": "bigint",
        "chunk_index": "int",
        "region": "string",
        "window_start_utc": "timestamp",
        "window_end_utc": "timestamp",
        "n_readings": "bigint",
        "n_empty_hours": "bigint",
        "mean_load_mw": "double",
    },
    key=("request_id", "chunk_index"),
    append_only=True,
)
OPS_LOAD_FRESHNESS = TableContract(
    "ops.load_freshness",
    {
        "region": "string",
        "newest_utc": "timestamp",
        "age_hours": "double",
        "status": "string",
    },
    key=("region",),
)

# The tables that analysts read.
LAYER_TABLES = (
    BRONZE_LOAD,
    BRONZE_DEMAND,
    BRONZE_WEATHER,
    SILVER_FEATURES,
    GOLD_FORECASTS,
    GOLD_LATEST_FORECASTS,
    GOLD_RISK_EVENTS,
    GOLD_METRICS,
    GOLD_FORWARD_FORECASTS,
    GOLD_LIVE_FORECASTS,
    GOLD_SETTLEMENTS,
    GOLD_RISK_ALERTS,
    GOLD_DAILY_QUALITY,
    OPS_AUDIT,
)

# The tables in which streaming jobs rewrite entire regions.
BUCKETABLE_TABLES = (
    SILVER_FEATURES,
    SILVER_SPANS,
    GOLD_LIVE_FORECASTS,
    GOLD_LATEST_FORECASTS,
)
