"""The model registry: saved models, their holdout predictions, and a JSON entry per run, region and horizon.

The registry is append-only. A training run writes its entries last, to a separate directory that readers ignore
until it is complete, so an interrupted run leaves the registry unchanged.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from loadlens.errors import MissingInputError
from loadlens.operators.metrics import METRICS
from loadlens.operators.publishing import get_latest_runs
from loadlens.sources.landing import SCHEMAS
from loadlens.storage import files
from loadlens.storage.lake import Lake

_METRICS_TYPE = "struct<{}>".format(
    ", ".join(f"{metric}: double" for metric in METRICS)
)

ENTRY_SCHEMA = (
    f"{SCHEMAS['model_runs']}, n_train bigint, n_test bigint, metrics {_METRICS_TYPE}, baseline_metrics {_METRICS_TYPE},"
    f" segment_metrics struct<peak: {_METRICS_TYPE}, offpeak: {_METRICS_TYPE}>, champion string, n_rounds int,"
    " top_drivers array<struct<feature: string, importance: double>>,"
    " data_snapshot struct<source_path: string, row_count: bigint, min_timestamp: timestamp, max_timestamp: timestamp>"
)


def new_version(horizon_hours: int, created_at: datetime) -> str:
    """Generate a model version of the form ``h<horizon>-<yyyyMMddHHmmss>-<8 hex digits>``."""
    return f"h{horizon_hours}-{created_at:%Y%m%d%H%M%S}-{secrets.token_hex(4)}"


def get_model_versions(entries: DataFrame) -> list[str]:
    """Return the distinct model versions. Regions share models, so there is one per training run and horizon."""
    return [
        row.model_version
        for row in entries.select("model_version").distinct().collect()
    ]


def scorecard(entries: DataFrame) -> DataFrame:
    """Unpivot each entry into four rows of metrics: model, baseline, and the model in peak and off-peak hours."""
    metrics_by_subject = expr(
        "map('model', metrics, 'baseline', baseline_metrics,"
        " 'peak', segment_metrics.peak, 'offpeak', segment_metrics.offpeak)"
    )
    unpivoted = entries.select(
        "region",
        "horizon_hours",
        explode(metrics_by_subject).alias("subject", "scores"),
    )
    return unpivoted.select("region", "horizon_hours", "subject", "scores.*")
