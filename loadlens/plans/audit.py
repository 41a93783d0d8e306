"""Record job runs in the append-only audit table and import JSON Lines audit logs."""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadlens.execution import cached
from loadlens.functions.times import to_utc_or_now
from loadlens.operators.audit import run_summary, schema_drift
from loadlens.sources.audit_lines import (
    decode_lines,
    get_invalid_lines,
    get_valid_records,
)
from loadlens.storage.contracts import OPS_AUDIT, OPS_AUDIT_QUARANTINE
from loadlens.storage.lake import Lake

Report = dict[str, Any]

ALL_REGIONS = "*"

_log = logging.getLogger(__name__)


@contextmanager
def audited(lake: Lake, job_name: str) -> Iterator[Report]:
    """Yield a report for the job to populate, then append it to the audit table on success or failure."""
    report: Report = {"warnings": []}
    try:
        yield report
    except Exception as error:
        try:
            _append_record(
                lake, job_name, "failed", {**report, "error": format_error(error)}
            )
        except Exception:
            # Don't let a failed audit write mask the job's original exception.
            _log.exception("Could not record the failure of job %s", job_name)
        raise
    _append_record(lake, job_name, "success", report)


def format_error(error: Exception) -> str:
    """Format an exception as one line, without the stack trace that Spark includes in its messages."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


def import_audit_lines(lines: DataFrame, lake: Lake) -> None:
    """Append valid lines that are not yet in the audit table, and quarantine invalid lines."""
    with cached(decode_lines(lines)) as decoded:
        lake.table(OPS_AUDIT).append_new(get_valid_records(decoded))
        lake.table(OPS_AUDIT_QUARANTINE).append_new(get_invalid_lines(decoded))


def write_audit_reports(lake: Lake) -> Report:
    """Write the ``run_summary`` and ``schema_drift`` reports from the audit table and return their totals."""
    records = lake.table(OPS_AUDIT).read()
    daily_summary = lake.write_report("run_summary", run_summary(records))
    totals = daily_summary.agg(
        *(F.sum(name).alias(name) for name in ("n_runs", "n_failed", "n_with_warnings"))
    ).first()
    return {
        **totals.asDict(),
        "n_schema_changes": lake.write_report(
            "schema_drift", schema_drift(records)
        ).count(),
    }


def _append_record(lake: Lake, job_name: str, status: str, report: Report) -> None:
    record = {
        "line_id": secrets.randbits(63),
        "job_name": job_name,
        "status": status,
        "run_ts_utc": to_utc_or_now(),
        "region": ALL_REGIONS,
        "n_warnings": len(report["warnings"]),
        "detail": json.dumps(report),
    }
    record_df = lake.spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in record.items())
    )
    lake.table(OPS_AUDIT).append(record_df)
