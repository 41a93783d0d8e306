"""Queries over the audit log of past job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators.audit import run_summary, schema_drift
from loadlens.plans.audit import import_audit_lines
from loadlens.sources.audit_lines import (
    decode_lines,
    deduplicate_runs,
    get_valid_records,
)
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import OPS_AUDIT
from loadlens.storage.lake import Lake


def audit_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the audit log lines and return the resulting typed audit table."""
    lake = Lake.scratch(spark, "audit")
    import_audit_lines(Landing(spark, data_dir).read("audit_lines"), lake)
    return lake.table(OPS_AUDIT).read().drop("detail")


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job health per day: runs, failures, and runs with warnings such as a skipped feed."""
    return run_summary(deduplicate_runs(_read_audit_records(spark, data_dir)))


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in which the schema of one of a region's tables changed."""
    return schema_drift(_read_audit_records(spark, data_dir))


def _read_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_records(decode_lines(Landing(spark, data_dir).read("audit_lines")))
