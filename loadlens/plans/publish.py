"""Publish job: build gold tables and serving documents from each region's latest run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from loadlens.execution import cached, run_concurrently
from loadlens.functions.numbers import finite_or_null
from loadlens.functions.times import timestamp_literal, to_utc_or_now
from loadlens.modeling.registry import Registry, get_model_versions
from loadlens.operators.publishing import (
    get_latest_runs,
    holdout_metrics,
    get_run_holdouts,
    get_latest_forecasts,
    build_publication,
    build_serving_documents,
    filter_valid_forecasts,
)
from loadlens.operators.supervised import DAY_AHEAD
from loadlens.plans.audit import Report, audited
from loadlens.sources.landing import Landing
from loadlens.storage.contracts import (
    GOLD_FORECASTS,
    GOLD_LATEST_FORECASTS,
    GOLD_METRICS,
    GOLD_RISK_EVENTS,
    OPS_FORECAST_QUARANTINE,
)
from loadlens.storage.documents import Documents
from loadlens.storage.lake import Lake


def publish_forecasts(
    source: Landing | Lake,
    lake: Lake,
    *,
    clock: datetime | None = None,
    horizon_hours: int = DAY_AHEAD,
) -> Report:
    """Publish one horizon from a landing folder's model runs and forecast log, or from a lake's model registry.

    Only a region's latest run is published; the ``unpublished_regions`` report lists skipped regions with the reason.
    Forecasts and metrics are upserted into their history tables. The latest forecasts, risk events and serving documents
    are overwritten for this horizon. The returned report includes the most stressed region and the output paths.
    """
    with audited(lake, "publish") as report:
        all_runs, forecasts = _read_runs_and_forecasts(source, horizon_hours)
        regions = all_runs.select("region").distinct()
        with (
            cached(get_runs_to_publish(all_runs, horizon_hours)) as runs,
            cached(get_run_holdouts(runs, forecasts)) as holdouts,
            cached(build_publication(filter_valid_forecasts(holdouts))) as published,
        ):
            report.update(
                horizon_hours=horizon_hours,
                forecast_rows=GOLD_FORECASTS.check(published, allow_empty=True),
            )
            if not report["forecast_rows"]:
                report["warnings"].append(
                    f"No region has forecasts for the {horizon_hours}-hour horizon"
                )
            risk_events = published.filter("risk_rank is not null")
            unpublished = _find_unpublished_regions(regions, runs, published)
            run_concurrently(
                lake.spark,
                lambda: lake.table(GOLD_FORECASTS).merge(
                    published, _merge_latest_forecasts
                ),
                lambda: lake.table(GOLD_LATEST_FORECASTS).overwrite(
                    published, horizon_hours=horizon_hours
                ),
                lambda: lake.table(GOLD_RISK_EVENTS).overwrite(
                    risk_events, horizon_hours=horizon_hours
                ),
                lambda: record_metrics(lake, runs, holdouts, to_utc_or_now(clock)),
                lambda: Documents.serving(lake, horizon_hours).overwrite(
                    build_serving_documents(regions, runs, published)
                ),
                lambda: report.update(
                    unpublished_regions=lake.write_report(
                        "unpublished_regions", unpublished
                    ).count()
                ),
                lambda: report.update(_highest_stress(published)),
            )
        tables = map(
            lake.table,
            (GOLD_FORECASTS, GOLD_LATEST_FORECASTS, GOLD_RISK_EVENTS, GOLD_METRICS),
        )
        report["paths"] = [
            *(table.path for table in tables),
            Documents.serving(lake, horizon_hours).path,
        ]
    return report


def get_runs_to_publish(
    all_runs: DataFrame, horizon_hours: int = DAY_AHEAD
) -> DataFrame:
    """Return each region's latest run for the given horizon."""
    return get_latest_runs(all_runs.filter(col("horizon_hours") == horizon_hours))


def record_metrics(
    lake: Lake, runs: DataFrame, holdouts: DataFrame, clock: datetime
) -> None:
    """Upsert each run's holdout metrics into gold, keyed by region, horizon and run timestamp (``clock``)."""
    lake.table(GOLD_METRICS).upsert(
        holdout_metrics(runs, holdouts).withColumn(
            "run_ts_utc", timestamp_literal(clock)
        )
    )


def merge_history(lake: Lake, forecasts: DataFrame) -> None:
    """Merge logged forecasts into the gold history, and quarantine those without a finite prediction."""
    invalid_forecasts = OPS_FORECAST_QUARANTINE.conform(
        forecasts.filter(isnull(finite_or_null("prediction_mw")))
    ).distinct()
    run_concurrently(
        lake.spark,
        lambda: lake.table(GOLD_FORECASTS).merge(
            get_latest_forecasts(forecasts), _merge_latest_forecasts
        ),
        lambda: lake.table(OPS_FORECAST_QUARANTINE).append_new(invalid_forecasts),
    )


def _highest_stress(published: DataFrame) -> Report:
    max_stress = F.max(
        when(isnotnull("peak_stress_index"), struct("peak_stress_index", "region"))
    ).alias("highest")
    summary = published.agg(max_stress).selectExpr(
        "highest.peak_stress_index", "highest.region as most_stressed_region"
    )
    return summary.first().asDict()


def _merge_latest_forecasts(stored: DataFrame, new: DataFrame) -> DataFrame:
    return get_latest_forecasts(stored.unionByName(new))


def _read_runs_and_forecasts(
    source: Landing | Lake, horizon_hours: int
) -> tuple[DataFrame, DataFrame]:
    if isinstance(source, Landing):
        return source.read("model_runs"), source.read("forecast_log")
    registry = Registry(source)
    entries = registry.entries()
    return entries, registry.predictions(
        get_model_versions(get_runs_to_publish(entries, horizon_hours))
    )


def _find_unpublished_regions(
    regions: DataFrame, runs: DataFrame, published: DataFrame
) -> DataFrame:
    return (
        regions.join(published, "region", "left_anti")
        .join(runs.select("region", "model_version"), "region", "left")
        .selectExpr(
            "*",
            "if(model_version is null, 'no_run_for_horizon', 'no_predictions') as reason",
        )
    )
