"""Forecast performance history: published forecasts versus the baseline, and issued forecasts versus actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from loadlens.execution import cached, run_concurrently
from loadlens.operators.groups import join_summary, deduplicate_by_precedence
from loadlens.operators.publishing import (
    FORECAST_KEY,
    RUN_KEY,
    get_run_holdouts,
    build_publication,
    filter_valid_forecasts,
)
from loadlens.operators.settlement import join_actuals
from loadlens.operators.supervised import DAY_AHEAD
from loadlens.plans.audit import Report, audited
from loadlens.storage.contracts import GOLD_FORECASTS, GOLD_SETTLEMENTS
from loadlens.storage.lake import Lake


def rebuild_history(
    runs: DataFrame, forecasts: DataFrame, lake: Lake, *, horizon_hours: int = DAY_AHEAD
) -> Report:
    """Backfill one horizon's gold history from all registered runs, keeping the latest run's row per region and hour.

    The ``run_stress`` report has each run's peak stress index; ``runs_without_predictions`` lists the remaining runs.
    """
    with audited(lake, "rebuild-history") as report:
        runs, history = runs.filter(col("horizon_hours") == horizon_hours), lake.table(
            GOLD_FORECASTS
        )
        with cached(
            build_publication(
                filter_valid_forecasts(get_run_holdouts(runs, forecasts)), keys=RUN_KEY
            )
        ) as published:
            with_created_at = join_summary(
                published, runs.select(*RUN_KEY, "created_at_utc"), RUN_KEY
            )
            run_stress = published.groupBy(*RUN_KEY).agg(
                F.max("peak_stress_index").alias("peak_stress_index")
            )
            runs_without_predictions = runs.select(*RUN_KEY).join(
                run_stress, list(RUN_KEY), "left_anti"
            )
            run_concurrently(
                lake.spark,
                lambda: history.upsert(
                    deduplicate_by_precedence(
                        with_created_at,
                        FORECAST_KEY,
                        struct("created_at_utc", "model_version"),
                    )
                ),
                lambda: report.update(
                    published_runs=lake.write_report("run_stress", run_stress).count()
                ),
                lambda: report.update(
                    silent_runs=lake.write_report(
                        "runs_without_predictions", runs_without_predictions
                    ).count()
                ),
            )
        report["paths"] = [
            history.path,
            *map(lake.report_path, ("run_stress", "runs_without_predictions")),
        ]
    return report


def store_forecast_actuals(forecasts: DataFrame, load: DataFrame, lake: Lake) -> Report:
    """Join logged forecasts to the current ``load`` for their hour and upsert them. Reruns rewrite only changed dates."""
    with audited(lake, "settle") as report, cached(
        join_actuals(forecasts, load)
    ) as settlements:
        table = lake.table(GOLD_SETTLEMENTS)
        table.upsert_changed(settlements)
        report.update(
            forecasts=dict(settlements.groupBy("status").count().collect()),
            paths=[table.path],
        )
    return report
