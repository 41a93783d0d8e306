"""Forecast accuracy metrics with floored denominators, and champion selection between model and baseline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from loadlens.functions.columns import ColumnLike
from loadlens.functions.numbers import finite_or_null, is_finite
from loadlens.functions.times import utc_date
from loadlens.operators.groups import join_summary
from loadlens.operators.quantiles import Quantile, with_quantiles
from loadlens.operators.sequences import find_streaks
from loadlens.operators.series import SKETCH_ACCURACY
from loadlens.operators.supervised import REGION_HORIZON

# Registry names of the model and the baseline.
MODEL_NAME = "hist_gradient_boosting"
BASELINE_NAME = "seasonal_naive_t24"

# Percentage error denominators are floored at the larger of this load and this quantile of a group's absolute targets.
MIN_FLOOR_MW = 1000.0
FLOOR_QUANTILE = 0.05
TAIL_QUANTILE = 0.9
# Relative tolerance for ties between logged scores. Smaller differences come from floating-point summation order.
TIE_TOLERANCE = 1e-9

METRICS = ("mae", "rmse", "mape", "smape", "wmape", "p90_ae")
_FORMULAS = {
    "n_pairs": "count({error})",
    "n_regions": "count(distinct if({error} is null, null, region))",
    "mae": "avg({error})",
    "rmse": "sqrt(avg({error} * {error}))",
    "mape": "100 * avg({error} / greatest({target}, {floor}))",
    "smape": "100 * avg(2 * {error} / greatest({target} + {prediction}, {floor}))",
    "wmape": "100 * sum({error}) / greatest(sum({target}), max({floor}))",
    "p90_ae": "max({tail})",
}

MODEL_ONLY = {"": "prediction_mw"}
MODEL_AND_BASELINE = {"": "prediction_mw", "baseline_": "baseline_prediction_mw"}
SEGMENT_FLAGS = {"peak": 1, "offpeak": 0}


def error_metrics(
    forecasts: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = ("n_pairs", *METRICS),
    predictions: Mapping[str, ColumnLike] = MODEL_ONLY,
    *,
    bounded: bool = False,
    min_floor_mw: float = MIN_FLOOR_MW,
) -> DataFrame:
    """Compute error metrics against ``target_mw`` per group. Groups with no finite target/prediction pair get nulls.

    ``predictions`` maps output column prefixes to prediction columns. All are evaluated in one pass, each with its
    own finite pairs and denominator floor. Percentiles are exact; see ``with_quantiles`` for ``bounded``.
    """
    target = finite_or_null("target_mw")
    input_cols, quantiles, agg_exprs = [], {}, []
    for prefix, prediction_col in predictions.items():
        aliases = {
            part: f"_{prefix}{part}"
            for part in ("target", "prediction", "error", "low", "tail")
        }
        prediction = finite_or_null(prediction_col)
        input_cols += [
            when(isnotnull(prediction), F.abs(target)).alias(aliases["target"]),
            F.abs(prediction).alias(aliases["prediction"]),
            F.abs(target - prediction).alias(aliases["error"]),
        ]
        quantiles[aliases["low"]] = Quantile(aliases["target"], FLOOR_QUANTILE)
        if "p90_ae" in metrics:
            quantiles[aliases["tail"]] = Quantile(aliases["error"], TAIL_QUANTILE)
        floor = f"greatest({aliases['low']}, {min_floor_mw}d)"
        agg_exprs += [
            expr(
                f"{_FORMULAS[metric].format(floor=floor, **aliases)} as {prefix}{metric}"
            )
            for metric in metrics
        ]
    pairs = forecasts.select(
        *dict.fromkeys([*keys, "region"] if "n_regions" in metrics else keys),
        *input_cols,
    )
    return (
        with_quantiles(pairs, keys, quantiles, bounded=bounded)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def segment_predictions() -> dict[str, Column]:
    """Return a ``predictions`` mapping for ``error_metrics`` that evaluates peak and off-peak hours separately."""
    return {
        f"{name}_": expr(f"if(is_peak_hour = {flag}, prediction_mw, null)")
        for name, flag in SEGMENT_FLAGS.items()
    }


def metrics_struct(prefix: str, metrics: Sequence[str] = METRICS) -> Column:
    """Pack the metric columns with the given prefix into a struct."""
    return expr(
        "struct({})".format(
            ", ".join(f"{prefix}{metric} as {metric}" for metric in metrics)
        )
    )


def segment_metrics(
    forecasts: DataFrame, keys: Sequence[str] = REGION_HORIZON
) -> DataFrame:
    """Return a ``peak`` and an ``offpeak`` metrics row per group, even if a segment is empty."""
    metrics = ("n_pairs", *METRICS)
    segments = map_from_arrays(
        lit(list(SEGMENT_FLAGS)),
        array(*(metrics_struct(f"{name}_", metrics) for name in SEGMENT_FLAGS)),
    )
    scores = error_metrics(forecasts, keys, metrics, segment_predictions())
    return scores.select(*keys, explode(segments).alias("segment", "scores")).select(
        *keys, "segment", "scores.*"
    )


def estimate_error_metrics(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE and MAPE per group with approximate percentiles. Input rows are scanned twice but not shuffled."""
    pairs = forecasts.filter(
        is_finite("target_mw") & is_finite("prediction_mw")
    ).selectExpr(
        *keys, "abs(target_mw) as target", "abs(target_mw - prediction_mw) as error"
    )
    approx_quantiles = pairs.groupBy(*keys).agg(
        percentile_approx("error", TAIL_QUANTILE, SKETCH_ACCURACY).alias("p90_ae"),
        percentile_approx("target", FLOOR_QUANTILE, SKETCH_ACCURACY).alias(
            "p05_abs_target"
        ),
    )
    return (
        join_summary(pairs, approx_quantiles, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_pairs"),
            avg("error").alias("mae"),
            F.max("p90_ae").alias("p90_ae"),
            F.max("p05_abs_target").alias("p05_abs_target"),
            expr(
                f"100 * avg(error / greatest(target, {MIN_FLOOR_MW}d, p05_abs_target)) as mape"
            ),
        )
    )


def select_champion(tolerance: float = 0.0) -> Column:
    """Select the model unless ``mape`` exceeds ``baseline_mape`` by more than the relative ``tolerance``.

    Falls back to the baseline if either metric is null.
    """
    model_wins = expr(
        f"mape - baseline_mape <= {tolerance}d * greatest(mape, baseline_mape)"
    )
    return when(model_wins, MODEL_NAME).otherwise(BASELINE_NAME)


def run_champions(forecasts: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Return the model MAPE, baseline MAPE and ``champion`` for each logged run."""
    scores = error_metrics(forecasts, run_keys, ["mape"], MODEL_AND_BASELINE)
    return scores.withColumn("champion", select_champion(TIE_TOLERANCE))


def champion_streaks(forecasts: DataFrame) -> DataFrame:
    """Find streaks of consecutive runs with the same champion for each region and horizon."""
    runs = run_champions(forecasts, [*REGION_HORIZON, "run_ts_utc"])
    return find_streaks(
        runs, REGION_HORIZON, "run_ts_utc", "champion", slice_by=utc_date("run_ts_utc")
    ).selectExpr(
        *REGION_HORIZON,
        "first as first_run_utc",
        "last as last_run_utc",
        "champion",
        "length as n_runs",
    )
