"""Join past forecasts to actual metered load and compare their accuracy with the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, create_map, explode, expr, lit

from loadlens.functions.numbers import finite_or_null, is_finite
from loadlens.functions.times import add_hours, epoch_hour
from loadlens.operators.groups import join_summary
from loadlens.operators.metrics import MODEL_AND_BASELINE, SEGMENT_FLAGS, error_metrics
from loadlens.operators.publishing import FORECAST_KEY, get_latest_forecasts
from loadlens.operators.series import hourly_means, series_spans

_SEGMENTS = {
    "all": "true",
    **{name: f"is_peak_hour = {flag}" for name, flag in SEGMENT_FLAGS.items()},
}


def join_actuals(forecasts: DataFrame, load: DataFrame) -> DataFrame:
    """Join the latest version of each forecast to the mean of the current ``load`` readings for its target hour.

    ``status`` is ``settled`` if that hour has a reading, ``missing`` if it has none but a later hour does, and
    ``pending`` otherwise.
    """
    latest_forecasts = get_latest_forecasts(forecasts).withColumn(
        "valid_ts_utc", add_hours("timestamp_utc", "horizon_hours")
    )
    actuals = hourly_means(load).select(
        "region", epoch_hour("timestamp_utc").alias("hour"), "load_mw"
    )
    joined = latest_forecasts.withColumn("hour", epoch_hour("valid_ts_utc")).join(
        actuals, ["region", "hour"], "left"
    )
    return join_summary(joined, series_spans(load), ["region"]).select(
        *FORECAST_KEY,
        *("valid_ts_utc", "model_version", "prediction_mw"),
        F.col("load_mw").alias("actual_mw"),
        expr(
            "if(load_mw is not null, 'settled', if(last_hour > hour, 'missing', 'pending')) as status"
        ),
        expr("abs(load_mw - prediction_mw) as abs_error"),
        F.abs(F.col("load_mw") - finite_or_null("baseline_prediction_mw")).alias(
            "baseline_abs_error"
        ),
    )


def historical_accuracy(history: DataFrame) -> DataFrame:
    """Compute model and baseline errors per region for peak, off-peak and all hours, on rows with both predictions."""
    segment_flags = create_map(
        *(
            col
            for name, condition in _SEGMENTS.items()
            for col in (lit(name), expr(condition))
        )
    )
    segment_rows = history.select(
        "*", explode(segment_flags).alias("segment", "is_member")
    )
    segment_counts = segment_rows.groupBy("region", "segment").agg(
        count_if("is_member").alias("n_published")
    )
    comparable_rows = segment_rows.filter(
        F.col("is_member") & is_finite("baseline_prediction_mw")
    )
    scores = error_metrics(
        comparable_rows,
        ["region", "segment"],
        ["n_pairs", "mae", "mape"],
        MODEL_AND_BASELINE,
    )
    return segment_counts.join(scores, ["region", "segment"], "left").selectExpr(
        *segment_counts.columns,
        "coalesce(n_pairs, 0) as n_scored",
        "mae",
        "mape",
        "baseline_mae",
        "baseline_mape",
    )
