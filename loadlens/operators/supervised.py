"""Training set construction: future load labels and a chronological train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from loadlens.execution import repartition_by_size
from loadlens.functions.columns import quoted
from loadlens.functions.times import add_hours, hours_between
from loadlens.operators.features import HISTORY_FEATURES, WARM_UP_HOURS, with_features
from loadlens.operators.series import (
    time_ordered_window,
    clip_outliers,
    hourly_means,
    forward_fill_hours,
    full_series_window,
)

DAY_AHEAD = 24
DEFAULT_HORIZONS = (1, DAY_AHEAD)
TRAIN_SHARE = 0.8
SEASON_HOURS = 24

REGION_HORIZON = ("region", "horizon_hours")


def with_targets(
    features: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Return one row per hour and horizon, labelled with the load at ``valid_ts_utc`` as ``target_mw``.

    Rows whose target falls outside the series are dropped. Two naive forecasts are also added:
    ``baseline_prediction_mw`` is the load one day before the forecast origin, and ``aligned_prediction_mw`` is the
    latest load available at the origin with the same hour of day as the target.
    """
    if not horizons or min(horizons) < 1:
        raise ValueError(
            f"Horizons must be positive numbers of hours, not {list(horizons)}"
        )
    window = time_ordered_window()
    labels = [
        struct(
            lit(horizon).alias("horizon_hours"),
            lead("load_mw", horizon).over(window).alias("target_mw"),
            lag("load_mw", SEASON_HOURS).over(window).alias("baseline_prediction_mw"),
            lag("load_mw", -horizon % SEASON_HOURS)
            .over(window)
            .alias("aligned_prediction_mw"),
        )
        for horizon in sorted(set(horizons))
    ]
    return (
        features.withColumn("_labels", array(*labels))
        .selectExpr("* except (_labels)", "inline(_labels)")
        .filter("target_mw is not null")
        .withColumn("valid_ts_utc", add_hours("timestamp_utc", "horizon_hours"))
    )


def filter_complete_rows(
    df: DataFrame, features: Sequence[str] = HISTORY_FEATURES
) -> DataFrame:
    """Drop rows missing any of ``features``. By default weather may be missing, since the models accept that."""
    return df.dropna(subset=[quoted(name) for name in features])


def split_chronologically(
    df: DataFrame, train_share: float = TRAIN_SHARE, gap_rows: int = 0
) -> DataFrame:
    """Add ``split``: per region and horizon, the earliest ``train_share`` of rows is ``train``, the rest ``test``.

    The last ``gap_rows`` training rows are dropped, as is any region and horizon left with no training rows.
    """
    window = Window.partitionBy(*REGION_HORIZON).orderBy("timestamp_utc")
    n_rows = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        df.withColumns(
            {
                "_place": row_number().over(window),
                "_cut": _train_row_count(n_rows, train_share),
            }
        )
        .filter(f"_cut > {gap_rows} and (_place <= _cut - {gap_rows} or _place > _cut)")
        .selectExpr(
            "* except (_place, _cut)", "if(_place <= _cut, 'train', 'test') as split"
        )
    )


def build_training_set(
    features: DataFrame,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Label the rows that have all history features and split them chronologically."""
    return split_chronologically(
        filter_complete_rows(with_targets(features, horizons)), train_share
    )


def holdout_hours(
    series: DataFrame, min_hours: int, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Return the labelled test rows of ``build_training_set``, without features, for series of at least ``min_hours``.

    A series has a row for every hour, so its length alone determines where each horizon's test period starts.
    """
    numbered = series.withColumns(
        {
            "_place": row_number().over(time_ordered_window()),
            "_hours": count("*").over(full_series_window()),
        }
    )
    n_train = _train_row_count(
        expr(f"_hours - {WARM_UP_HOURS} - horizon_hours"), TRAIN_SHARE
    )
    is_holdout = (
        (col("_hours") >= min_hours)
        & (n_train > 0)
        & (col("_place") > WARM_UP_HOURS + n_train)
    )
    return with_targets(numbered, horizons).filter(is_holdout).drop("_place", "_hours")


def unsplittable_regions(
    spans: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Return the regions and horizons that ``build_training_set`` drops, with their ``n_hours`` and ``n_complete``."""
    return (
        spans.select(
            "region",
            explode(lit(sorted(set(horizons)))).alias("horizon_hours"),
            "n_hours",
        )
        .selectExpr(
            "*", f"greatest(n_hours - {WARM_UP_HOURS} - horizon_hours, 0) as n_complete"
        )
        .filter(_train_row_count(col("n_complete"), TRAIN_SHARE) == 0)
    )


def build_leakage_free_training_set(
    load: DataFrame, horizon_hours: int = DAY_AHEAD
) -> DataFrame:
    """Build a training set from current load readings without leaking test data into the training rows.

    Clip bounds are fitted on the hours before the test period, and training rows whose target falls in it are dropped.
    """
    series_window = full_series_window()
    first_ts = F.min("timestamp_utc").over(series_window)
    last_ts = F.max("timestamp_utc").over(series_window)
    n_usable = hours_between(first_ts, last_ts).cast("long") + (
        1 - WARM_UP_HOURS - horizon_hours
    )
    test_start = add_hours(
        first_ts, _train_row_count(n_usable, TRAIN_SHARE) + WARM_UP_HOURS
    )
    hourly = repartition_by_size(hourly_means(load), "region").withColumn(
        "_test_start", test_start
    )
    clipped = clip_outliers(hourly, fit_on=expr("timestamp_utc < _test_start"))
    features = with_features(
        forward_fill_hours(clipped).drop("n_readings", "_test_start", "hours_stale")
    )
    return split_chronologically(
        filter_complete_rows(with_targets(features, [horizon_hours])),
        gap_rows=horizon_hours,
    )


def _train_row_count(n_rows: Column, train_share: float) -> Column:
    if not 0 < train_share < 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_share}"
        )
    return floor(n_rows * lit(Decimal(str(train_share)))).cast("long")
