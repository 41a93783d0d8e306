"""Learning curves: training and validation error per boosting round, up to early stopping."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

from loadlens.modeling.boosting import Boosting, errors_per_round
from loadlens.modeling.forecaster import encode_examples

_CURVE_SCHEMA = pa.schema(
    {
        "iteration": pa.int32(),
        "train_error": pa.float64(),
        "validation_error": pa.float64(),
        "best_iteration": pa.int32(),
        "stopping_iteration": pa.int32(),
        "stopped_early": pa.bool_(),
        "n_train": pa.int64(),
        "n_validation": pa.int64(),
    }
)


def learning_curve(
    df: DataFrame, features: Sequence[str], boosting: Boosting = Boosting()
) -> DataFrame:
    """Return the errors per boosting round for the same model that ``fit`` trains on ``df``.

    Errors are weighted RMSE, relative to the recent load. If the dataset is too small for a validation split, the
    validation error is null and training runs for all rounds.
    """
    examples = encode_examples(df, features, boosting)
    if examples is None:
        return df.sparkSession.createDataFrame(_CURVE_SCHEMA.empty_table())
    training = examples.training
    validation = examples.validation
    model = boosting.regressor().fit(examples.rows)
    train_errors = errors_per_round(model, training)
    validation_errors = (
        [] if validation is None else errors_per_round(model, validation)
    )
    summary = {
        "best_iteration": (
            validation_errors.index(min(validation_errors)) + 1
            if validation_errors
            else None
        ),
        "stopping_iteration": len(train_errors),
        "stopped_early": len(train_errors) < boosting.trees,
        "n_train": training.count(),
        "n_validation": validation.count() if validation_errors else 0,
    }
    curve = [
        {
            "iteration": iteration,
            "train_error": train_error,
            "validation_error": validation_error,
            **summary,
        }
        for iteration, (train_error, validation_error) in enumerate(
            zip_longest(train_errors, validation_errors), start=1
        )
    ]
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(curve, _CURVE_SCHEMA))
