"""Forecast evaluation metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from featurecast.functions.numeric import EPSILON
from featurecast.functions.sql import aggregate, double, quoted
from featurecast.runtime.frames import create_local_df


def regression_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse`` and ``r2`` per group, skipping null labels and predictions.

    R² uses the group's label mean pooled across horizons as its baseline, and stays finite for
    constant labels. ``extra`` maps names to additional SQL aggregates computed in the same pass.
    """
    error = f"({quoted(prediction)} - {quoted(label)})"
    mse = f"avg({error} * {error})"
    variance = f"var_pop(if({error} IS NULL, NULL, {quoted(label)}))"
    metrics = {
        "n": f"count({error})",
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt({mse})",
        "r2": f"1 - {mse} / ({variance} + {double(EPSILON)})",
    }
    return aggregate(predictions, by, {**metrics, **(extra or {})})


def model_comparison(
    predictions: DataFrame,
    models: Sequence[str],
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``regression_metrics`` per model in one scan, always including all of ``models``."""
    models_df = create_local_df(
        predictions.sparkSession, [(name,) for name in models], "model string"
    )
    combined_df = predictions.unionByName(models_df, allowMissingColumns=True)
    return regression_metrics(combined_df, ["model"], extra=extra)
