"""Forecasters built on any MLlib regressor, such as gradient-boosted trees."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, Regressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.functions.sql import quoted
from featurecast.operators.forecasters import Forecaster, ForecasterSpec, Losses
from featurecast.operators.linear_forecaster import LinearForecaster, train_in_epochs
from featurecast.operators.split import TRAIN, VAL
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.scratch import materialize

# MLlib's trees cache each partition as one block, and a task reads it several times per pass.
SAMPLES_PER_TASK = 2**17


@dataclass(frozen=True)
class MllibForecaster:
    """A pipeline with one regressor per horizon, each predicting the delta from the latest value.

    Trees cannot fit raw values that span orders of magnitude, but they can learn the deltas.
    If ``base`` is set, they fit that linear model's residuals instead.
    """

    spec: ForecasterSpec
    pipeline: PipelineModel
    n_train: int
    losses: Losses = ()
    base: LinearForecaster | None = None

    def with_forecasts(self, samples: DataFrame, output: str) -> DataFrame:
        """Add an array column with one forecast per horizon."""
        forecasts = ", ".join(
            f"_start[{h}] + _fitted{h}" for h in range(self.spec.horizon)
        )
        return self.pipeline.transform(
            _with_features(samples, self.spec, self.base)
        ).selectExpr(
            *map(quoted, samples.columns), f"array({forecasts}) AS {quoted(output)}"
        )


def train_mllib(
    samples: DataFrame,
    spec: ForecasterSpec,
    estimator: Regressor,
    base: LinearForecaster | None = None,
) -> Forecaster:
    """Fit a copy of ``estimator`` per horizon on the ``train`` split.

    Boosted trees report losses after each tree; other regressors report one epoch. With no
    training samples, return a naive last-value model. Each partition of ``samples`` is one
    training task, so it should contain at most about ``SAMPLES_PER_TASK`` rows.
    """
    label_exprs = [
        f"targets[{h}] - _start[{h}] AS _change{h}" for h in range(spec.horizon)
    ]
    features_df = _with_features(samples, spec, base)
    labeled_df = materialize(
        features_df.selectExpr("split", "_features", *label_exprs), pack=False
    )
    train_df, val_df = (
        labeled_df.filter(f"split = '{split}'") for split in (TRAIN, VAL)
    )
    n_train = train_df.count()
    if not n_train:
        return train_in_epochs(spec, {})

    stages = [
        estimator.copy()
        .setFeaturesCol("_features")
        .setLabelCol(f"_change{h}")
        .setPredictionCol(f"_fitted{h}")
        for h in range(spec.horizon)
    ]
    fit_jobs = [partial(stage.fit, train_df) for stage in stages]
    pipeline = PipelineModel(run_concurrently(samples.sparkSession, *fit_jobs))
    train_losses = _epoch_losses(pipeline, train_df)
    val_losses = (
        [None] * len(train_losses)
        if val_df.isEmpty()
        else _epoch_losses(pipeline, val_df)
    )
    losses = list(zip(train_losses, val_losses, strict=True))
    return MllibForecaster(spec, pipeline, n_train, losses, base)


def _with_features(
    samples: DataFrame, spec: ForecasterSpec, base: LinearForecaster | None
) -> DataFrame:
    """Add baseline forecasts and the feature vector, with target lags as deltas from the latest."""
    if base:
        samples = base.with_forecasts(samples, "_start")
    else:
        samples = samples.selectExpr(
            "*", f"array_repeat({spec.newest}, {spec.horizon}) AS _start"
        )
    value_col, *other_cols = map(quoted, spec.inputs)
    lag_deltas = f"transform(slice({value_col}, 1, {spec.history - 1}), cell -> cell - {spec.newest})"
    feature_exprs = ", ".join([lag_deltas, f"array({spec.newest})", *other_cols])
    return spec.with_inputs(samples).withColumn(
        "_features", array_to_vector(F.expr(f"concat({feature_exprs})"))
    )


def _epoch_losses(pipeline: PipelineModel, df: DataFrame) -> list[float]:
    """Return the mean squared error per epoch, averaged over all horizons."""
    if isinstance(pipeline.stages[0], GBTRegressionModel):
        loss_curves = [
            stage.evaluateEachIteration(df, "squared") for stage in pipeline.stages
        ]
        return [float(np.mean(losses)) for losses in zip(*loss_curves, strict=True)]
    mse_exprs = (
        f"avg(power(_fitted{h} - _change{h}, 2))" for h in range(len(pipeline.stages))
    )
    return [float(np.mean(pipeline.transform(df).selectExpr(*mse_exprs).first()))]
