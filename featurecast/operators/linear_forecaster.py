"""Linear forecasters trained from a single scan of the samples."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from featurecast.functions.numeric import weighted_sum
from featurecast.functions.sql import double, quoted, with_expressions
from featurecast.operators.forecasters import ForecasterSpec, Losses
from featurecast.operators.least_squares import RowSummary, summarize_rows
from featurecast.operators.split import TRAIN, VAL
from featurecast.runtime.frames import create_local_df

# Ridge penalty for each epoch's update. Strong signals are learned within a few epochs, while
# low-variance input directions, which are prone to overfitting, stay regularized.
STEP_RIDGE = 0.2

# Fractions by which successive attempts move the clip limits toward the training min and max.
CLIP_WIDENING_FACTORS = (1 / 64, 1 / 16, 1 / 4, 1)


@dataclass(frozen=True, eq=False)
class LinearForecaster:
    """``weights`` has a column per horizon: the intercept, then each input's lags, oldest first."""

    spec: ForecasterSpec
    weights: np.ndarray
    n_train: int
    losses: Losses = ()

    def with_forecasts(self, samples: DataFrame, output: str) -> DataFrame:
        """Add an array column with one forecast per horizon."""
        indices = range(self.spec.history)
        feature_exprs = [
            f"{quoted(name)}[{i}]" for name in self.spec.inputs for i in indices
        ]
        formulas = ", ".join(
            self._formula(feature_exprs, h) for h in range(self.spec.horizon)
        )
        # Other models may score the same rows, so preserve the unclipped channel values.
        backup_df = with_expressions(
            samples, {f"_given_{c}": quoted(c) for c in self.spec.limits}
        )
        original_cols = [
            f"{quoted(f'_given_{name}' if name in self.spec.limits else name)} AS {quoted(name)}"
            for name in samples.columns
        ]
        return self.spec.with_inputs(backup_df).selectExpr(
            *original_cols, f"array({formulas}) {quoted(output)}"
        )

    def roll_forward(
        self, histories: DataFrame, steps: int, floor: float = 0
    ) -> DataFrame:
        """Forecast recursively, one row per ``horizon``, feeding back each floored prediction."""
        if len(self.spec.inputs) > 1:
            raise ValueError(
                "Only a forecaster of one channel can continue its own forecasts"
            )
        series_exprs = [
            f"{quoted(self.spec.channels[0])}[{i}]" for i in range(self.spec.history)
        ]
        forecast_df = histories
        for step in range(steps):
            forecast = (
                f"greatest({self._formula(series_exprs[step:], 0)}, {double(floor)})"
            )
            series_exprs.append(f"_ahead{step}")
            forecast_df = with_expressions(forecast_df, {series_exprs[-1]: forecast})
        stack_args = ", ".join(
            f"{h}, {name}" for h, name in enumerate(series_exprs[-steps:], start=1)
        )
        return forecast_df.selectExpr(
            *map(quoted, histories.columns),
            f"stack({steps}, {stack_args}) AS (horizon, prediction)",
        )

    def _formula(self, feature_exprs: Sequence[str], horizon_index: int) -> str:
        intercept, *slopes = self.weights[:, horizon_index]
        return f"({double(intercept)} + {weighted_sum(zip(feature_exprs, slopes, strict=True))})"


def summarize_samples(
    samples: DataFrame, specs: Sequence[ForecasterSpec], by: str = "split"
) -> dict[Any, RowSummary]:
    """Compute the sufficient statistics for fitting ``specs``, grouped by ``by``."""
    widths: dict[str, int] = {}
    for spec in specs:
        samples = spec.with_inputs(samples)
        widths |= dict.fromkeys(spec.inputs, spec.history)
    horizon = max(spec.horizon for spec in specs)
    samples = with_expressions(samples, {"targets": f"slice(targets, 1, {horizon})"})
    return summarize_rows(samples, {**widths, "targets": horizon}, by)


def fit_least_squares(
    spec: ForecasterSpec, summary: RowSummary | None
) -> LinearForecaster:
    """Fit by ordinary least squares. With no samples, return a naive last-value model."""
    if summary is None:
        return LinearForecaster(spec, _initial_weights(spec, None), 0)
    regression = summary.regression(spec.inputs, "targets", spec.horizon)
    return LinearForecaster(spec, regression.solve(), summary.n)


def train_in_epochs(
    spec: ForecasterSpec, summaries: Mapping[str, RowSummary]
) -> LinearForecaster:
    """Train on the ``train`` summary, recording training and validation loss after each epoch.

    Each epoch adds a ridge fit to the residuals of all training samples (L2 boosting; Bühlmann and
    Yu, 2003), so the training loss never increases. With no training samples, return a naive
    last-value model.
    """
    regressions = {
        split: summary.regression(spec.inputs, "targets", spec.horizon)
        for split, summary in summaries.items()
    }
    train = regressions.get(TRAIN)
    val = regressions.get(VAL)
    weights = _initial_weights(spec, summaries.get(TRAIN))
    if train is None:
        return LinearForecaster(spec, weights, 0, [(None, None)] * spec.epochs)

    losses = []
    for _ in range(spec.epochs):
        weights = weights + train.residuals(weights).solve(STEP_RIDGE)
        losses.append(
            (train.mean_squared_error(weights), val and val.mean_squared_error(weights))
        )
    return LinearForecaster(spec, weights, train.n, losses)


def train_linear(
    samples: DataFrame, specs: Sequence[ForecasterSpec]
) -> list[LinearForecaster]:
    """Train all forecasters in one scan. ``samples`` must have a ``split`` column."""
    summaries = summarize_samples(samples, specs)
    return [train_in_epochs(spec, summaries) for spec in specs]


def train_with_interactions(
    samples: DataFrame, spec: ForecasterSpec
) -> LinearForecaster:
    """Train a model with interaction terms to beat the unclipped linear baseline's training loss.

    Clipping protects against outliers but discards any signal beyond the limits. If the interaction
    terms do not compensate, the limits on the raw inputs are progressively widened. The final
    attempt clips no training samples, so it is initialized from the baseline fit itself.
    """
    (model,) = train_linear(samples, [spec])
    if not model.n_train:
        return model
    train_df = samples.filter(f"split = '{TRAIN}'")
    baseline_spec = replace(spec, proportional=(), limits={})
    summary = summarize_samples(train_df, [baseline_spec])[TRAIN]
    baseline = summary.regression(
        baseline_spec.inputs, "targets", baseline_spec.horizon
    )
    baseline_mse = baseline.mean_squared_error(baseline.solve())
    if model.losses[-1][0] < baseline_mse or not spec.limits:
        return model

    range_exprs = (
        f"array(min(array_min({c})), max(array_max({c})))"
        for c in map(quoted, spec.limits)
    )
    initial_limits = np.array([*spec.limits.values()])
    train_ranges = np.array(train_df.selectExpr(*range_exprs).first())
    for factor in CLIP_WIDENING_FACTORS:
        limits = zip(
            spec.limits,
            ((1 - factor) * initial_limits + factor * train_ranges).tolist(),
            strict=True,
        )
        (model,) = train_linear(samples, [replace(spec, limits=dict(limits))])
        if model.losses[-1][0] < baseline_mse:
            break
    return model


def build_weight_table(
    spark: SparkSession, models: Sequence[LinearForecaster]
) -> DataFrame:
    """Return one row per learned weight. ``lag`` counts steps back from the latest value."""
    rows = []
    for model in models:
        lags = range(model.spec.history - 1, -1, -1)
        terms = [
            ("intercept", None),
            *((name, lag) for name in model.spec.inputs for lag in lags),
        ]
        for term, weights in zip(terms, model.weights.tolist(), strict=True):
            for horizon, weight in enumerate(weights, start=1):
                rows.append((model.spec.name, horizon, *term, weight, model.n_train))
    schema = "model string, horizon int, input string, lag int, weight double, n_train bigint"
    return create_local_df(spark, rows, schema).filter("n_train > 0")


def _initial_weights(
    spec: ForecasterSpec, train_summary: RowSummary | None
) -> np.ndarray:
    """Return the baseline weights that training starts from and can only improve on.

    Given interaction terms and data, use the OLS fit without those terms; else the last value.
    """
    weights = np.zeros((1 + len(spec.inputs) * spec.history, spec.horizon))
    if spec.proportional and train_summary is not None:
        baseline_weights = train_summary.regression(
            spec.channels, "targets", spec.horizon
        ).solve()
        weights[: len(baseline_weights)] = baseline_weights
    else:
        weights[spec.history] = 1
    return weights
