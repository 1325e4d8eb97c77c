"""Shared forecaster interface: input specification, prediction and loss curves."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.sql import double, quoted, string, with_expressions
from featurecast.runtime.frames import create_local_df

# Training and validation mean squared error after each epoch; None for a split with no samples.
Losses = Sequence[tuple[float | None, float | None]]

# Lower and upper clip limits per channel.
Limits = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class ForecasterSpec:
    """Configuration for a model that predicts the next ``horizon`` values of its first channel.

    Channels in ``proportional`` also get an interaction term with the latest value, so their effect
    can scale with it. All horizons are predicted directly rather than recursively.

    Channels are clipped to ``limits`` as raw inputs and to ``product_limits`` in interaction terms.
    The limits are saved with the model to bound outliers, e.g. a rate from a one-minute appearance.
    """

    name: str
    channels: Sequence[str]
    horizon: int = 1
    epochs: int = 25
    history: int = presets.HISTORY_LENGTH
    proportional: Sequence[str] = ()
    limits: Limits = field(default_factory=dict)
    product_limits: Limits = field(default_factory=dict)

    def clipped_to(self, limits: Limits) -> "ForecasterSpec":
        """Return a copy that applies ``limits`` to both raw inputs and interaction terms."""
        channel_limits = {
            name: limits[name] for name in self.channels if name in limits
        }
        return replace(
            self,
            limits=channel_limits,
            product_limits=channel_limits if self.proportional else {},
        )

    @property
    def inputs(self) -> list[str]:
        """The input array columns, including the interaction terms added by ``with_inputs``."""
        return [*self.channels, *self._products()]

    @property
    def newest(self) -> str:
        """The SQL expression for the latest observed value."""
        return f"{quoted(self.channels[0])}[{self.history - 1}]"

    def with_inputs(self, samples: DataFrame) -> DataFrame:
        """Clip the channels and add the interaction terms."""
        clip_exprs = {
            name: _transform_channel(name, self.limits, "") for name in self.limits
        }
        exprs = clip_exprs | self._products()
        return with_expressions(samples, exprs) if exprs else samples

    def _products(self) -> dict[str, str]:
        times_latest = f" * {self.newest}"
        return {
            f"{name}_by_{self.channels[0]}": _transform_channel(
                name, self.product_limits, times_latest
            )
            for name in self.proportional
        }


def _transform_channel(channel: str, limits: Limits, sql_suffix: str) -> str:
    """Build SQL that clips each element to any channel limits, then applies ``sql_suffix``."""
    element_expr = "cell"
    if channel in limits:
        element_expr = "least(greatest(cell, {}), {})".format(
            *map(double, limits[channel])
        )
    return f"transform({quoted(channel)}, cell -> {element_expr}{sql_suffix})"


class Forecaster(Protocol):
    """A fitted model with its training sample count and loss history."""

    spec: ForecasterSpec
    n_train: int
    losses: Losses

    def with_forecasts(self, samples: DataFrame, output: str) -> DataFrame:
        """Add an array column with one forecast per horizon."""


def predict(forecasters: Sequence[Forecaster], samples: DataFrame) -> DataFrame:
    """Return one ``prediction`` row per sample, ``model`` and ``horizon``, in one scan.

    If the samples have a ``targets`` column, also add the matching ``label``.
    """
    scored_df = samples
    for i, forecaster in enumerate(forecasters):
        scored_df = forecaster.with_forecasts(scored_df, f"_forecasts{i}")
    stack_args = ", ".join(
        f"{string(forecaster.spec.name)}, {h + 1}, _forecasts{i}[{h}]"
        for i, forecaster in enumerate(forecasters)
        for h in range(forecaster.spec.horizon)
    )
    n_forecasts = sum(forecaster.spec.horizon for forecaster in forecasters)
    predictions = scored_df.selectExpr(
        *map(quoted, samples.columns),
        f"stack({n_forecasts}, {stack_args}) AS (model, horizon, prediction)",
    )
    if "targets" not in samples.columns:
        return predictions
    return predictions.selectExpr("*", "targets[horizon - 1] AS label")


def loss_curve(spark: SparkSession, forecasters: Sequence[Forecaster]) -> DataFrame:
    """Return each model's training and validation loss per epoch."""
    rows = [
        (forecaster.spec.name, epoch, *losses)
        for forecaster in forecasters
        for epoch, losses in enumerate(forecaster.losses, start=1)
    ]
    return create_local_df(
        spark, rows, "model string, epoch int, train_mse double, val_mse double"
    )
