"""Jobs that analyze ordinary least squares forecasts by lag, role, quarter and channel.

Each job fits all of its models in a single scan of the samples.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast import presets
from featurecast.functions.numeric import dot_product
from featurecast.functions.periods import quarter_step
from featurecast.functions.sql import with_expressions
from featurecast.operators import metrics, sequences
from featurecast.operators.fitted import Statistics
from featurecast.operators.forecasters import ForecasterSpec
from featurecast.operators.least_squares import RowSummary
from featurecast.operators.linear_forecaster import (
    LinearForecaster,
    fit_least_squares,
    summarize_samples,
    build_weight_table,
)
from featurecast.plans import panel
from featurecast.plans.forecasting import MULTIVARIATE, UNIVARIATE
from featurecast.runtime.frames import create_local_df
from featurecast.runtime.scratch import materialize

LINEAR = ForecasterSpec("linear", ("value",), presets.HORIZON)

HOLDOUT_MONTHS = 6
MIN_SAMPLES_PER_ROLE = 30
MIN_SAMPLES_PER_QUARTER = 100
OUTLOOK_MONTHS = 12


def fit_on_all_samples(
    spark: SparkSession, data_dir: str
) -> tuple[LinearForecaster, Statistics]:
    """Fit a three-horizon OLS forecaster on 12 scaled lags, and return it with its scale."""
    series_df = materialize(panel.read_series(spark, data_dir, ["value"]))
    stats = panel.fit_series_scale(series_df)
    return (
        _fit_linear_forecaster(panel.in_scaled_units(series_df, stats), LINEAR),
        stats,
    )


def linear_forecast_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares weights for each horizon, to show which lags matter."""
    model, _ = fit_on_all_samples(spark, data_dir)
    return build_weight_table(spark, [model]).selectExpr(
        "horizon",
        "coalesce(concat('lag_', lag), input) AS term",
        "weight",
        "n_train AS n",
    )


def forecast_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-step forecaster for each role, and score it on the last six months of samples.

    Amounts are in currency units. Roles with fewer than 30 training samples get null predictions.
    """
    series_df = materialize(panel.read_series(spark, data_dir, ["value", "role_group"]))
    samples_df = with_expressions(
        _with_holdout(
            sequences.build_window_samples(series_df, ["value", "role_group"])
        ),
        {"role_group": "element_at(role_group, -1)"},
    )
    role_summaries = summarize_samples(
        samples_df.filter("NOT held_out"), [UNIVARIATE], "role_group"
    )
    return _predict_by_group(
        samples_df.filter("held_out"), "role_group", role_summaries
    ).selectExpr(
        "player",
        "step",
        "role_group",
        "n_train",
        "label",
        f"if(n_train >= {MIN_SAMPLES_PER_ROLE}, prediction, NULL) AS prediction",
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the one-step forecaster each quarter on earlier quarters only, and score that quarter.

    A sample belongs to the quarter of its target. Amounts are in currency units, and
    ``naive_rmse`` is the error of a naive forecast that repeats the latest value.
    """
    series_df = materialize(panel.read_series(spark, data_dir, ["value"]))
    samples_df = with_expressions(
        sequences.build_window_samples(series_df, ["value"]),
        {"quarter_step": quarter_step("step + 1")},
    )
    quarter_summaries = summarize_samples(samples_df, [UNIVARIATE], "quarter_step")
    quarters = sorted(quarter_summaries)
    cumulative_summaries = accumulate(
        quarter_summaries[quarter] for quarter in quarters[:-1]
    )
    train_summaries = dict(zip(quarters[1:], cumulative_summaries, strict=True))
    forecasts_df = _predict_by_group(samples_df, "quarter_step", train_summaries)
    return metrics.regression_metrics(
        forecasts_df.filter(f"n_train >= {MIN_SAMPLES_PER_QUARTER}"),
        ["quarter_step", "n_train"],
        extra={"naive_rmse": f"sqrt(avg(power(label - {UNIVARIATE.newest}, 2)))"},
    )


def recursive_value_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 months ahead by feeding each one-step forecast, floored at 0, back as an input.

    Covers players with no missing values in their latest 12 months. Amounts are in currency units.
    """
    series_df = materialize(panel.read_series(spark, data_dir, ["value"]))
    model = _fit_linear_forecaster(series_df, UNIVARIATE)
    histories_df = sequences.get_latest_histories(series_df, ["value"]).filter(
        f"{model.n_train} > 0"
    )
    forecasts_df = model.roll_forward(histories_df, OUTLOOK_MONTHS)
    return forecasts_df.select("player", "horizon", "step", "prediction")


def channel_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each channel's contribution to the one-step forecast by refitting without it.

    The last six months of samples are held out for ``test_rmse``. Errors are in scaled units.
    """
    series_df = materialize(panel.read_series(spark, data_dir, presets.MODEL_CHANNELS))
    scaled_df = panel.in_scaled_units(series_df, panel.fit_series_scale(series_df))
    samples_df = _with_holdout(
        sequences.build_window_samples(scaled_df, presets.MODEL_CHANNELS)
    )
    summaries = summarize_samples(
        samples_df, [MULTIVARIATE], "if(held_out, 'test', 'train')"
    )

    rows = []
    for dropped_channel in (
        ("none", *presets.MODEL_CHANNELS) if "train" in summaries else ()
    ):
        channels = [name for name in presets.MODEL_CHANNELS if name != dropped_channel]
        train, test = (
            summaries[split].regression(channels, "targets")
            for split in ("train", "test")
        )
        weights = train.solve()
        rmses = (
            math.sqrt(regression.mean_squared_error(weights))
            for regression in (train, test)
        )
        rows.append((dropped_channel, test.n, *rmses))
    return create_local_df(
        spark, rows, "dropped string, n bigint, train_rmse double, test_rmse double"
    )


def _fit_linear_forecaster(
    series_df: DataFrame, spec: ForecasterSpec
) -> LinearForecaster:
    summaries = summarize_samples(
        sequences.build_window_samples(series_df, spec.channels), [spec], "'all'"
    )
    return fit_least_squares(spec, summaries.get("all"))


def _with_holdout(samples_df: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag that is true for the last ``HOLDOUT_MONTHS`` months of samples."""
    _, last_step = panel.get_step_range(samples_df)
    return with_expressions(
        samples_df, {"held_out": f"step > {last_step - HOLDOUT_MONTHS}"}
    )


def _predict_by_group(
    samples_df: DataFrame, group_col: str, summaries: Mapping[object, RowSummary]
) -> DataFrame:
    """Fit a one-step model per group, and add ``label``, ``prediction`` and ``n_train``.

    The broadcast table holds only 13 weights per role or calendar quarter.
    """
    rows = []
    for group_key, summary in summaries.items():
        intercept, *slopes = (
            fit_least_squares(UNIVARIATE, summary).weights[:, 0].tolist()
        )
        rows.append((group_key, summary.n, intercept, slopes))
    group_type = samples_df.schema[group_col].dataType.simpleString()
    schema = f"{group_col} {group_type}, n_train bigint, intercept double, slopes array<double>"
    models_df = create_local_df(samples_df.sparkSession, rows, schema)
    return with_expressions(
        samples_df.join(F.broadcast(models_df), group_col, "left"),
        {
            "n_train": "coalesce(n_train, 0L)",
            "label": "targets[0]",
            "prediction": f"intercept + {dot_product('value', 'slopes', presets.HISTORY_LENGTH)}",
        },
    )


JOBS = (
    linear_forecast_weights,
    forecast_per_role,
    walk_forward_backtest,
    recursive_value_outlook,
    channel_ablation,
)
