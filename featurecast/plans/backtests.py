"""Jobs that backtest and evaluate the mean-reversion baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast import presets
from featurecast.functions.sql import aggregate
from featurecast.operators import mean_reversion, metrics, sequences
from featurecast.plans import panel
from featurecast.plans.baseline import fit_form_stats, with_reversion_parameters
from featurecast.plans.players import fill_unknown_career_stage
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.frames import create_local_df
from featurecast.runtime.scratch import materialize


def backtest_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's predictions and the actual values for every historical sample.

    The anchor is the mean of the sample's 12 months, and form features come from its last month.
    """
    return _backtest_baseline(_materialize_series(spark, data_dir)).select(
        "player", "step", "horizon", "label", "prediction", "step_std"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's MAE, RMSE and R-squared in scaled units, per horizon and pooled."""
    forecasts_df = _backtest_baseline_scaled(
        _materialize_series(spark, data_dir)
    ).selectExpr(
        "explode(array(concat('h', horizon), 'pooled')) AS scope", "label", "prediction"
    )
    scopes = [(f"h{horizon}",) for horizon in range(1, presets.HORIZON + 1)] + [
        ("pooled",)
    ]
    all_scopes_df = create_local_df(spark, scopes, "scope string")
    return metrics.regression_metrics(
        forecasts_df.unionByName(all_scopes_df, allowMissingColumns=True), ["scope"]
    )


def compare_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three untrained baselines on the same samples, as a benchmark for trained models.

    ``rmse_ratio`` is relative to the naive forecast, which repeats the latest value.
    """
    models_expr = """stack(3, 'newest_value', newest_value, 'history_mean', anchor,
        'mean_reversion', prediction) AS (model, prediction)"""
    scope_expr = "explode(if(horizon = 1, array('one_step', 'pooled'), array('pooled'))) AS scope"
    forecasts_df = (
        _backtest_baseline_scaled(_materialize_series(spark, data_dir))
        .selectExpr("horizon", "label", models_expr)
        .selectExpr("*", scope_expr)
    )
    naive_rmse = "max(if(model = 'newest_value', rmse, NULL)) OVER (PARTITION BY scope)"
    metrics_df = metrics.regression_metrics(forecasts_df, ["model", "scope"])
    return metrics_df.selectExpr("*", f"try_divide(rmse, {naive_rmse}) AS rmse_ratio")


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's error and bias by role and career stage, as of each sample."""
    segment_cols = ["role_group", "career_stage"]
    forecasts_df = fill_unknown_career_stage(
        _backtest_baseline_scaled(_materialize_series(spark, data_dir, segment_cols))
    )
    extra_metrics = {"bias": "avg(prediction - label)"}
    metrics_df = metrics.regression_metrics(
        forecasts_df, [*segment_cols, "horizon"], extra=extra_metrics
    )
    # A distinct count in the same aggregation would shuffle every partial sum once per player.
    # Every sample has every horizon, and the presets bound the segment count for the broadcast.
    player_counts_df = aggregate(
        forecasts_df.filter("horizon = 1"),
        segment_cols,
        {"n_players": "count(DISTINCT player)"},
    )
    return metrics_df.join(F.broadcast(player_counts_df), segment_cols).select(
        *segment_cols, "horizon", "n", "n_players", "bias", "mae", "rmse", "r2"
    )


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly coverage of one-step prediction intervals of 1, 2 and 3 standard deviations."""
    intervals_df = _backtest_baseline(
        _materialize_series(spark, data_dir), horizon=1
    ).selectExpr("*", "explode(array(1, 2, 3)) AS width")
    count_exprs = {
        "n": "count_if(step_std > 0)",
        "n_no_band": "count_if(step_std = 0)",
        "n_below": "count_if(step_std > 0 AND label < prediction - width * step_std)",
        "n_above": "count_if(step_std > 0 AND label > prediction + width * step_std)",
    }
    return aggregate(intervals_df, ["step", "width"], count_exprs).selectExpr(
        "*", "try_divide(n - n_below - n_above, n) AS coverage"
    )


def fit_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's persistence, long-run value and volatility from observed months."""
    values_df = panel.read_panel(spark, data_dir, ["value"])
    return mean_reversion.estimate_mean_reversion(values_df, "player", "step", "value")


def _materialize_series(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = ()
) -> DataFrame:
    channels = ["value", *presets.TREND_WEIGHTS, *labels]
    return materialize(panel.read_series(spark, data_dir, channels, by_player=True))


def _backtest_baseline(
    series_df: DataFrame, horizon: int = presets.HORIZON
) -> DataFrame:
    """Forecast every sample with the baseline, keeping other channels' values as of its step."""
    other_channels = [
        name for name in series_df.columns if name not in ("player", "steps", "value")
    ]
    history_sum = " + ".join(f"value[{i}]" for i in range(presets.HISTORY_LENGTH))
    inputs_df = sequences.build_window_samples(
        series_df, ["value", *other_channels]
    ).selectExpr(
        "player",
        "step",
        "targets",
        "element_at(value, -1) AS newest_value",
        f"({history_sum}) / {presets.HISTORY_LENGTH} AS anchor",
        *(f"element_at({name}, -1) AS {name}" for name in other_channels),
    )
    form_stats = fit_form_stats(
        sequences.unpack_series(series_df, list(presets.TREND_WEIGHTS))
    )
    forecasts_df = mean_reversion.forecast_mean_reversion(
        with_reversion_parameters(inputs_df, form_stats), horizon=horizon
    )
    return forecasts_df.selectExpr("*", "targets[horizon - 1] AS label")


def _backtest_baseline_scaled(series_df: DataFrame) -> DataFrame:
    forecasts_df, scale = run_concurrently(
        series_df.sparkSession,
        lambda: _backtest_baseline(series_df),
        lambda: panel.fit_series_scale(series_df),
    )
    return panel.in_scaled_units(
        forecasts_df, scale, ["label", "prediction", "newest_value", "anchor"]
    )


JOBS = (
    backtest_mean_reversion,
    regression_metrics,
    compare_baselines,
    forecast_error_by_segment,
    forecast_interval_coverage,
    fit_mean_reversion,
)
