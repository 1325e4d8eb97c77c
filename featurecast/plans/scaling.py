"""Jobs that impute, rescale, center and clip columns with fitted statistics."""

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.numeric import finite_or, nan_as_null
from featurecast.functions.sql import double
from featurecast.operators import clean, fitted
from featurecast.operators.split import TRAIN, train_val_split
from featurecast.plans import players
from featurecast.plans.baseline import fit_form_stats, with_reversion_parameters
from featurecast.plans.panel import read_panel
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.scratch import materialize, resolve_output_folder
from featurecast.sources import files, tables

VALUE = "current_value"


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing market values with the exact median, and flag the imputed rows."""
    players_df = tables.read_table(spark, data_dir, tables.PLAYERS)
    stats = fitted.fit_medians(players_df, [VALUE])
    flagged_df = players_df.selectExpr(
        "row_id",
        VALUE,
        f"{nan_as_null(VALUE)} IS NULL AS imputed",
        f"{double(stats['median'][VALUE])} AS fill_value",
    )
    return fitted.impute_median(flagged_df, [VALUE], stats)


def minmax_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale attacking output to persistence and injury share to volatility."""
    features_df = players.read_featured_players(spark, data_dir)
    return with_reversion_parameters(features_df, fit_form_stats(features_df)).select(
        "row_id", "alpha", "volatility"
    )


def centered_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each player's value trend from mean-centered attacking output and injury share."""
    features_df = players.read_featured_players(spark, data_dir).select(
        "row_id", *presets.TREND_WEIGHTS
    )
    return fitted.add_centered_score(features_df, presets.TREND_WEIGHTS, "trend")


def winsorize(spark: SparkSession, data_dir: str, rank_error: float = 0) -> DataFrame:
    """Clip each form channel of the panel to its exact 0.5th and 99.5th percentiles."""
    panel_df = materialize(read_panel(spark, data_dir, presets.FORM_CHANNELS))
    clip_limits = fitted.fit_clip_limits(
        panel_df, presets.FORM_CHANNELS, rank_error=rank_error
    )
    return fitted.winsorize(panel_df, presets.FORM_CHANNELS, clip_limits)


def winsorize_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the form channels in fewer scans, using approximate percentiles (0.025% rank error)."""
    return winsorize(spark, data_dir, rank_error=0.00025)


def median_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every monthly value by the median current value of the players."""
    stats = fitted.fit_scale(tables.read_table(spark, data_dir, tables.PLAYERS), VALUE)
    panel_df = read_panel(spark, data_dir, ["value"]).selectExpr(
        "player",
        "step",
        f"{double(stats['scale'][VALUE])} AS scale",
        "value AS scaled_value",
    )
    return fitted.median_scale(panel_df, VALUE, ["scaled_value"], stats)


def impute_and_scale_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Impute and scale each snapshot's value, using approximate medians (0.05% rank error)."""
    snapshots_df = tables.read_table(spark, data_dir, tables.SNAPSHOTS)
    values_df = materialize(
        snapshots_df.selectExpr(
            "snapshot_id", f"{finite_or(VALUE)} AS {VALUE}"
        ).distinct()
    )
    stats = _fit_value_stats(values_df, rank_error)
    flagged_df = values_df.selectExpr(
        "snapshot_id",
        f"{VALUE} IS NULL AS imputed",
        f"{double(stats['median'][VALUE])} AS fill_value",
        f"{double(stats['scale'][VALUE])} AS scale",
        VALUE,
    )
    return _impute_and_scale_value(flagged_df, stats)


def fit_apply_transforms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit statistics on the player table, save them, and apply the saved statistics to the updates.

    New rows get the same preprocessing as existing rows and never affect the statistics. Writes
    ``statistics.json``.
    """
    stats_path = f"{resolve_output_folder(spark, output_dir)}/statistics.json"
    features_df = players.read_featured_players(spark, data_dir)
    files.write_json(
        spark, stats_path, _fit_value_stats(features_df) | fit_form_stats(features_df)
    )

    stats = files.read_json(spark, stats_path)
    updates_df = players.clean_updates(
        tables.read_table(spark, data_dir, tables.UPDATES)
    )
    transformed_df = _impute_and_scale_value(
        with_reversion_parameters(players.with_features(updates_df), stats), stats
    )
    return transformed_df.select(
        "update_id", "scaled_value", "alpha", "volatility", "trend"
    )


def train_only_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and clip the panel with statistics from the training split, to avoid data leakage."""
    panel_df = train_val_split(
        materialize(read_panel(spark, data_dir, presets.MODEL_CHANNELS)), "player"
    )
    train_df = panel_df.filter(f"split = '{TRAIN}'")
    scale_stats, clip_limits = run_concurrently(
        spark,
        lambda: fitted.fit_scale(train_df, "value"),
        lambda: fitted.fit_clip_limits(train_df, presets.FORM_CHANNELS),
    )
    return (
        panel_df.selectExpr(
            "player",
            "step",
            "split",
            "value",
            "value AS scaled_value",
            *presets.FORM_CHANNELS,
        )
        .transform(fitted.median_scale, "value", ["scaled_value"], scale_stats)
        .transform(fitted.winsorize, presets.FORM_CHANNELS, clip_limits)
    )


def _fit_value_stats(df: DataFrame, rank_error: float = 0) -> fitted.Statistics:
    """Compute the median and scale of the finite market values."""
    finite_df = clean.replace_non_finite(df, [VALUE], fill=None)
    median_stats, scale_stats = run_concurrently(
        df.sparkSession,
        lambda: fitted.fit_medians(finite_df, [VALUE], rank_error),
        lambda: fitted.fit_scale(finite_df, VALUE, rank_error=rank_error),
    )
    return median_stats | scale_stats


def _impute_and_scale_value(df: DataFrame, stats: fitted.Statistics) -> DataFrame:
    """Replace the market value with ``scaled_value``, imputing null and non-finite values."""
    return (
        clean.replace_non_finite(df, [VALUE], fill=None)
        .transform(fitted.impute_median, [VALUE], stats)
        .transform(fitted.median_scale, VALUE, [VALUE], stats)
        .withColumnRenamed(VALUE, "scaled_value")
    )


JOBS = (
    impute_median,
    minmax_rescale,
    centered_score,
    winsorize,
    winsorize_approx,
    median_scale,
    impute_and_scale_approx,
    fit_apply_transforms,
    train_only_scaling,
)
