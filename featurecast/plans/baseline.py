"""Jobs that forecast current players' values with the mean-reversion baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast import presets
from featurecast.functions.numeric import clip_lower, finite_or
from featurecast.functions.sql import aggregate, with_expressions
from featurecast.operators import clean, fitted, mean_reversion
from featurecast.operators.latest import latest_per_key, top_per_group
from featurecast.operators.lookup import lookup_join
from featurecast.plans import panel, players
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.scratch import materialize
from featurecast.sources import tables

PARAMETERS = ("anchor", "alpha", "trend", "volatility")


def fit_form_stats(df: DataFrame) -> fitted.Statistics:
    """Compute the min, max and mean of the form features: attacking output and injury share."""
    return fitted.fit_ranges(df, list(presets.TREND_WEIGHTS))


def with_reversion_parameters(
    df: DataFrame, form_stats: fitted.Statistics
) -> DataFrame:
    """Add ``alpha``, ``volatility`` and ``trend`` from each row's form relative to ``form_stats``."""
    df = fitted.minmax_rescale(
        df, "ga_p90", *presets.PERSISTENCE_RANGE, "alpha", form_stats
    )
    df = fitted.minmax_rescale(
        df, "injury_games_share", *presets.VOLATILITY_RANGE, "volatility", form_stats
    )
    return fitted.add_centered_score(df, presets.TREND_WEIGHTS, "trend", form_stats)


def read_player_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the player table and add the features and ``PARAMETERS`` to every row."""
    return with_baseline_parameters(players.read_featured_players(spark, data_dir))


def with_baseline_parameters(rows: DataFrame) -> DataFrame:
    """Add the ``PARAMETERS`` columns, fitted on all of the given player feature rows.

    The anchor is the current value. Missing or non-finite values are imputed with the median and
    flagged in ``imputed``.
    """
    features_df = with_expressions(
        rows,
        {
            "anchor": finite_or("current_value"),
            "imputed": f"{finite_or('current_value')} IS NULL",
        },
    )
    imputed_df, form_stats = run_concurrently(
        rows.sparkSession,
        lambda: fitted.impute_median(features_df, ["anchor"]),
        lambda: fit_form_stats(features_df),
    )
    return with_reversion_parameters(imputed_df, form_stats)


def newest_values(snapshots_df: DataFrame) -> DataFrame:
    """Return each player's latest observed value and snapshot ID; supports streaming input."""
    latest_df = latest_per_key(
        panel.get_valid_observations(snapshots_df),
        ["player"],
        panel.SNAPSHOT_ORDER,
        ["snapshot_id", "value"],
    )
    return latest_df.withColumnRenamed("value", "newest_value")


def apply_mean_reversion(rows: DataFrame) -> DataFrame:
    """Forecast rows with ``PARAMETERS`` from ``newest_value``, falling back to the anchor."""
    initial_value = (
        f"coalesce(newest_value, {clip_lower('anchor', presets.VALUE_FLOOR)})"
    )
    return mean_reversion.forecast_mean_reversion(
        with_expressions(rows, {"newest_value": initial_value})
    )


def forecast_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every player row three months ahead, without any training.

    The forecast starts from the player's latest observed value, falling back to the anchor, and
    reverts toward the trend-adjusted anchor.
    """
    players_df, latest_values_df = run_concurrently(
        spark,
        lambda: clean.trim_strings(read_player_parameters(spark, data_dir), ["player"]),
        lambda: materialize(_read_latest_values(spark, data_dir)),
    )
    forecasts_df = apply_mean_reversion(
        lookup_join(players_df, latest_values_df, "player", spread_by="row_id")
    )
    return forecasts_df.select(
        "row_id", "horizon", "anchor", "newest_value", "prediction", "step_std"
    )


def top_value_movers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` observed players per role by predicted three-month gain and loss."""
    latest_players_df = players.get_latest_player_rows(
        read_player_parameters(spark, data_dir), ["role_group", *PARAMETERS]
    )
    movers_df = (
        apply_mean_reversion(
            latest_players_df.join(_read_latest_values(spark, data_dir), "player")
        )
        .filter(f"horizon = {presets.HORIZON}")
        .selectExpr("*", "prediction - newest_value AS value_change")
        .filter("value_change <> 0")
        .selectExpr("*", "if(value_change > 0, 'rise', 'fall') AS direction")
    )
    order_by = [F.abs("value_change").desc(), "player"]
    group_cols = ["role_group", "direction"]
    return top_per_group(movers_df, group_cols, order_by, k, "mover_rank").select(
        *group_cols,
        "mover_rank",
        "player",
        "newest_value",
        "prediction",
        "value_change",
    )


def team_value_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's current and predicted value over three months, counting each player once."""
    latest_players_df = players.get_latest_player_rows(
        read_player_parameters(spark, data_dir), ["team", "imputed", *PARAMETERS]
    )
    team_players_df = clean.fill_constant(
        clean.trim_strings(latest_players_df, ["team"]), {"team": ""}
    )
    forecasts_df = apply_mean_reversion(
        team_players_df.join(_read_latest_values(spark, data_dir), "player", "left")
    )
    agg_exprs = {
        "n_players": "count(*)",
        "n_imputed": "count_if(imputed)",
        "newest_total": "sum(newest_value)",
        "predicted_total": "sum(prediction)",
    }
    return aggregate(forecasts_df, ["team", "horizon"], agg_exprs)


def _read_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_values(tables.read_table(spark, data_dir, tables.SNAPSHOTS)).drop(
        "snapshot_id"
    )


JOBS = (forecast_mean_reversion, top_value_movers, team_value_outlook)
