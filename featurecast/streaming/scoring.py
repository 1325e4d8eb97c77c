"""Streaming jobs that score incoming snapshots with a saved forecaster and track its error."""

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.operators import forecasters, metrics, sequences
from featurecast.operators.fitted import Statistics
from featurecast.plans import panel, studies
from featurecast.runtime.scratch import resolve_output_folder
from featurecast.sources import model_store, tables
from featurecast.sources.keyed_table import KeyedTable
from featurecast.streaming.snapshots import maintain_panel_table


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Forecast three months ahead, in currency units, from each player's latest 12 months.

    A correction updates the player's forecast in ``forecasts``, and a new month after a gap
    invalidates it. The model is loaded from ``models``; the first run fits one if none exists.
    """
    folder = resolve_output_folder(spark, output_dir)
    model, stats = _get_saved_model(spark, data_dir, folder)
    forecasts_table = KeyedTable(spark, f"{folder}/forecasts", ["player"])

    def update_forecasts(
        panel_df: DataFrame, changed_df: DataFrame, batch_id: int
    ) -> None:
        recent_df = panel.select_months_around_changes(
            panel_df, changed_df, presets.HISTORY_LENGTH - 1, after=None
        )
        series_df = panel.build_series(
            panel.in_scaled_units(recent_df, stats), ["value"]
        )
        histories_df = sequences.get_latest_histories(series_df, ["value"]).filter(
            f"{model.n_train} > 0"
        )
        scored_df = model.with_forecasts(histories_df, "scaled").selectExpr(
            "player",
            "step",
            f"transform(scaled, x -> x * {panel.get_scale_literal(stats)}) AS predictions",
        )
        # Changed players that cannot be scored are upserted with null predictions.
        forecasts_table.upsert(
            changed_df.select("player").distinct().join(scored_df, "player", "left"),
            batch_id,
        )

    snapshots_df = tables.read_table_stream(
        spark, data_dir, tables.SNAPSHOTS, files_per_batch
    )
    maintain_panel_table(snapshots_df, folder, ["value"], update_forecasts)
    exploded_df = forecasts_table.read().selectExpr(
        "*", "posexplode(predictions) AS (ahead, prediction)"
    )
    return exploded_df.selectExpr(
        "player", "ahead + 1 AS horizon", "step", "prediction"
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track a saved forecaster's one-step-ahead error by month, in scaled units, as values arrive.

    ``scored`` holds each month preceded by 12 observed months, with its forecast, and ``errors``
    holds the monthly metrics. Late snapshots update both tables. The model is loaded from
    ``models``; the first run fits one if none exists.
    """
    folder = resolve_output_folder(spark, output_dir)
    model, stats = _get_saved_model(spark, data_dir, folder)
    scored_table = panel.open_monthly_table(spark, f"{folder}/scored")
    errors_table = KeyedTable(spark, f"{folder}/errors", ["step"])

    def update_errors(
        panel_df: DataFrame, changed_df: DataFrame, batch_id: int
    ) -> None:
        context_df = panel.select_months_around_changes(
            panel_df, changed_df, presets.HISTORY_LENGTH, presets.HISTORY_LENGTH
        )
        samples_df = sequences.sequence_windows(
            panel.in_scaled_units(context_df, stats),
            "player",
            "step",
            ["value"],
            horizon=1,
        )
        predictions_df = model.with_forecasts(samples_df, "forecasts").selectExpr(
            "player",
            "step + 1 AS step",
            "targets[0] AS label",
            "forecasts[0] AS prediction",
        )
        min_step, max_step = panel.get_step_range(
            scored_table.upsert(predictions_df, batch_id)
        )
        affected_df = scored_table.read().filter(
            f"step BETWEEN {min_step} AND {max_step}"
        )
        errors_table.upsert(metrics.regression_metrics(affected_df, ["step"]), batch_id)

    snapshots_df = tables.read_table_stream(
        spark, data_dir, tables.SNAPSHOTS, files_per_batch
    )
    maintain_panel_table(snapshots_df, folder, ["value"], update_errors)
    return errors_table.read().filter(f"{model.n_train} > 0")


def _get_saved_model(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[forecasters.Forecaster, Statistics]:
    models_dir = f"{folder}/models"
    model_name = studies.LINEAR.name
    if not model_store.has_model(spark, models_dir, model_name):
        fitted_model, stats = studies.fit_on_all_samples(spark, data_dir)
        model_store.save_models(spark, models_dir, [fitted_model], stats)
    (model,), stats = model_store.load_models(spark, models_dir, [model_name])
    return model, stats


JOBS = (stream_model_scoring, stream_forecast_errors)
