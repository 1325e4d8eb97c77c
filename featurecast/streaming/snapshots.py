"""Streaming jobs that maintain the monthly panel, samples and baseline forecast from snapshots."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.operators.mean_reversion import forecast_mean_reversion
from featurecast.plans import baseline, panel, players
from featurecast.runtime.scratch import resolve_output_folder
from featurecast.sources import tables
from featurecast.sources.keyed_table import KeyedTable
from featurecast.streaming.runner import process_available_batches


def maintain_panel_table(
    snapshots_df: DataFrame,
    folder: str,
    cols: Sequence[str],
    on_change: Callable[[DataFrame, DataFrame, int], None] | None = None,
) -> KeyedTable:
    """Incrementally upsert a stream of snapshots into the ``panel`` table.

    After each micro-batch, ``on_change`` is called with the full panel, the rows that the batch
    upserted, and the batch ID.
    """
    panel_table = panel.open_monthly_table(snapshots_df.sparkSession, f"{folder}/panel")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = panel_table.upsert(batch_df, batch_id)
        if on_change:
            on_change(panel_table.read(), changed_df, batch_id)

    process_available_batches(
        panel.build_panel(snapshots_df, cols), folder, upsert_batch
    )
    return panel_table


def stream_monthly_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``panel`` with one row per player and month, applying late rows and corrections."""
    snapshots_df = tables.read_table_stream(
        spark, data_dir, tables.SNAPSHOTS, files_per_batch
    )
    cols = ["snapshot_id", *presets.MODEL_CHANNELS]
    return maintain_panel_table(
        snapshots_df, resolve_output_folder(spark, output_dir), cols
    ).read()


def stream_sequence_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert a sample into ``samples`` once all its 15 months arrive, and again if any changes."""
    folder = resolve_output_folder(spark, output_dir)
    samples_table = panel.open_monthly_table(spark, f"{folder}/samples")

    def update_samples(
        panel_df: DataFrame, changed_df: DataFrame, batch_id: int
    ) -> None:
        context_df = panel.select_months_around_changes(
            panel_df, changed_df, panel.SAMPLE_SPAN, panel.SAMPLE_SPAN
        )
        samples_table.upsert(
            panel.build_value_samples(context_df).drop("is_latest"), batch_id
        )

    snapshots_df = tables.read_table_stream(
        spark, data_dir, tables.SNAPSHOTS, files_per_batch
    )
    maintain_panel_table(snapshots_df, folder, ["value"], update_samples)
    return samples_table.read()


def stream_mean_reversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh a player's three-month baseline in ``forecasts`` whenever a newer value is observed.

    The first run fits ``parameters`` on the player table; players missing from it get no forecast.
    ``newest_values`` holds the latest observation for every player.
    """
    folder = resolve_output_folder(spark, output_dir)
    parameters_table = KeyedTable(spark, f"{folder}/parameters", ["player"])
    if parameters_table.last_version() is None:
        parameters_df = baseline.read_player_parameters(spark, data_dir)
        parameters_table.upsert(
            players.get_latest_player_rows(parameters_df, baseline.PARAMETERS)
        )
    latest_values_table = KeyedTable(spark, f"{folder}/newest_values", ["player"])
    forecasts_table = KeyedTable(spark, f"{folder}/forecasts", ["player", "horizon"])

    def update_forecasts(batch_df: DataFrame, batch_id: int) -> None:
        inputs_df = latest_values_table.upsert(batch_df, batch_id).join(
            parameters_table.read(), "player"
        )
        forecasts_df = forecast_mean_reversion(inputs_df).select(
            "player", "horizon", "snapshot_id", "newest_value", "prediction", "step_std"
        )
        forecasts_table.upsert(forecasts_df, batch_id)

    snapshots_df = tables.read_table_stream(
        spark, data_dir, tables.SNAPSHOTS, files_per_batch
    )
    process_available_batches(
        baseline.newest_values(snapshots_df), folder, update_forecasts
    )
    return forecasts_table.read()


JOBS = (stream_monthly_panel, stream_sequence_windows, stream_mean_reversion)
