"""Jobs that prepare training data: splits, jittered features and one sample per player."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.sql import aggregate
from featurecast.operators import clean, fitted, sequences
from featurecast.operators.split import Split, fit_split
from featurecast.plans import panel, players
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.scratch import materialize, resolve_output_folder
from featurecast.sources import files, tables


def write_training_set(
    features_df: DataFrame, order: Sequence[str], snapshots_df: DataFrame, folder: str
) -> None:
    """Build and write ``training_set`` and its statistics from a feature table and snapshots.

    Feature rows are deduplicated by player, keeping the last row by ``order``.
    """
    spark = features_df.sparkSession
    form_cols = presets.FORM_CHANNELS
    latest_windows_df = sequences.sequence_windows(
        panel.build_panel(snapshots_df, ["value"]),
        "player",
        "step",
        ["value"],
        latest_only=True,
    )
    joined_df = latest_windows_df.join(
        players.get_latest_player_rows(features_df, form_cols, order), "player"
    )
    samples_df, scale_stats = run_concurrently(
        spark,
        lambda: materialize(
            sequences.augment_as_histories(joined_df, "player", form_cols)
        ),
        lambda: fitted.fit_scale(
            features_df.selectExpr("current_value AS value"), "value"
        ),
    )
    split, clip_limits = run_concurrently(
        spark,
        lambda: fit_split(samples_df, "player"),
        lambda: fitted.fit_clip_limits(
            sequences.unpack_series(samples_df, form_cols), form_cols
        ),
    )
    training_df = (
        split.assign(samples_df)
        .selectExpr("*", f"{panel.get_scale_literal(scale_stats)} AS scale")
        .filter("scale IS NOT NULL")
        .transform(panel.in_scaled_units, scale_stats, ["value", "targets"])
        .transform(fitted.winsorize, form_cols, clip_limits)
        .transform(sequences.assemble_sequences, presets.MODEL_CHANNELS, "inputs")
        .selectExpr(
            "player", "step", "split", "scale", "value AS history", "targets", "inputs"
        )
    )
    tables.store(training_df, f"{folder}/training_set")
    files.write_json(
        spark, f"{folder}/training_set_statistics.json", scale_stats | clip_limits
    )


def read_training_set(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, fitted.Statistics]:
    """Read the samples and statistics written by ``write_training_set``."""
    stats = files.read_json(spark, f"{folder}/training_set_statistics.json")
    return spark.read.parquet(f"{folder}/training_set"), stats


def prepare_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each player's latest sample, scaled, with jittered features and an 80/20 split.

    The player table has only current form features, so they are repeated over the 12 steps with
    Gaussian noise and then winsorized. Writes ``training_set`` and its statistics.
    """
    folder = resolve_output_folder(spark, output_dir)
    snapshots_df = tables.read_table(spark, data_dir, tables.SNAPSHOTS)
    write_training_set(
        players.read_featured_players(spark, data_dir), ["row_id"], snapshots_df, folder
    )
    return read_training_set(spark, folder)[0]


def augment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each row's four form features over 12 steps, with deterministic Gaussian jitter."""
    form_df = players.read_featured_players(spark, data_dir).select(
        "row_id", *presets.FORM_CHANNELS
    )
    jittered_df = sequences.augment_features(form_df, "row_id", presets.FORM_CHANNELS)
    return jittered_df.select("row_id", "time_index", *presets.FORM_CHANNELS)


def train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 80% of players to training and the rest to validation."""
    valid_df = players.filter_valid_player_keys(
        tables.read_table(spark, data_dir, tables.PLAYERS)
    )
    keys_df = materialize(aggregate(valid_df, ["player"], {"n_rows": "count(*)"}))
    return fit_split(keys_df, "player").assign(keys_df)


def train_val_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split existing and new players about 80/20, keeping assignments stable as data is added."""
    existing_df = tables.read_table(spark, data_dir, tables.PLAYERS)
    updates_df = clean.null_markers(
        tables.read_table(spark, data_dir, tables.UPDATES), ["player"]
    )
    incoming_df = updates_df.selectExpr("player", "true AS is_new")
    valid_df = players.filter_valid_player_keys(
        existing_df.selectExpr("player", "false AS is_new").union(incoming_df)
    )
    return Split("player").assign(
        aggregate(valid_df, ["player"], {"is_new": "bool_and(is_new)"})
    )


JOBS = (prepare_training_set, augment_features, train_val_split, train_val_split_approx)
