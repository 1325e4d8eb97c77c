"""Resumable end-to-end pipeline from raw CSV files to saved forecasters and their metrics."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.operators import forecasters, metrics, sequences
from featurecast.operators.linear_forecaster import train_linear
from featurecast.operators.split import VAL
from featurecast.plans import features, ingest, quality, training_set
from featurecast.plans.forecasting import STANDARD_MODELS, STANDARD_NAMES
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.scratch import materialize, resolve_output_folder
from featurecast.sources import csv_files, tables
from featurecast.sources.deliveries import LINE_KEYS
from featurecast.sources.model_store import load_models, save_models
from featurecast.sources.progress import ProgressTracker

METRICS_SCHEMA = (
    "model string, feature_rows bigint, n bigint, mae double, rmse double, r2 double"
)


class Inputs(NamedTuple):
    """The data directory, an optional path that overrides its CSV files, and the CSV read mode."""

    data_dir: str
    csv_path: str | None
    single_line: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[Callable[[SparkSession, Inputs, str], None]],
    inputs: Inputs,
    csv_source: str,
    folder: str,
) -> None:
    """Run the stages in order, skipping those already completed in ``folder`` for the same input."""
    input_paths = [csv_source, tables.table_path(inputs.data_dir, tables.SNAPSHOTS)]
    progress = ProgressTracker(
        spark, folder, input_paths, settings=f"single_line={inputs.single_line}"
    )
    for stage in stages:
        if stage.__name__ not in progress.finished:
            stage(spark, inputs, folder)
            progress.finish(stage.__name__)


def load(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Ingest the CSV files and write ``clean`` and ``quarantine``."""
    records = ingest.read_records(spark, folder, *inputs)
    ingest.ingest_delivery(records, folder, ingest.store_clean_rows)


def publish(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Write ``profile``, ``features`` and ``manifest`` from the clean rows."""
    clean_df = spark.read.parquet(f"{folder}/clean")
    run_concurrently(
        spark,
        lambda: csv_files.csv_sink(
            quality.profile_delivery(clean_df), f"{folder}/profile"
        ),
        lambda: features.publish_feature_table(clean_df, folder),
    )


def prepare_samples(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Write ``training_set`` from the published features."""
    snapshots = tables.read_table(spark, inputs.data_dir, tables.SNAPSHOTS)
    required_columns = [*LINE_KEYS, "player", "current_value", *presets.FORM_CHANNELS]
    features_df = materialize(
        features.read_feature_table(spark, folder).select(*required_columns)
    )
    training_set.write_training_set(features_df, LINE_KEYS, snapshots, folder)


def train(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Train the standard forecasters and write ``models`` and ``loss_curve``."""
    samples, stats = training_set.read_training_set(spark, folder)
    models = train_linear(
        sequences.add_channel_histories(samples, presets.MODEL_CHANNELS),
        STANDARD_MODELS,
    )
    save_models(spark, f"{folder}/models", models, stats)
    csv_files.csv_sink(
        forecasters.loss_curve(spark, models).coalesce(1), f"{folder}/loss_curve"
    )


def score(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Evaluate the saved models on the validation split and write ``metrics``."""
    samples, _ = training_set.read_training_set(spark, folder)
    val_df = sequences.add_channel_histories(
        samples.filter(f"split = '{VAL}'"), presets.MODEL_CHANNELS
    )
    models, _ = load_models(spark, f"{folder}/models", STANDARD_NAMES)
    metrics_df = metrics.model_comparison(
        forecasters.predict(models, val_df), STANDARD_NAMES
    )
    feature_rows_expr = (
        f"{features.read_manifest(spark, folder).first().row_count}L AS feature_rows"
    )
    report = metrics_df.selectExpr("model", feature_rows_expr, "n", "mae", "rmse", "r2")
    csv_files.csv_sink(report.coalesce(1), f"{folder}/metrics")


STAGES = (load, publish, prepare_samples, train, score)


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Run the full pipeline, from CSV ingestion to model evaluation, and return the metrics.

    CSV files are read from ``csv_path`` if given, otherwise from ``data_dir``. Each stage reads
    only the pipeline inputs and the persisted output of earlier stages, and overwrites its own
    output. Completed stages are recorded in ``progress.json``. A rerun with the same output folder
    resumes after them, unless the input files have changed, in which case all stages run again.
    """
    folder = resolve_output_folder(spark, output_dir)
    inputs = Inputs(data_dir, csv_path, single_line)
    run_stages(
        spark,
        STAGES,
        inputs,
        ingest.resolve_csv_source(spark, data_dir, csv_path),
        folder,
    )
    return csv_files.read_published_csv(spark, f"{folder}/metrics", METRICS_SCHEMA)


JOBS = (end_to_end_run,)
