"""Restartable pipeline that ingests raw CSV files and publishes a value forecast per player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.functions.numeric import is_finite
from featurecast.operators import forecasters, metrics
from featurecast.operators.split import VAL
from featurecast.plans import baseline, features, forecasting, ingest, panel, players
from featurecast.plans.end_to_end import Inputs, run_stages
from featurecast.plans.forecasting import BOOSTED_SEQUENCE
from featurecast.runtime.scratch import resolve_output_folder
from featurecast.sources import csv_files, tables
from featurecast.sources.deliveries import LINE_KEYS
from featurecast.sources.model_store import load_models, save_models

METRICS_SCHEMA = "horizon int, n bigint, mae double, rmse double, r2 double"


def load(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Ingest the raw CSV records and write ``clean`` and ``quarantine``."""
    records = ingest.read_raw_records(spark, folder, *inputs)
    ingest.ingest_delivery(records, folder, ingest.store_clean_rows)


def publish_features(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Build the feature table from ``clean`` and write ``features`` and ``manifest``."""
    features.publish_feature_table(spark.read.parquet(f"{folder}/clean"), folder)


def train(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Train and write ``models``, per-player ``series`` and the saved model's ``metrics``."""
    run = forecasting.train_boosted_sequence(spark, inputs.data_dir)
    save_models(spark, f"{folder}/models", run.models[:1], run.stats)
    tables.store(run.series, f"{folder}/series")

    models, stats = load_models(spark, f"{folder}/models", [BOOSTED_SEQUENCE])
    predictions = forecasters.predict(
        models, run.samples.filter(f"split = '{VAL}'")
    ).selectExpr(
        "explode(array(horizon, NULL)) AS horizon",
        *(
            f"{name} * {panel.get_scale_literal(stats)} AS {name}"
            for name in ("label", "prediction")
        ),
    )
    metrics_df = metrics.regression_metrics(predictions, ["horizon"])
    csv_files.csv_sink(metrics_df.coalesce(1), f"{folder}/metrics")


def forecast(spark: SparkSession, inputs: Inputs, folder: str) -> None:
    """Write ``forecasts`` from the outputs of the earlier stages, without refitting."""
    series = spark.read.parquet(f"{folder}/series")
    latest_values = series.selectExpr(
        "player",
        "element_at(steps, -1) AS step",
        "element_at(value, -1) AS newest_value",
    )
    players_df = baseline.with_baseline_parameters(
        players.with_features(spark.read.parquet(f"{folder}/clean"))
    )
    latest_players = players.get_latest_player_rows(
        players_df, [*LINE_KEYS, *baseline.PARAMETERS], LINE_KEYS
    )
    baseline_forecasts = baseline.apply_mean_reversion(
        latest_players.join(latest_values, "player", "left")
    )

    artifacts = load_models(spark, f"{folder}/models", [BOOSTED_SEQUENCE])
    metrics_df = csv_files.read_published_csv(
        spark, f"{folder}/metrics", METRICS_SCHEMA
    )
    model_forecasts = (
        forecasting.forecast_from_latest_history(series, *artifacts)
        .join(F.broadcast(metrics_df), "horizon", "left")
        .selectExpr(
            "player",
            "horizon",
            f"greatest(if({is_finite('prediction')}, prediction, newest_value), 0) AS modelled",
            "rmse AS val_rmse",
        )
    )
    forecasts = baseline_forecasts.join(
        model_forecasts, ["player", "horizon"], "left"
    ).selectExpr(
        "player",
        "horizon",
        *LINE_KEYS,
        "step",
        "if(modelled IS NULL, 'baseline', 'model') AS source",
        "newest_value",
        "prediction AS baseline_prediction",
        "coalesce(modelled, prediction) AS prediction",
        "val_rmse",
    )
    tables.store(forecasts, f"{folder}/forecasts")


STAGES = (load, publish_features, train, forecast)


def publish_value_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Publish a three-month value forecast for every ingested player and return the stored table.

    Players are read from the CSV file or folder at ``csv_path`` if set, otherwise from the raw
    files table, keeping the last record per player. ``source`` is ``model`` (boosted trees) when
    the latest 12 months are all observed, and ``baseline`` (mean-reversion fallback) otherwise.
    ``val_rmse`` is the model's RMSE at that horizon on held-out players. All amounts are in
    currency units, including in ``metrics``, where the null-horizon row aggregates all three.

    Rerunning into the same folder resumes after the last completed stage, like ``end_to_end_run``.
    """
    folder = resolve_output_folder(spark, output_dir)
    source_path = csv_path or tables.table_path(data_dir, tables.RAW_FILES)
    run_stages(
        spark, STAGES, Inputs(data_dir, csv_path, single_line), source_path, folder
    )
    return spark.read.parquet(f"{folder}/forecasts")


JOBS = (publish_value_forecasts,)
