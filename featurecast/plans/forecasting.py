"""Jobs that train, compare, save and apply the market-value forecasters.

All jobs share the same samples, scale factor and train/validation split of the players. Values are
scaled by the typical monthly value unless a job states otherwise.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressor, Regressor
from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.operators import forecasters, metrics, sequences
from featurecast.operators.fitted import Statistics
from featurecast.operators.forecasters import Forecaster, ForecasterSpec
from featurecast.operators.linear_forecaster import (
    fit_least_squares,
    summarize_samples,
    train_with_interactions,
    train_in_epochs,
    train_linear,
    build_weight_table,
)
from featurecast.operators.mllib_forecaster import SAMPLES_PER_TASK, train_mllib
from featurecast.operators.quantiles import percentiles
from featurecast.operators.split import TRAIN, VAL, Split, fit_split
from featurecast.plans import panel
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.scratch import materialize, resolve_output_folder
from featurecast.sources.csv_files import csv_sink, publish_csv
from featurecast.sources.model_store import load_models, save_models

UNIVARIATE = ForecasterSpec("univariate", ("value",))
MULTIVARIATE = ForecasterSpec("multivariate", presets.MODEL_CHANNELS)
MULTI_HORIZON = ForecasterSpec(
    "encdec_seq", presets.MODEL_CHANNELS, presets.HORIZON, epochs=30
)
STANDARD_MODELS = (UNIVARIATE, MULTIVARIATE, MULTI_HORIZON)
STANDARD_NAMES = tuple(spec.name for spec in STANDARD_MODELS)

NONLINEAR = ForecasterSpec(
    "nonlinear", presets.MODEL_CHANNELS, proportional=("ga_p90", "injury_games_share")
)
BOOSTED_TREES = ForecasterSpec("boosted_trees", presets.MODEL_CHANNELS)

LEAST_SQUARES = ForecasterSpec("least_squares", presets.MODEL_CHANNELS, presets.HORIZON)
BOOSTED_SEQUENCE = "boosted_seq"

SCORED_COLUMNS = ("player", "step", "horizon", "split", "label", "prediction")


@dataclass(frozen=True)
class TrainingRun:
    """Fitted models with their unscaled source series and scaled train/validation samples."""

    series: DataFrame
    stats: Statistics
    samples: DataFrame
    models: Sequence[Forecaster]

    def validation_metrics(self) -> DataFrame:
        """Return each model's metrics on the validation split, pooled across horizons."""
        val_df = self.samples.filter(f"split = '{VAL}'")
        metrics_df = metrics.model_comparison(
            forecasters.predict(self.models, val_df),
            [model.spec.name for model in self.models],
            extra={"val_players": "count_if(is_latest AND horizon = 1)"},
        )
        scale_expr = f"{panel.get_scale_literal(self.stats)} AS scale"
        report = metrics_df.selectExpr(
            "model", "val_players", scale_expr, "n", "mae", "rmse", "r2"
        )
        return report.coalesce(1)


def train(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[ForecasterSpec],
    estimator: Regressor | None = None,
) -> TrainingRun:
    """Train forecasters on exactly 80% of the players who have samples.

    The models are linear in their clipped inputs unless an MLlib ``estimator`` is given.
    """
    run, specs = prepare_training_run(
        spark, data_dir, specs, for_mllib=estimator is not None
    )
    if estimator is None:
        return replace(run, models=train_linear(run.samples, specs))
    return replace(
        run, models=[train_mllib(run.samples, spec, estimator) for spec in specs]
    )


def prepare_training_run(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[ForecasterSpec],
    for_mllib: bool = False,
) -> tuple[TrainingRun, list[ForecasterSpec]]:
    """Return a run with samples but no models yet, and the specs with fitted clip bounds.

    Linear models stream over the samples, whereas MLlib holds them in memory. With ``for_mllib``,
    more samples therefore increase the number of tasks rather than the size of each task.
    """
    channels = list(dict.fromkeys(name for spec in specs for name in spec.channels))
    series = materialize(panel.read_series(spark, data_dir, channels))
    if for_mllib:
        series = sequences.split_long_series(series, "player", SAMPLES_PER_TASK)
    stats, (split, specs) = run_concurrently(
        spark,
        lambda: panel.fit_series_scale(series),
        lambda: fit_split_and_clip_bounds(series, specs),
    )
    samples = sequences.build_window_samples(
        split.assign(panel.in_scaled_units(series, stats)), channels
    )
    return TrainingRun(series, stats, samples, []), specs


def fit_split_and_clip_bounds(
    series: DataFrame, specs: Sequence[ForecasterSpec]
) -> tuple[Split, list[ForecasterSpec]]:
    """Fit the train/validation split and the clip bounds of the form channels.

    Only players who have samples are split. The bounds are percentiles of the training split.
    """
    eligible_series = sequences.filter_series_with_samples(series)
    split = fit_split(eligible_series, "player")
    form_channels = [name for name in presets.FORM_CHANNELS if name in series.columns]
    if not form_channels:
        return split, list(specs)
    train_df = sequences.unpack_series(
        split.assign(eligible_series).filter(f"split = '{TRAIN}'"), form_channels
    )
    channel_percentiles = percentiles(
        train_df, form_channels, list(presets.CLIP_PERCENTILES)
    )
    clip_bounds = {
        name: bounds
        for name, bounds in channel_percentiles.items()
        if None not in bounds
    }
    return split, [spec.clipped_to(clip_bounds) for spec in specs]


def train_boosted_sequence(spark: SparkSession, data_dir: str) -> TrainingRun:
    """Train boosted trees for three horizons and a least-squares baseline on the same inputs.

    The trees fit the residuals of a base model with interaction terms between market value and
    the goal contribution and injury channels.
    """
    run, (spec,) = prepare_training_run(
        spark, data_dir, [LEAST_SQUARES], for_mllib=True
    )
    interaction_spec = replace(spec, proportional=NONLINEAR.proportional).clipped_to(
        spec.limits
    )
    summaries = summarize_samples(run.samples, [interaction_spec])
    gbt = GBTRegressor(
        maxIter=10, maxDepth=3, minInstancesPerNode=100, seed=presets.SEED
    )
    base_model = train_in_epochs(interaction_spec, summaries)
    boosted_model = train_mllib(
        run.samples, replace(spec, name=BOOSTED_SEQUENCE), gbt, base_model
    )
    return replace(
        run, models=[boosted_model, fit_least_squares(spec, summaries.get(TRAIN))]
    )


def forecast_from_latest_history(
    series: DataFrame, models: Sequence[Forecaster], stats: Statistics
) -> DataFrame:
    """Forecast values in currency units for every player whose latest 12 months have no gaps."""
    channels = list(
        dict.fromkeys(name for model in models for name in model.spec.channels)
    )
    latest_histories = sequences.get_latest_histories(series, channels).selectExpr(
        "*", "element_at(value, -1) AS newest_value"
    )
    forecasts = forecasters.predict(
        models, panel.in_scaled_units(latest_histories, stats)
    ).selectExpr(
        "player",
        "model",
        "horizon",
        "step",
        "newest_value",
        f"prediction * {panel.get_scale_literal(stats)} AS prediction",
    )
    return (
        forecasts
        if all(model.n_train for model in models)
        else forecasts.filter("false")
    )


def forecast_univariate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a one-month-ahead forecaster on the last 12 values, and score every sample.

    Writes the validation metrics to ``metrics``.
    """
    return _train_and_score(spark, data_dir, output_dir, UNIVARIATE).drop("horizon")


def forecast_multivariate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a one-month-ahead forecaster on 12 months of value and form, and score every sample.

    Writes the validation metrics to ``metrics``.
    """
    return _train_and_score(spark, data_dir, output_dir, MULTIVARIATE).drop("horizon")


def forecast_multi_horizon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a three-horizon forecaster on 12 months of value and form, and score every sample.

    Writes the validation metrics, pooled across horizons, to ``metrics``.
    """
    return _train_and_score(spark, data_dir, output_dir, MULTI_HORIZON)


def forecast_nonlinear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a one-month-ahead forecaster with interaction terms, and score every sample.

    The goal contribution and injury channels interact with market value. The model fits the
    training samples better than any linear model, and clips the form channels as tightly as that
    constraint allows. Writes the validation metrics to ``metrics``.
    """
    run, (spec,) = prepare_training_run(spark, data_dir, [NONLINEAR])
    run = replace(run, models=[train_with_interactions(run.samples, spec)])
    return _score_run(spark, run, output_dir).drop("horizon")


def forecast_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one-month-ahead boosted trees as a nonparametric challenger, and score every sample.

    Writes the validation metrics to ``metrics``.
    """
    gbt = GBTRegressor(
        maxIter=BOOSTED_TREES.epochs,
        maxDepth=3,
        minInstancesPerNode=20,
        seed=presets.SEED,
    )
    return _train_and_score(spark, data_dir, output_dir, BOOSTED_TREES, gbt).drop(
        "horizon"
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three forecasters on the same split, save them, and compare validation metrics.

    The metrics of ``encdec_seq`` pool three horizons, so they reflect a harder task than those of
    the other two models. Writes ``models`` and ``metrics``.
    """
    folder = resolve_output_folder(spark, output_dir)
    run = _train_and_save(spark, data_dir, folder)
    return publish_csv(run.validation_metrics(), f"{folder}/metrics")


def nonlinear_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save boosted trees for three horizons, and compare them with a linear baseline.

    The trees fit the residuals of a base model with interaction terms between market value and
    the goal contribution and injury channels. Both forecasters use the same clipped inputs, and
    all predictions come from the reloaded models. Writes ``models``, and writes the validation
    metrics, pooled across horizons, to ``metrics``.
    """
    folder = resolve_output_folder(spark, output_dir)
    run = train_boosted_sequence(spark, data_dir)
    save_models(spark, f"{folder}/models", run.models, run.stats)

    model_names = [BOOSTED_SEQUENCE, LEAST_SQUARES.name]
    (boosted_model, linear_model), _ = load_models(
        spark, f"{folder}/models", model_names
    )
    csv_sink(
        replace(run, models=[boosted_model, linear_model]).validation_metrics(),
        f"{folder}/metrics",
    )
    samples = linear_model.with_forecasts(
        run.samples.filter(f"{linear_model.n_train} > 0"), "linear"
    )
    return forecasters.predict([boosted_model], samples).selectExpr(
        *SCORED_COLUMNS, "linear[horizon - 1] AS linear_prediction"
    )


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three forecasters' per-epoch losses, to assess convergence and overfitting."""
    return forecasters.loss_curve(spark, train(spark, data_dir, STANDARD_MODELS).models)


def score_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the three forecasters, then reload them to forecast the upcoming months.

    Forecasts are in currency units. Writes ``models``.
    """
    folder = resolve_output_folder(spark, output_dir)
    run = _train_and_save(spark, data_dir, folder)
    return forecast_from_latest_history(
        run.series, *load_models(spark, f"{folder}/models", STANDARD_NAMES)
    )


def forecast_players(spark: SparkSession, data_dir: str, models_dir: str) -> DataFrame:
    """Forecast the upcoming months with the three forecasters saved in ``models_dir``."""
    models, stats = load_models(spark, models_dir, STANDARD_NAMES)
    series = panel.read_series(spark, data_dir, presets.MODEL_CHANNELS)
    return forecast_from_latest_history(series, models, stats)


def model_persist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the three forecasters, and return all weights of the reloaded models.

    ``lag`` is the number of months before the latest month and is null for the intercept. Form
    channel weights apply to inputs clipped to the saved bounds. Writes ``models``.
    """
    folder = resolve_output_folder(spark, output_dir)
    _train_and_save(spark, data_dir, folder)
    models, _ = load_models(spark, f"{folder}/models", STANDARD_NAMES)
    return build_weight_table(spark, models)


def _train_and_save(spark: SparkSession, data_dir: str, folder: str) -> TrainingRun:
    run = train(spark, data_dir, STANDARD_MODELS)
    save_models(spark, f"{folder}/models", run.models, run.stats)
    return run


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    spec: ForecasterSpec,
    estimator: Regressor | None = None,
) -> DataFrame:
    return _score_run(spark, train(spark, data_dir, [spec], estimator), output_dir)


def _score_run(
    spark: SparkSession, run: TrainingRun, output_dir: str | None
) -> DataFrame:
    csv_sink(
        run.validation_metrics(), f"{resolve_output_folder(spark, output_dir)}/metrics"
    )
    predictions = forecasters.predict(run.models, run.samples)
    return predictions.select(*SCORED_COLUMNS)


JOBS = (
    forecast_univariate,
    forecast_multivariate,
    forecast_multi_horizon,
    forecast_nonlinear,
    forecast_boosted_trees,
    model_comparison,
    nonlinear_model_comparison,
    loss_curve,
    score_saved_models,
    model_persist,
)
