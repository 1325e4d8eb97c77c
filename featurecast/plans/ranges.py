"""Job that computes prediction intervals for player value forecasts."""

import sys

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.numeric import clip_to_range
from featurecast.functions.sql import aggregate, double, with_expressions
from featurecast.operators import forecasters, sequences
from featurecast.operators.forecasters import ForecasterSpec
from featurecast.operators.linear_forecaster import fit_least_squares, summarize_samples
from featurecast.operators.quantiles import percentiles
from featurecast.operators.split import TRAIN, VAL
from featurecast.plans import forecasting, panel
from featurecast.runtime.scratch import materialize, resolve_output_folder
from featurecast.sources.csv_files import csv_sink

RELATIVE = ForecasterSpec("relative", presets.MODEL_CHANNELS, presets.HORIZON)
BOUNDS = {"low_value": 0.1, "high_value": 0.9}

# Base relative monthly volatility, so a value that was flat for a year still gets an interval.
LEAST_SWING = 0.1


def forecast_value_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an 80% prediction interval for each of the next three monthly values.

    Values are normalized by each sample's history mean, so low- and high-value players share one
    model. An interval is a least-squares forecast plus percentiles of the training residuals,
    scaled by the player's volatility. Returns intervals in currency units for every sample and for
    each player's latest 12 months, labelled as split ``future``. Writes the validation coverage
    and mean interval width per horizon to ``coverage``.
    """
    channels = presets.MODEL_CHANNELS
    horizons = range(presets.HORIZON)
    series = materialize(panel.read_series(spark, data_dir, channels))
    split, (spec,) = forecasting.fit_split_and_clip_bounds(series, [RELATIVE])
    samples = _normalize_by_history_level(
        sequences.build_window_samples(split.assign(series), channels)
    )
    train_df = samples.filter(f"split = '{TRAIN}'")
    model = fit_least_squares(spec, summarize_samples(train_df, [spec]).get(TRAIN))

    residuals = [
        f"(targets[{h}] - forecasts[{h}]) / swing AS error{h}" for h in horizons
    ]
    residuals = model.with_forecasts(train_df, "forecasts").selectExpr(*residuals)
    margins = percentiles(
        materialize(residuals), residuals.columns, list(BOUNDS.values())
    ).values()

    def predict_intervals(df: DataFrame) -> DataFrame:
        bound_exprs = []
        for name, horizon_margins in zip(
            BOUNDS, zip(*margins, strict=True), strict=True
        ):
            margin = f"array({', '.join(map(double, horizon_margins))})[horizon - 1]"
            bound = clip_to_range(
                f"level * (prediction + swing * {margin})", 0, sys.float_info.max
            )
            bound_exprs.append(f"{bound} AS {name}")
        predictions = forecasters.predict([model], df.filter(f"{model.n_train} > 0"))
        keys = ["player", "step", "horizon", "split"]
        return predictions.selectExpr(
            *keys, "outcomes[horizon - 1] AS label", *bound_exprs
        )

    coverage_aggs = {
        "n": "count(*)",
        "coverage": "avg(int(label BETWEEN low_value AND high_value))",
        "mean_width": "avg(high_value - low_value)",
    }
    coverage = aggregate(
        predict_intervals(samples.filter(f"split = '{VAL}'")),
        ["horizon"],
        coverage_aggs,
    )
    csv_sink(
        coverage.coalesce(1), f"{resolve_output_folder(spark, output_dir)}/coverage"
    )
    latest_histories = sequences.get_latest_histories(series, channels).selectExpr(
        "*", "'future' AS split", "CAST(NULL AS ARRAY<DOUBLE>) AS targets"
    )
    return predict_intervals(
        samples.drop("is_latest").unionByName(
            _normalize_by_history_level(latest_histories)
        )
    )


def _normalize_by_history_level(samples: DataFrame) -> DataFrame:
    """Divide values by their history mean (``level``) and add monthly volatility (``swing``).

    No history value can exceed 12 times the mean. Targets are clipped to the same bound so that a
    jump from near zero cannot dominate the fit; ``outcomes`` keeps the original targets.
    """
    n_months = presets.HISTORY_LENGTH
    history_mean = " + ".join(f"value[{i}] / {n_months}" for i in range(n_months))
    total_abs_change = " + ".join(
        f"abs(value[{i}] - value[{i - 1}]) / level" for i in range(1, n_months)
    )
    return with_expressions(
        samples.selectExpr(
            "*", f"greatest({history_mean}, {double(presets.VALUE_FLOOR)}) AS level"
        ),
        {
            "value": "transform(value, cell -> cell / level)",
            "targets": f"transform(targets, cell -> least(cell / level, {n_months}))",
            "outcomes": "targets",
            "swing": f"{double(LEAST_SWING)} + ({total_abs_change}) / {n_months - 1}",
        },
    )


JOBS = (forecast_value_ranges,)
