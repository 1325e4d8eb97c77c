"""A job that estimates market value from features, for players with no value or no history."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.numeric import finite_or, weighted_sum
from featurecast.functions.sql import double, string, with_expressions
from featurecast.operators import clean, fitted, metrics
from featurecast.operators.least_squares import summarize_rows
from featurecast.operators.quantiles import percentiles
from featurecast.operators.split import TRAIN, VAL, fit_split
from featurecast.plans.players import read_featured_players
from featurecast.runtime.scratch import materialize, resolve_output_folder
from featurecast.sources.csv_files import csv_sink

RAW_INPUTS = ("age", "appearance", "minutes_played", "award")

# Exclude the value ratios: they are derived from the label and would cause target leakage.
NUMERIC_INPUTS = (
    *RAW_INPUTS,
    "is_winger",
    *(name for name in presets.NUMERIC_FEATURES if not name.startswith("value_")),
)
CATEGORIES = {
    "role_group": tuple(presets.ROLE_KEYWORDS),
    "career_stage": presets.CAREER_STAGES,
}

# These features affect value multiplicatively, so their squares and interactions are inputs too.
COMPOUNDING = ("age", "minutes_played", "award", "ga_p90")
RIDGE = 1e-3

# Clip bounds extend at most FENCE_WIDTHS times the width of the BULK_PERCENTILES range beyond
# that range. They are also capped at LARGEST_INPUT so that products and squares stay finite.
BULK_PERCENTILES = (0.05, 0.95)
FENCE_WIDTHS = 10
LARGEST_INPUT = 1e30


def estimate_values(features_df: DataFrame) -> DataFrame:
    """Return the ``split``, ``label`` and ``prediction`` for each row of the feature table."""
    df = clean.replace_non_finite(features_df, NUMERIC_INPUTS, fill=None).selectExpr(
        "row_id", f"{finite_or('current_value')} AS label", *NUMERIC_INPUTS, *CATEGORIES
    )
    df = fit_split(df.filter("label IS NOT NULL"), "row_id").assign(df)
    df = with_expressions(df, {"split": "if(label IS NULL, 'unlabeled', split)"})
    clip_limits = _fit_clip_bounds(df.filter(f"split = '{TRAIN}'"))
    df = materialize(fitted.winsorize(df, NUMERIC_INPUTS, clip_limits))
    value_expr = _fit_valuation_expr(df.filter(f"split = '{TRAIN}'"))
    return df.selectExpr(
        "row_id", "split", "label", f"greatest({value_expr}, 0D) AS prediction"
    )


def estimate_value_from_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the market value of every player row from age, playing time, awards and form.

    Trains a ridge regression on exactly 80% of the rows with a finite value. Inputs are clipped to
    their training percentiles, so outliers do not produce extreme predictions. Writes the
    validation metrics to ``metrics``.
    """
    predictions_df = estimate_values(read_featured_players(spark, data_dir))
    metrics_df = metrics.regression_metrics(predictions_df.filter(f"split = '{VAL}'"))
    csv_sink(metrics_df, f"{resolve_output_folder(spark, output_dir)}/metrics")
    return predictions_df


def _fit_clip_bounds(train_df: DataFrame) -> fitted.Statistics:
    """Fit percentile clip bounds, tightening them where outliers distort the tail percentiles."""
    clip_limits: fitted.Statistics = {"lower": {}, "upper": {}}
    quantiles_by_col = percentiles(
        train_df, NUMERIC_INPUTS, [*presets.CLIP_PERCENTILES, *BULK_PERCENTILES]
    )
    for name, quantiles in quantiles_by_col.items():
        lower, upper, p05, p95 = (
            min(max(q or 0, -LARGEST_INPUT), LARGEST_INPUT) for q in quantiles
        )
        margin = FENCE_WIDTHS * max(p95 - p05, 1)
        clip_limits["lower"][name] = max(lower, p05 - margin)
        clip_limits["upper"][name] = min(upper, p95 + margin)
    return clip_limits


def _fit_valuation_expr(train_df: DataFrame) -> str:
    """Fit the regression and return it as a SQL expression, or 0 if there is no training data."""
    terms = _build_regression_terms()
    design_df = train_df.selectExpr(
        f"array({', '.join(terms)}) AS terms", "array(label) AS label"
    )
    summary = summarize_rows(design_df, {"terms": len(terms), "label": 1}, "'all'").get(
        "all"
    )
    if summary is None:
        return double(0)
    intercept, *slopes = summary.regression(["terms"], "label").solve(RIDGE)[:, 0]
    return f"{double(intercept)} + {weighted_sum(zip(terms, slopes, strict=True))}"


def _build_regression_terms() -> list[str]:
    """Build SQL terms for numeric inputs, null indicators, one-hot categories and interactions."""
    numeric_terms = {name: f"coalesce({name}, 0D)" for name in NUMERIC_INPUTS}
    null_indicators = [f"if({name} IS NULL, 1D, 0D)" for name in RAW_INPUTS]
    one_hot_terms = [
        f"if({name} = {string(category)}, 1D, 0D)"
        for name, categories in CATEGORIES.items()
        for category in categories
    ]
    interaction_terms = [
        f"{numeric_terms[a]} * {numeric_terms[b]}"
        for a, b in combinations_with_replacement(COMPOUNDING, 2)
    ]
    return [
        *numeric_terms.values(),
        *null_indicators,
        *one_hot_terms,
        *interaction_terms,
    ]


JOBS = (estimate_value_from_features,)
