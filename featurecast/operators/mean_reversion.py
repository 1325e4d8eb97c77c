"""Mean-reversion forecasts, which decay toward a long-run level and require no training."""

from pyspark.sql import DataFrame

from featurecast import presets
from featurecast.functions.numeric import clip_lower
from featurecast.functions.sql import aggregate, double, quoted, with_expressions

# Above this persistence, a series is close to a random walk and has no meaningful long-run level.
MAX_PERSISTENCE = 0.99


def forecast_mean_reversion(
    df: DataFrame,
    last_value: str = "newest_value",
    anchor: str = "anchor",
    alpha: str = "alpha",
    trend: str = "trend",
    volatility: str = "volatility",
    horizon: int = presets.HORIZON,
) -> DataFrame:
    """Explode each row by ``horizon``, starting at 1, and add ``prediction`` and ``step_std``.

    The long-run level is the trend-adjusted anchor. The last value's deviation from it decays by
    a factor of ``alpha`` per step, and predictions are floored at 0. ``step_std`` is the standard
    deviation of a single step.
    """
    level = f"({quoted(anchor)} * (1 + {quoted(trend)}))"
    forecast = f"({level} + power({quoted(alpha)}, horizon) * ({quoted(last_value)} - {level}))"
    return with_expressions(
        df.selectExpr("*", f"explode(sequence(1, {int(horizon)})) AS horizon"),
        {
            "prediction": clip_lower(forecast, 0),
            "step_std": f"{quoted(volatility)} * {quoted(last_value)}",
        },
    )


def estimate_mean_reversion(
    panel: DataFrame,
    key: str,
    step: str,
    value: str,
    min_pairs: int = presets.HISTORY_LENGTH,
) -> DataFrame:
    """Fit an AR(1) model for each entity with at least ``min_pairs`` pairs of consecutive steps.

    ``alpha`` is the slope, ``long_run_value`` the fixed point, and ``volatility`` the residual RMSE
    divided by the mean lagged value. All are null for a constant series.
    The window functions and the aggregation share one shuffle by entity.
    """
    ordered_window = f"OVER (PARTITION BY {quoted(key)} ORDER BY {quoted(step)})"
    entity_window = f"OVER (PARTITION BY {quoted(key)})"
    pairs_df = panel.selectExpr(
        quoted(key),
        f"lag({quoted(value)}) {ordered_window} AS _x",
        f"{quoted(value)} AS _y",
        f"{quoted(step)} - lag({quoted(step)}) {ordered_window} AS _gap",
    ).filter("_gap = 1")
    fitted_df = pairs_df.selectExpr(
        "*",
        f"regr_slope(_y, _x) {entity_window} AS _slope",
        f"regr_intercept(_y, _x) {entity_window} AS _intercept",
    )
    is_mean_reverting = f"abs(_slope) <= {double(MAX_PERSISTENCE)}"
    estimates = {
        "n_pairs": "CAST(count(*) AS INT)",
        "alpha": "max(_slope)",
        "long_run_value": f"max(if({is_mean_reverting}, _intercept / (1 - _slope), NULL))",
        "volatility": "try_divide(sqrt(avg(power(_y - _intercept - _slope * _x, 2))), avg(_x))",
    }
    return aggregate(fitted_df, [key], estimates).filter(f"n_pairs >= {int(min_pairs)}")
