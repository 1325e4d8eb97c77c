"""Transforms that depend on table-level statistics.

Each ``fit_*`` function computes summary statistics. The matching transform inlines them as
literals, so it needs no join and supports streaming. If ``stats`` is omitted, the transform fits
on its own input. A statistic with no data is None, and results derived from it are null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from featurecast import presets
from featurecast.functions.numeric import (
    EPSILON,
    clip_lower,
    clip_to_range,
    finite_or,
    nan_as_null,
    weighted_sum,
)
from featurecast.functions.sql import double, quoted, with_expressions
from featurecast.operators.quantiles import percentiles

# Keyed by statistic, then column: {"median": {"age": 24.5}}. JSON-serializable; merge with ``|``.
Statistics = dict[str, dict[str, float | None]]


def fit_medians(
    df: DataFrame, cols: Sequence[str], rank_error: float = 0
) -> Statistics:
    """Compute column medians, including infinities. Even counts average the two middle values."""
    quantiles = percentiles(df, cols, [0.5], rank_error)
    return {"median": {name: median for name, (median,) in quantiles.items()}}


def fit_ranges(df: DataFrame, cols: Sequence[str]) -> Statistics:
    """Compute the minimum, maximum and mean of each column's finite values in one scan."""
    agg_specs = [
        (statistic, name) for statistic in ("min", "max", "mean") for name in cols
    ]
    row = df.selectExpr(
        *(f"{stat}({finite_or(quoted(name))})" for stat, name in agg_specs)
    ).first()
    stats: Statistics = {}
    for (statistic, name), value in zip(agg_specs, row, strict=True):
        stats.setdefault(statistic, {})[name] = value
    return stats


def fit_clip_limits(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: tuple[float, float] = presets.CLIP_PERCENTILES,
    rank_error: float = 0,
) -> Statistics:
    """Compute each column's lower and upper clip limits at the given percentiles."""
    quantiles = percentiles(df, cols, probabilities, rank_error)
    return {
        "lower": {name: lower for name, (lower, _) in quantiles.items()},
        "upper": {name: upper for name, (_, upper) in quantiles.items()},
    }


def fit_scale(
    df: DataFrame, basis: str, floor: float = presets.VALUE_FLOOR, rank_error: float = 0
) -> Statistics:
    """Compute the median of the finite ``basis`` values after clipping to a positive floor."""
    floored_df = df.selectExpr(
        f"{clip_lower(finite_or(quoted(basis)), floor)} AS floored"
    )
    return {
        "scale": {
            basis: percentiles(floored_df, ["floored"], [0.5], rank_error)["floored"][0]
        }
    }


def impute_median(
    df: DataFrame, cols: Sequence[str], stats: Statistics | None = None
) -> DataFrame:
    """Replace null and NaN with the column's median."""
    medians = (stats or fit_medians(df, cols))["median"]
    return with_expressions(
        df,
        {
            name: f"coalesce({nan_as_null(quoted(name))}, {double(medians[name])})"
            for name in cols
        },
    )


def minmax_rescale(
    df: DataFrame,
    col: str,
    lo: float,
    hi: float,
    output: str,
    stats: Statistics | None = None,
) -> DataFrame:
    """Add the column min-max scaled from its fitted range to [``lo``, ``hi``].

    A constant column maps to ``lo``. Values outside the fitted range are not clipped.
    """
    stats = stats or fit_ranges(df, [col])
    col_min = double(stats["min"][col])
    col_max = double(stats["max"][col])
    normalized = f"({nan_as_null(quoted(col))} - {col_min}) / ({col_max} - {col_min} + {double(EPSILON)})"
    return with_expressions(
        df, {output: f"{double(lo)} + {double(hi - lo)} * ({normalized})"}
    )


def add_centered_score(
    df: DataFrame,
    weights: Mapping[str, float],
    output: str,
    stats: Statistics | None = None,
) -> DataFrame:
    """Add the weighted sum of the mean-centered columns."""
    means = (stats or fit_ranges(df, list(weights)))["mean"]
    score = weighted_sum(
        (f"({nan_as_null(quoted(name))} - {double(means[name])})", weight)
        for name, weight in weights.items()
    )
    return with_expressions(df, {output: score})


def winsorize(
    df: DataFrame, cols: Sequence[str], stats: Statistics | None = None
) -> DataFrame:
    """Clip each column to its fitted limits. With ``stats``, arrays are clipped element-wise."""
    stats = stats or fit_clip_limits(df, cols)
    return _map_values(
        df,
        cols,
        lambda name, x: clip_to_range(x, stats["lower"][name], stats["upper"][name]),
    )


def median_scale(
    df: DataFrame, basis: str, cols: Sequence[str], stats: Statistics | None = None
) -> DataFrame:
    """Divide scalar columns or array elements by the scale fitted on the ``basis`` column."""
    scale = double((stats or fit_scale(df, basis))["scale"][basis])
    return _map_values(df, cols, lambda _, x: f"{x} / {scale}")


def _map_values(
    df: DataFrame, cols: Sequence[str], build_expr: Callable[[str, str], str]
) -> DataFrame:
    """Apply ``build_expr(column name, value expression)`` to scalar columns and array elements."""
    return with_expressions(
        df,
        {
            name: (
                f"transform({quoted(name)}, cell -> {build_expr(name, 'cell')})"
                if isinstance(df.schema[name].dataType, ArrayType)
                else build_expr(name, quoted(name))
            )
            for name in cols
        },
    )
