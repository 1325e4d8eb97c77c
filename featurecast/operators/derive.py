"""Row-level derived features: rates, ratios, scores and labels.

Every numeric result is finite: it is 0 when an operand is missing, the denominator is 0 or
the result overflows.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from featurecast.functions.numeric import (
    finite_or,
    nan_as_null,
    safe_ratio,
    weighted_sum,
)
from featurecast.functions.sql import double, quoted, string, with_expressions


def add_exposure_rates(
    df: DataFrame, counts: Mapping[str, Sequence[str]], exposure: str, per: float = 90
) -> DataFrame:
    """Add rates per ``per`` units of exposure; ``counts`` maps each rate to the columns it sums."""
    totals = {rate: " + ".join(map(quoted, cols)) for rate, cols in counts.items()}
    return with_expressions(
        df,
        {
            rate: safe_ratio(f"({total}) * {double(per)}", quoted(exposure))
            for rate, total in totals.items()
        },
    )


def add_availability_ratios(
    df: DataFrame, played: str, missed: str, injury_days: str
) -> DataFrame:
    """Add injury days per appearance and the fractions of games missed and played."""
    total_games = f"{quoted(played)} + {quoted(missed)}"
    return with_expressions(
        df,
        {
            "injury_days_per_app": safe_ratio(quoted(injury_days), quoted(played)),
            "injury_games_share": safe_ratio(quoted(missed), total_games),
            "availability_rate": safe_ratio(quoted(played), total_games),
        },
    )


def add_value_ratios(
    df: DataFrame,
    value: str,
    peak: str,
    appearances: str,
    exposure: str,
    per: float = 90,
) -> DataFrame:
    """Add the value-to-peak ratio, value per appearance and value per ``per`` units of exposure."""
    per_unit = f"try_divide({quoted(value)}, {quoted(exposure)})"
    return with_expressions(
        df,
        {
            "value_to_peak_ratio": safe_ratio(quoted(value), quoted(peak)),
            "value_per_appearance": safe_ratio(quoted(value), quoted(appearances)),
            f"value_per_{per:g}": finite_or(f"{per_unit} * {double(per)}", 0),
        },
    )


def add_weighted_score(
    df: DataFrame, weights: Mapping[str, float], divisor: str, output: str
) -> DataFrame:
    """Add a weighted sum of counts divided by the ``divisor`` column. Treat missing counts as 0."""
    weighted_total = weighted_sum(
        (f"coalesce({nan_as_null(quoted(name))}, {double(0)})", weight)
        for name, weight in weights.items()
    )
    return with_expressions(df, {output: safe_ratio(weighted_total, quoted(divisor))})


def classify_by_keyword(
    df: DataFrame,
    col: str,
    rules: Mapping[str, Sequence[str]],
    output: str,
    default: str = "other",
) -> DataFrame:
    """Add the first label in ``rules`` with a keyword that is a case-insensitive substring match."""
    branches = []
    for label, keywords in rules.items():
        matches = (
            f"contains(lower({quoted(col)}), {string(word.lower())})"
            for word in keywords
        )
        branches.append(f"WHEN {' OR '.join(matches)} THEN {string(label)}")
    return with_expressions(
        df, {output: f"CASE {' '.join(branches)} ELSE {string(default)} END"}
    )


def add_bin_label(
    df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], output: str
) -> DataFrame:
    """Add each value's bin label, or null if the value is out of range.

    Bins are right-inclusive; the first bin also includes its lower edge.
    """
    if len(edges) != len(labels) + 1 or any(
        low >= high for low, high in pairwise(edges)
    ):
        raise ValueError("Bins need rising edges, and one more edge than labels")
    branches = [f"WHEN {quoted(col)} < {double(edges[0])} THEN NULL"] + [
        f"WHEN {quoted(col)} <= {double(edge)} THEN {string(label)}"
        for edge, label in zip(edges[1:], labels, strict=True)
    ]
    return with_expressions(df, {output: f"CASE {' '.join(branches)} END"})
