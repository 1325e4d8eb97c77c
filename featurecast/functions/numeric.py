"""Arithmetic expressions that safely handle nulls, NaN, infinities and division by zero."""

import math
from collections.abc import Iterable

from featurecast.functions.sql import double

# Added to a range or variance in a denominator to avoid division by zero on constant data.
EPSILON = 1e-9


def is_finite(x: str) -> str:
    """Check whether ``x`` is finite, returning null for null. Spark orders NaN above infinity."""
    return f"(abs(CAST({x} AS DOUBLE)) < {double(math.inf)})"


def finite_or(x: str, fill_value: float | None = None) -> str:
    """Return ``x`` if it is finite, otherwise ``fill_value``."""
    return f"if({is_finite(x)}, {x}, {double(fill_value)})"


def nan_as_null(x: str) -> str:
    """Cast ``x`` to double and replace NaN with null."""
    return f"nanvl(CAST({x} AS DOUBLE), {double(None)})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if an operand is missing or the quotient is undefined or infinite."""
    return finite_or(f"try_divide({numerator}, {denominator})", 0)


def clip_lower(x: str, lower: float) -> str:
    """Clip ``x`` to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return f"if({x} < {double(lower)}, {double(lower)}, {x})"


def clip_to_range(x: str, lower: float | None, upper: float | None) -> str:
    """Clip ``x`` to ``[lower, upper]``, returning null if ``x`` or either bound is missing."""
    if lower is None or upper is None:
        return double(None)
    low, high = double(lower), double(upper)
    return f"if({nan_as_null(x)} IS NULL, NULL, least(greatest({x}, {low}), {high}))"


def truncate_or_default(x: str, default: int) -> str:
    """Truncate ``x`` toward zero, returning ``default`` if it is missing or overflows a BIGINT."""
    in_range = f"{x} >= {double(-(2**63))} AND {x} < {double(2**63)}"
    return f"if({in_range}, CAST({x} AS BIGINT), {int(default)}L)"


def weighted_sum(terms: Iterable[tuple[str, float]]) -> str:
    """Sum ``expression * weight`` over the terms, from left to right."""
    return "(" + " + ".join(f"{x} * {double(weight)}" for x, weight in terms) + ")"


def dot_product(left: str, right: str, length: int) -> str:
    """Compute the dot product of two short arrays, unrolled so that Spark can use codegen."""
    return "(" + " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)) + ")"
