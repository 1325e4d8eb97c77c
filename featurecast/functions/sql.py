"""Helpers to escape Spark SQL identifiers and literals, and apply expressions to a DataFrame."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an identifier, so that dots, spaces and keywords are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def string(text: str) -> str:
    """Format a string literal. Dollar signs are escaped because Spark expands ``${...}`` in SQL."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_list(texts: Iterable[str]) -> str:
    """Format a comma-separated list of string literals."""
    return ", ".join(map(string, texts))


def double(value: float | None) -> str:
    """Format a full-precision double literal. Spark would parse a plain ``0.6`` as a decimal."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection. Expressions resolve against the input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(
    df: DataFrame, group_cols: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Compute the named aggregates by ``group_cols``, or globally if there are none."""
    aggregates = [
        F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()
    ]
    return df.groupBy(*map(quoted, group_cols)).agg(*aggregates)
