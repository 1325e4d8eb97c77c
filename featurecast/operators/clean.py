"""Clean column names, types and missing values. Each operator is a single projection."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType

from featurecast.functions.numeric import (
    clip_lower,
    finite_or,
    nan_as_null,
    truncate_or_default,
)
from featurecast.functions.sql import double, quoted, string, with_expressions
from featurecast.functions.text import (
    WHITE_SPACE,
    marker_as_null,
    parse_double,
    strip_whitespace,
)


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    missing_cols = [name for name in cols if name not in df.columns]
    if missing_cols:
        raise ValueError(f"Required columns are absent: {', '.join(missing_cols)}")


def value_or_null(df: DataFrame, col: str) -> str:
    """Return a SQL expression for the column that converts NaN to null."""
    is_floating_point = isinstance(df.schema[col].dataType, DoubleType | FloatType)
    return nan_as_null(quoted(col)) if is_floating_point else quoted(col)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace spaces with underscores."""
    names = [name.strip(WHITE_SPACE).lower().replace(" ", "_") for name in df.columns]
    collisions = [name for name, count in Counter(names).items() if count > 1]
    if collisions:
        raise ValueError(
            f"Column names collide once normalized: {', '.join(collisions)}"
        )
    return df.toDF(*names)


def null_markers(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace placeholders such as ``N/A`` with null. Skip missing and non-string columns."""
    string_cols = [
        name for name in _existing_columns(df, cols) if _is_string_column(df, name)
    ]
    return with_expressions(
        df, {name: marker_as_null(quoted(name)) for name in string_cols}
    )


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast columns to double; NaN and non-numeric strings become null. Skip missing columns."""
    return with_expressions(
        df,
        {
            name: (
                parse_double(quoted(name))
                if _is_string_column(df, name)
                else nan_as_null(quoted(name))
            )
            for name in _existing_columns(df, cols)
        },
    )


def trim_strings(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast columns to string and trim Unicode whitespace. Skip missing columns."""
    return with_expressions(
        df,
        {
            name: strip_whitespace(f"CAST({quoted(name)} AS STRING)")
            for name in _existing_columns(df, cols)
        },
    )


def fill_constant(df: DataFrame, values: Mapping[str, float | str]) -> DataFrame:
    """Replace null and NaN with the constant given for each column."""
    require_columns(df, values)
    literals = {
        name: string(value) if isinstance(value, str) else double(value)
        for name, value in values.items()
    }
    return with_expressions(
        df,
        {
            name: f"coalesce({value_or_null(df, name)}, {fill})"
            for name, fill in literals.items()
        },
    )


def null_sentinel(df: DataFrame, cols: Iterable[str], sentinel: float = 0) -> DataFrame:
    """Replace NaN and a numeric missing-value sentinel with null."""
    return with_expressions(
        df,
        {
            name: f"nullif({value_or_null(df, name)}, {double(sentinel)})"
            for name in cols
        },
    )


def replace_non_finite(
    df: DataFrame, cols: Iterable[str], fill: float | None = 0
) -> DataFrame:
    """Replace null, NaN and infinite values with ``fill``, which may be None."""
    return with_expressions(df, {name: finite_or(quoted(name), fill) for name in cols})


def clip_floor(df: DataFrame, col: str, lower: float) -> DataFrame:
    """Clip values to a minimum of ``lower``. Null and NaN inputs yield null."""
    return with_expressions(df, {col: clip_lower(value_or_null(df, col), lower)})


def add_optional_flag(
    df: DataFrame, col: str, output: str, default: int = 0
) -> DataFrame:
    """Add ``col`` truncated to an integer, or ``default`` if the column or value is missing."""
    source_expr = quoted(col) if col in df.columns else double(None)
    return with_expressions(df, {output: truncate_or_default(source_expr, default)})


def select_features(
    df: DataFrame, key: str, groups: Iterable[Sequence[str]]
) -> DataFrame:
    """Select the key and each feature group's columns, deduplicated in first-seen order."""
    names = list(dict.fromkeys([key, *(name for group in groups for name in group)]))
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def _existing_columns(df: DataFrame, cols: Iterable[str]) -> list[str]:
    return [name for name in cols if name in df.columns]


def _is_string_column(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, StringType)
