"""Data profiling reports on table shape, missing values and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.functions.numeric import finite_or, nan_as_null
from featurecast.functions.sql import aggregate, quoted, string
from featurecast.functions.text import marker_as_null, parse_double
from featurecast.operators.clean import require_columns, value_or_null
from featurecast.operators.latest import top_per_group
from featurecast.operators.quantiles import summarize
from featurecast.runtime.frames import create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")
MANIFEST_SCHEMA = (
    "feature string, kind string, ordinal int,"
    " row_count bigint, column_count int, saved_path string"
)

# Aggregate expressions over the output of ``unpivot_numeric``.
MOMENTS = {
    "mean": "avg(finite)",
    "std": "stddev_samp(finite)",
    "min_value": "min(finite)",
    "max_value": "max(finite)",
}


def table_profile(
    df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's data type, table shape, non-missing count ``n`` and missing share."""
    cols = [name for name in df.columns if name not in by] if cols is None else cols
    count_exprs = {
        f"n{i}": f"count({value_or_null(df, name)})" for i, name in enumerate(cols)
    }
    stack_args = ", ".join(
        f"{string(name)}, {string(df.schema[name].dataType.simpleString())}, n{i}"
        for i, name in enumerate(cols)
    )
    group_cols = list(map(quoted, by))
    return (
        aggregate(df, by, {"row_count": "count(*)", **count_exprs})
        .selectExpr(
            *group_cols,
            "row_count",
            f"stack({len(cols)}, {stack_args}) AS (column_name, data_type, n)",
        )
        .selectExpr(
            *group_cols,
            "column_name",
            "data_type",
            "row_count",
            f"{len(cols)} AS column_count",
            "n",
            "try_divide(row_count - n, row_count) AS missing_share",
        )
    )


def missing_share_topk(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    k: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """Profile the top ``k`` columns by missing share, breaking ``missing_rank`` ties by name."""
    order_by = [F.desc("missing_share"), "column_name"]
    return top_per_group(table_profile(df, cols, by), by, order_by, k, "missing_rank")


def unpivot_numeric(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name``, ``value`` (NaN as null) and ``finite`` (infinities also null)."""
    stack_args = ", ".join(
        f"{string(name)}, {nan_as_null(quoted(name))}" for name in cols
    )
    unpivoted_df = df.selectExpr(
        *map(quoted, by), f"stack({len(cols)}, {stack_args}) AS (column_name, value)"
    )
    return unpivoted_df.selectExpr("*", f"{finite_or('value')} AS finite")


def describe_numeric(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute summary statistics per column and group, for any number of groups.

    ``n`` counts non-missing values, including infinities, and ``n_zero`` counts zeros. The mean,
    sample standard deviation, min, max and ``quantiles`` use finite values only. Quantiles are
    exact unless ``rank_error`` is positive.
    """
    return summarize(
        df, cols, {"min_value": 0, **quantiles, "max_value": 1}, by, rank_error
    )


def profile_numeric_coercion(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count the missing, finite, infinite and unparseable (``junk``) values per string column.

    ``top_junk`` is the most frequent unparseable value; ties go to the one that sorts first.
    """
    stack_args = ", ".join(f"{string(name)}, {quoted(name)}" for name in cols)
    kind_expr = f"""CASE WHEN {finite_or("number")} IS NOT NULL THEN 'finite'
        WHEN number IS NOT NULL THEN 'infinite'
        WHEN {marker_as_null("text")} IS NULL THEN 'missing' ELSE 'junk' END"""
    classified_df = (
        df.selectExpr(f"stack({len(cols)}, {stack_args}) AS (column_name, text)")
        .selectExpr("*", f"{parse_double('text')} AS number")
        .selectExpr("column_name", "text", f"{kind_expr} AS kind")
        .selectExpr("column_name", "kind", "if(kind = 'junk', text, NULL) AS junk")
    )
    counts_df = aggregate(
        classified_df, ["column_name", "kind", "junk"], {"n": "count(*)"}
    )
    all_columns_df = create_local_df(
        df.sparkSession, [(name,) for name in cols], "column_name string"
    )
    total_exprs = {
        f"n_{kind}": f"sum(if(kind = '{kind}', n, 0L))"
        for kind in ("missing", "finite", "infinite", "junk")
    }
    return aggregate(
        counts_df.unionByName(all_columns_df, allowMissingColumns=True),
        ["column_name"],
        {
            **total_exprs,
            "top_junk": "min_by(junk, struct(-n, junk)) FILTER (WHERE kind = 'junk')",
        },
    )


def audit_keys(df: DataFrame, key: str, row_id: str, cols: Sequence[str]) -> DataFrame:
    """Return one row per duplicate or null key, counting its distinct versions of ``cols``."""
    versions_df = aggregate(
        df,
        dict.fromkeys([key, *cols]),
        {
            "_n": "count(*)",
            "_first": f"min({quoted(row_id)})",
            "_last": f"max({quoted(row_id)})",
        },
    )
    agg_exprs = {
        "n_rows": "sum(_n)",
        "n_versions": "count(*)",
        f"first_{row_id}": "min(_first)",
        f"last_{row_id}": "max(_last)",
    }
    return aggregate(versions_df, [key], agg_exprs).filter(
        f"n_rows > 1 OR {quoted(key)} IS NULL"
    )


def preview(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``."""
    return df.orderBy(quoted(key)).limit(n)


def feature_manifest(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    path: str,
    row_count: int,
) -> DataFrame:
    """Return one row per feature with its kind and ordinal, plus the table's shape and path."""
    require_columns(df, [*numeric_cols, *categorical_cols])
    feature_structs = ", ".join(
        f"({string(name)}, '{kind}', {ordinal})"
        for kind, names in (
            ("numeric", numeric_cols),
            ("categorical", categorical_cols),
        )
        for ordinal, name in enumerate(names, start=1)
    )
    return create_local_df(
        df.sparkSession, [(row_count,)], "row_count bigint"
    ).selectExpr(
        f"inline(array({feature_structs})) AS (feature, kind, ordinal)",
        "row_count",
        f"{len(df.columns)} AS column_count",
        f"{string(path)} AS saved_path",
    )
