"""Exact percentiles without a global sort or collecting the data into one task.

Spark's ``percentile`` holds every distinct value of a column in one task. This module instead
builds a fine-grained histogram and uses cumulative counts to find the bin containing each target
rank. A rank is resolved if it is first or last in its bin, or if all values in the bin are equal.
Otherwise another scan subdivides that bin. One or two scans are typical, and double precision
limits the total to five. Only bin counts are shuffled, so task memory does not depend on row count
or data skew.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.functions.numeric import finite_or, nan_as_null
from featurecast.functions.sql import aggregate, double, quoted, string_list
from featurecast.operators.lookup import broadcast_if_small
from featurecast.runtime.frames import create_local_df
from featurecast.runtime.scratch import materialize

# Number of bins per power of two in the first scan, and per unresolved bin in later scans.
# Grouping multiplies the number of bins per task, so grouped data uses a coarser first scan.
BINS = 4096
GROUP_BINS = 256


@dataclass
class OrderStatistics:
    """A column's value count and its values at selected zero-based ranks."""

    n: int = 0
    at_rank: dict[int, float] = field(default_factory=dict)

    def percentile(self, p: float) -> float | None:
        """Interpolate at position ``p * (n - 1)``; return None between opposite infinities."""
        position = p * (self.n - 1)
        low = self.at_rank[math.floor(position)]
        high = self.at_rank[math.ceil(position)]
        if low == high:
            return low
        weight = position - math.floor(position)
        interpolated = low * (1 - weight) + high * weight
        return None if math.isnan(interpolated) else min(max(interpolated, low), high)


def percentiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0,
) -> dict[str, list[float | None]]:
    """Compute each column's percentiles, ignoring null and NaN; undefined results are None.

    Percentiles are linearly interpolated, and exact unless ``rank_error`` is positive.
    """
    stats = order_statistics(df, cols, _bracketing_ranks(probabilities), rank_error)
    return {
        name: [
            stats[name].percentile(p) if name in stats else None for p in probabilities
        ]
        for name in cols
    }


def order_statistics(
    df: DataFrame, cols: Sequence[str], rank_exprs: Sequence[str], rank_error: float = 0
) -> dict[str, OrderStatistics]:
    """Return the values at the given ranks for each non-empty column.

    ``rank_exprs`` are SQL expressions in ``n``, the count of non-null, non-NaN values.
    A positive ``rank_error`` accepts a value whose rank is off by at most ``rank_error * n``, which
    usually needs only one scan. Materialize ``df`` first if it is expensive to scan.
    """
    stats: dict[str, OrderStatistics] = defaultdict(OrderStatistics)
    values_df = _unpivot_columns(df, cols, range(len(cols))).filter("value IS NOT NULL")
    rank_bins_df = _locate_ranks(
        _histogram(values_df, ["col"], _log_bin(BINS)), ["col"], rank_exprs
    )
    while True:
        unresolved_rows = []
        for row in rank_bins_df.collect():
            tolerance = math.floor(rank_error * row.n)
            if row.low < row.high and tolerance < row.place < row.size - 1 - tolerance:
                unresolved_rows.append(row)
                continue
            stats[cols[row.col]].n = row.n
            stats[cols[row.col]].at_rank[row.rank] = (
                row.low if row.place <= tolerance else row.high
            )
        if not unresolved_rows:
            return dict(stats)
        unresolved_df = F.broadcast(
            create_local_df(df.sparkSession, unresolved_rows, rank_bins_df.schema)
        )
        rank_bins_df = _refine_bins(
            _unpivot_columns(df, cols, {row.col for row in unresolved_rows}),
            ["col"],
            unresolved_df,
        )


def summarize(
    df: DataFrame,
    cols: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0,
) -> DataFrame:
    """Compute ``n``, ``n_zero``, ``mean``, ``std`` and ``quantiles`` per group and ``column_name``.

    All statistics except ``n`` use finite values only. Counts and moments come from the first
    scan's histogram. Grouped intermediate results stay on the executors between scans, so any
    number of groups is supported.
    """
    spark = df.sparkSession
    group_cols = [f"group{i}" for i in range(len(by))]
    keys = [*group_cols, "col"]
    tolerance = f"floor({double(rank_error)} * n)"
    is_unresolved = (
        f"(low < high AND {tolerance} < place AND place < size - 1 - {tolerance})"
    )
    bins_df = _histogram_with_moments(
        _unpivot_columns(df, cols, range(len(cols)), by), keys
    )
    rank_bins_df = _locate_ranks(
        bins_df, keys, _bracketing_ranks(quantiles.values()), carried=["moments"]
    )
    # Without grouping, emit a row for every column even if the table is empty.
    resolved_df = create_local_df(
        spark, [] if by else [(i,) for i in range(len(cols))], "col int"
    )
    while True:
        materialized_df = (
            materialize(rank_bins_df)
            if by
            else create_local_df(spark, rank_bins_df.collect(), rank_bins_df.schema)
        )
        resolved_df = resolved_df.unionByName(
            materialized_df.filter(f"{is_unresolved} IS NOT TRUE"),
            allowMissingColumns=True,
        )
        unresolved_df = materialized_df.filter(is_unresolved).drop("moments")
        unresolved_rows = (
            unresolved_df.select("col").distinct() if by else unresolved_df
        ).collect()
        if not unresolved_rows:
            break
        values_df = _unpivot_columns(df, cols, {row.col for row in unresolved_rows}, by)
        rank_bins_df = _refine_bins(
            values_df, keys, (broadcast_if_small if by else F.broadcast)(unresolved_df)
        )

    resolved_df = resolved_df.selectExpr(
        "*", f"if(place <= {tolerance}, low, high) AS value"
    )
    agg_exprs = {name: f"coalesce(max(moments.{name}), 0L)" for name in ("n", "n_zero")}
    agg_exprs |= {name: f"max(moments.{name})" for name in ("mean", "std")}
    agg_exprs |= {name: _interpolate_percentile(p) for name, p in quantiles.items()}
    return (
        aggregate(resolved_df if by else resolved_df.coalesce(1), keys, agg_exprs)
        .withColumn("col", F.expr(f"array({string_list(cols)})[col]"))
        .toDF(*by, "column_name", *agg_exprs)
    )


def _unpivot_columns(
    df: DataFrame,
    cols: Sequence[str],
    col_indexes: Iterable[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the selected columns to rows of group keys, column index ``col`` and ``value``."""
    stack_args = [f"{i}, {nan_as_null(quoted(cols[i]))}" for i in sorted(col_indexes)]
    return df.selectExpr(
        *(f"{quoted(name)} AS group{i}" for i, name in enumerate(by)),
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (col, value)",
    )


def _bracketing_ranks(probabilities: Iterable[float]) -> list[str]:
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Percentiles lie between 0 and 1")
    return [
        f"{round_fn}({double(p)} * (n - 1))"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]


def _interpolate_percentile(p: float) -> str:
    """Build an aggregate expression that interpolates a percentile from the resolved ranks."""
    low, high = (
        f"max(if(rank = {rank}, value, NULL))" for rank in _bracketing_ranks([p])
    )
    weight = f"max({double(p)} * (n - 1) % 1)"
    return f"least(greatest({low} * (1 - {weight}) + {high} * {weight}, {low}), {high})"


def _log_bin(num_bins: int) -> str:
    # log2 of a positive double is at least -1074, so this is monotonic from -inf to inf.
    return f"if(value = 0, 0D, signum(value) * rint((log2(abs(value)) + 1075) * {num_bins}))"


def _histogram_with_moments(values_df: DataFrame, keys: list[str]) -> DataFrame:
    """Build a histogram of the finite values, adding each key's overall ``moments`` to its bins."""
    finite_df = values_df.selectExpr(
        *keys, "value AS given", f"{finite_or('value')} AS value"
    )
    bin_aggs = {
        "present": "count(given)",
        "total": "sum(value)",
        "spread": "var_pop(value)",
    }
    bins_df = _histogram(
        finite_df, keys, _log_bin(GROUP_BINS if keys[1:] else BINS), bin_aggs
    )
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    sum_of_squares = (
        f"sum(size * (spread + power(try_divide(total, size) - mean, 2))) {window}"
    )
    mean = f"try_divide(sum(total) {window}, sum(size) {window})"
    return bins_df.selectExpr("*", f"{mean} AS mean").selectExpr(
        "*",
        f"""struct(sum(present) {window} AS n, sum(if(bin = 0, size, 0)) {window} AS n_zero, mean,
            sqrt(try_divide({sum_of_squares}, sum(size) {window} - 1)) AS std) AS moments""",
    )


def _locate_ranks(
    bins_df: DataFrame,
    keys: list[str],
    rank_exprs: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each target rank's bin (``low``, ``high``, ``size``) and offset in it (``place``)."""
    return (
        bins_df.selectExpr("*", f"sum(size) OVER (PARTITION BY {', '.join(keys)}) AS n")
        .selectExpr(
            "*", f"explode(array_distinct(array({', '.join(rank_exprs)}))) AS rank"
        )
        .filter("n = 0 OR rank >= below AND rank < below + size")
        .selectExpr(
            *keys, *carried, "n", "rank", "low", "high", "size", "rank - below AS place"
        )
    )


def _refine_bins(
    values_df: DataFrame, keys: list[str], rank_bins_df: DataFrame
) -> DataFrame:
    """Split each rank's bin into equal-width bins and locate the rank among them."""
    keys_match = " AND ".join(f"v.{name} <=> r.{name}" for name in keys)
    join_condition = F.expr(f"{keys_match} AND value >= low AND value <= high")
    in_bin_df = (
        values_df.alias("v")
        .join(rank_bins_df.alias("r"), join_condition)
        .select("r.*", "value")
    )
    bin_expr = f"floor((value - low) / (high - low) * {BINS})"
    return (
        _histogram(in_bin_df, [*keys, "n", "rank", "place"], bin_expr)
        .filter("place >= below AND place < below + size")
        .selectExpr(*keys, "n", "rank", "low", "high", "size", "place - below AS place")
    )


def _histogram(
    values_df: DataFrame,
    keys: list[str],
    bin_expr: str,
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each non-empty bin's count, min and max, plus the cumulative count of lower bins."""
    bins_df = aggregate(
        values_df.selectExpr("*", f"{bin_expr} AS bin"),
        [*keys, "bin"],
        {
            "size": "count(value)",
            "low": "min(value)",
            "high": "max(value)",
            **(extra_aggs or {}),
        },
    )
    cumulative_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY bin ROWS UNBOUNDED PRECEDING"
    )
    return bins_df.selectExpr(
        "*", f"sum(size) OVER ({cumulative_window}) - size AS below"
    )
