"""Distributed least squares in a single scan.

Each task reduces its rows to the R factor of a QR decomposition, and factors are merged by stacking
and refactorizing (TSQR; Demmel, Grigori, Hoemmen and Langou, 2012). The final factor has one row
per column and the same Gram matrix as the full data. It therefore gives the exact squared error of
any linear model on any subset of the columns, so every fit, refit and training epoch can share
one scan, whereas an MLlib regression scans once per label, feature set and group.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.functions.sql import quoted

# Relative tolerance below which variation is treated as floating-point noise.
NOISE_TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class Regression:
    """A regression over ``n`` rows, with inputs ``x`` and outputs ``y`` as R factor columns.

    The intercept is the first input. Weight matrices have a row per input and a column per output.
    """

    n: int
    x: np.ndarray
    y: np.ndarray

    def mean_squared_error(self, weights: np.ndarray) -> float:
        """Return the squared error averaged over all rows and outputs."""
        return float(
            np.sum((self.x @ weights - self.y) ** 2) / (self.n * self.y.shape[1])
        )

    def residuals(self, weights: np.ndarray) -> "Regression":
        """Return a regression with the same inputs and the residuals as outputs."""
        return Regression(self.n, self.x, self.y - self.x @ weights)

    def solve(self, ridge: float = 0) -> np.ndarray:
        """Return the least-squares weights, using the minimum-norm solution if not unique.

        ``ridge`` is an L2 penalty on the standardized inputs' weights, excluding the intercept.
        """
        # The factor's first row encodes the column means; the other rows encode centered variation.
        scales = np.linalg.norm(self.x[1:], axis=0)
        non_constant = scales > NOISE_TOLERANCE * np.linalg.norm(self.x, axis=0)
        n_features = np.count_nonzero(non_constant)
        weights = np.zeros((self.x.shape[1], self.y.shape[1]))
        if n_features:
            x = np.vstack(
                [
                    self.x[1:, non_constant] / scales[non_constant],
                    math.sqrt(ridge) * np.eye(n_features),
                ]
            )
            y = np.vstack([self.y[1:], np.zeros((n_features, self.y.shape[1]))])
            weights[non_constant] = (
                np.linalg.lstsq(x, y, rcond=NOISE_TOLERANCE)[0]
                / scales[non_constant, None]
            )
        weights[0] = (self.y[0] - self.x[0] @ weights) / self.x[0, 0]
        return weights


@dataclass(frozen=True, eq=False)
class RowSummary:
    """The R factor of ``n`` rows, each a constant 1 followed by the arrays named in ``widths``."""

    widths: Mapping[str, int]
    n: int
    factor: np.ndarray

    def __add__(self, other: "RowSummary") -> "RowSummary":
        """Merge two summaries into a summary of their combined rows."""
        factor = np.linalg.qr(np.vstack([self.factor, other.factor]), mode="r")
        return RowSummary(self.widths, self.n + other.n, factor)

    def divided(self, names: Sequence[str], divisor: float) -> "RowSummary":
        """Return the summary rescaled as if the named arrays had been divided by ``divisor``."""
        divisors = [1, *(divisor if name in names else 1 for name in self.widths)]
        factor = self.factor / np.repeat(divisors, [1, *self.widths.values()])
        return RowSummary(self.widths, self.n, factor)

    def to_json(self) -> dict:
        """Return the summary as a JSON-serializable dict."""
        return {
            "widths": dict(self.widths),
            "n": self.n,
            "factor": self.factor.tolist(),
        }

    @classmethod
    def from_json(cls, data: Mapping) -> "RowSummary":
        """Deserialize a summary from the output of ``to_json``."""
        return cls(data["widths"], data["n"], np.array(data["factor"]))

    def regression(
        self, inputs: Sequence[str], outputs: str, n_outputs: int = 1
    ) -> Regression:
        """Build a regression of the first ``n_outputs`` elements of ``outputs`` on ``inputs``."""
        offsets = dict(
            zip(self.widths, accumulate(self.widths.values(), initial=1), strict=False)
        )
        input_indices = [
            offsets[name] + i for name in inputs for i in range(self.widths[name])
        ]
        targets = self.factor[:, offsets[outputs] : offsets[outputs] + n_outputs]
        return Regression(self.n, self.factor[:, [0, *input_indices]], targets)


def summarize_rows(
    df: DataFrame, widths: Mapping[str, int], by: str
) -> dict[Any, RowSummary]:
    """Summarize array columns of the given widths, grouped by the SQL expression ``by``.

    The group key should have low cardinality, e.g. split, role or quarter. Skew is harmless
    because rows are reduced map-side. Rows with a null group key are dropped.
    """
    array_exprs = ", ".join(f"CAST({quoted(name)} AS ARRAY<DOUBLE>)" for name in widths)
    input_df = df.selectExpr(
        f"{by} AS part", "1L AS n", f"concat(array(1D), {array_exprs}) AS cells"
    )
    schema = f"part {input_df.schema['part'].dataType.simpleString()}, n bigint, cells array<double>"
    width = 1 + sum(widths.values())
    reduce_rows = _make_row_reducer(width)

    # An intermediate merge stage keeps the number of collected factors independent of data size.
    n_merge_partitions = math.isqrt(df.sparkSession.sparkContext.defaultParallelism)
    factors_df = (
        input_df.mapInArrow(reduce_rows, schema)
        .repartition(n_merge_partitions, F.spark_partition_id())
        .mapInArrow(reduce_rows, schema)
    )
    summaries: dict[Any, RowSummary] = {}
    for group, n, flat_factor in factors_df.collect():
        summary = RowSummary(dict(widths), n, np.reshape(flat_factor, (-1, width)))
        summaries[group] = summaries[group] + summary if group in summaries else summary
    return summaries


def _make_row_reducer(
    width: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that reduces rows or flattened factors to a factor per group.

    The closure depends only on NumPy and Arrow, so executors do not need this package installed.
    """

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, factors = {}, {}
        for batch in batches:
            for group in pc.unique(batch["part"]).drop_null():
                group_rows = batch.filter(pc.equal(batch["part"], group))
                lengths = (
                    group_rows["cells"].value_lengths().to_numpy(zero_copy_only=False)
                )
                values = group_rows["cells"].flatten().to_numpy(zero_copy_only=False)
                if np.any(lengths % width) or not np.isfinite(values).all():
                    raise ValueError(
                        "Least squares needs full arrays of finite numbers"
                    )
                prev_factor = factors.get(group, np.empty((0, width)))
                factors[group] = np.linalg.qr(
                    np.vstack([prev_factor, values.reshape(-1, width)]), "r"
                )
                counts[group] = counts.get(group, 0) + pc.sum(group_rows["n"]).as_py()
        for group, factor in factors.items():
            yield pa.record_batch(
                {"part": [group], "n": [counts[group]], "cells": [factor.ravel()]}
            )

    return reduce_rows
