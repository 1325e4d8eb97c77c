import numpy as np
import pytest
from pyspark.errors import PythonException

from featurecast.operators.least_squares import RowSummary, summarize_rows
from featurecast.runtime.frames import create_local_df


def summaries(spark, x, y, groups=None):
    groups = [0] * len(x) if groups is None else groups
    rows = zip(groups, x.tolist(), y.tolist(), strict=True)
    df = create_local_df(spark, rows, "g int, x array<double>, y array<double>")
    return summarize_rows(df, {"x": x.shape[1], "y": y.shape[1]}, "g")


def add_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def test_per_group_and_merged_summaries_match_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.lognormal(size=(3000, 6))
    y = x @ rng.normal(size=(6, 2)) + rng.normal(size=(3000, 2))
    groups = rng.choice(np.array([0, 1, None]), 3000, p=[0.8, 0.1, 0.1])
    by_group = summaries(spark, x, y, groups)
    assert by_group.keys() == {0, 1}

    merged = RowSummary.from_json((by_group[0] + by_group[1]).to_json())
    for summary, mask in (
        (by_group[1], groups == 1),
        (merged, (groups == 0) | (groups == 1)),
    ):
        expected = np.linalg.lstsq(add_intercept(x[mask]), y[mask])[0]
        problem = summary.regression(["x"], "y", 2)
        assert summary.n == mask.sum()
        np.testing.assert_allclose(problem.solve(), expected, rtol=1e-9)
        random_weights = rng.normal(size=expected.shape)
        residuals = add_intercept(x[mask]) @ random_weights - y[mask]
        assert problem.mean_squared_error(random_weights) == pytest.approx(
            np.mean(residuals**2), rel=1e-12
        )


def test_fit_is_numerically_stable_with_large_mean_and_small_variance(spark):
    offsets = np.random.default_rng(1).integers(-50, 50, (500, 2)).astype(float)
    problem = summaries(spark, 1e9 + offsets, offsets @ [[3], [-2]])[0].regression(
        ["x"], "y"
    )
    np.testing.assert_allclose(problem.solve()[1:, 0], [3, -2], rtol=1e-6)


@pytest.mark.parametrize("n", [1, 3, 200])
def test_fits_constant_collinear_and_underdetermined_inputs(spark, n):
    a, b = np.random.default_rng(2).normal(size=(2, n))
    x = np.column_stack([a, a, b, a + b, np.full(n, 0.1), np.zeros(n)])
    y = (2 * a - b + 5)[:, None]
    weights = summaries(spark, x, y)[0].regression(["x"], "y").solve()
    np.testing.assert_allclose(add_intercept(x) @ weights, y, rtol=1e-9)
    assert abs(weights).max() < 10


def test_ridge_shrinks_slopes_but_not_the_intercept(spark):
    x = np.arange(10.0)[:, None]
    weights = summaries(spark, x, 2 * x + 100)[0].regression(["x"], "y").solve(ridge=1)
    np.testing.assert_allclose(weights[:, 0], [104.5, 1])


@pytest.mark.parametrize("cells", [None, [1.0], [1.0, None], [1.0, float("inf")]])
def test_rejects_incomplete_or_non_finite_rows(spark, cells):
    df = create_local_df(spark, [([1.0, 2.0],), (cells,)], "x array<double>")
    with pytest.raises(PythonException, match="full arrays of finite numbers"):
        summarize_rows(df, {"x": 2}, "'all'")
