"""Helpers to run the DuckDB statements and to compare results."""

import importlib
import importlib.util
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb

from featurecast.catalog import JOBS
from featurecast.runtime.frames import create_local_df

TABLES = ("players", "player_csv", "player_updates", "player_snapshots")


def get_sql_by_job():
    """Return the DuckDB statement of every job that has one, keyed by job name."""
    sql_by_job = {}
    for name, job in JOBS.items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module):
            sql_by_job[name] = getattr(
                importlib.import_module(module), name.upper(), None
            )
    return {name: sql for name, sql in sql_by_job.items() if sql}


def run_sql(sql, data_dir):
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the SQL result's column names, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected, strict=True):
        assert _is_close(left, right, tolerance), f"{left} != {right}"


def assert_near_rank(estimate, values, p, relative_error):
    """Assert that ``estimate`` is the ``p`` quantile of ``values`` within a relative rank error."""
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (p + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - relative_error) * len(values) - 1


def column(df, name):
    """Collect the values of one column into a list, in row order."""
    return [row[name] for row in df.collect()]


def make_double_df(spark, values, name="x"):
    """Create a DataFrame with a single double column."""
    return create_local_df(spark, [(value,) for value in values], f"{name} double")


def run_cases_concurrently(run_case, cases):
    """Call ``run_case`` on each case in a thread pool and return the completed futures by case.

    Jobs on tiny tables mostly wait for the scheduler, so running many at once takes about as
    long as running one.
    """
    with ThreadPoolExecutor(8) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance):
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        pairs = zip(left, right, strict=False)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
