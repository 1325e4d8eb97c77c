"""Tests that every job handles empty input tables."""

import pytest

from featurecast.catalog import JOBS
from tests.support import run_cases_concurrently

# These reports emit a row per column, scope, model or epoch even when the input is empty.
FIXED_ROW_COUNTS = {
    "profile_player_csv": 22,
    "table_profile": 24,
    "describe_numeric": 13,
    "describe_numeric_approx": 13,
    "coercion_loss_report": 18,
    "feature_manifest": 18,
    "regression_metrics": 4,
    "model_comparison": 3,
    "end_to_end_run": 3,
    "loss_curve": 80,
}


@pytest.fixture(scope="module")
def results(spark, empty_dir):
    def run_job(name):
        result = JOBS[name](spark, empty_dir)
        return result.collect(), result.dtypes

    return run_cases_concurrently(run_job, JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_yields_no_rows_or_null_metrics_and_zero_counts(results, name):
    rows, dtypes = results[name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    for column, dtype in dtypes:
        if dtype == "double":
            assert all(row[column] is None for row in rows)
        if dtype == "bigint":
            assert all(row[column] == 0 for row in rows)
