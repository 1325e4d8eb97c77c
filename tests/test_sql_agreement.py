"""Check that every job with a SQL equivalent returns the same result as DuckDB."""

import pytest

from featurecast.catalog import JOBS
from tests.support import assert_matches_sql, run_cases_concurrently, get_sql_by_job

STATEMENTS = get_sql_by_job()


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def comparisons(spark, request):
    input_dir = request.getfixturevalue(request.param)

    def compare(name):
        assert_matches_sql(JOBS[name](spark, input_dir), STATEMENTS[name], input_dir)

    return run_cases_concurrently(compare, STATEMENTS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_spark_result_matches_duckdb(comparisons, name):
    comparisons[name].result()
