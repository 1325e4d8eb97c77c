"""Check that boosted trees train on every sample and that task size stays bounded as data grows."""

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from featurecast.catalog import JOBS
from featurecast.operators import sequences
from featurecast.plans import forecasting
from tests import builders

SAMPLES_PER_TASK = 60


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    tables = builders.make_edge_case_tables() | {
        "player_snapshots": builders.histories(100)
    }
    return builders.write_tables(tmp_path_factory.mktemp("histories"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "forecast_boosted_trees",
        "nonlinear_model_comparison",
        "publish_value_forecasts",
    ],
)
def test_trees_fit_on_all_training_samples_in_bounded_partitions(
    spark, history_dir, monkeypatch, name
):
    class FitCalled(Exception):
        pass

    def intercept_fit(estimator, df):
        raise FitCalled(get_partition_sizes(df))

    monkeypatch.setattr(GBTRegressor, "fit", intercept_fit)
    monkeypatch.setattr(
        forecasting, "SAMPLES_PER_TASK", SAMPLES_PER_TASK, raising=False
    )
    with pytest.raises(FitCalled) as exc_info:
        JOBS[name](spark, history_dir)
    (partition_sizes,) = exc_info.value.args
    run, _ = forecasting.prepare_training_run(
        spark, history_dir, [forecasting.UNIVARIATE]
    )
    assert (
        sum(partition_sizes)
        == run.samples.filter("split = 'train'").count()
        > 5 * SAMPLES_PER_TASK
    )
    assert max(partition_sizes) <= 2.5 * SAMPLES_PER_TASK


def test_partition_size_stays_bounded_as_series_count_grows(spark):
    for n_series in (1000, 4000):
        series_df = spark.range(n_series, numPartitions=1).selectExpr(
            "id", "sequence(1, 24) AS steps", "array_repeat(1D, 24) AS value"
        )
        repartitioned_df = sequences.split_long_series(series_df, "id", 1250)
        partition_sizes = get_partition_sizes(
            sequences.build_window_samples(repartitioned_df, ["value"])
        )
        assert sum(partition_sizes) == 10 * n_series
        assert max(partition_sizes) < 1.4 * 1250
        assert sequences.split_long_series(series_df, "id", 10 * n_series) is series_df
