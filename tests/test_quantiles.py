import numpy as np
import pytest

from featurecast.operators import profile, quantiles
from featurecast.operators.lookup import BROADCAST_SETTING
from featurecast.plans import quality
from featurecast.runtime.frames import create_local_df
from tests.builders import INF, NAN
from tests.event_log import count_file_scans
from tests.support import assert_near_rank, make_double_df, settings

RNG = np.random.default_rng(0)
DISTRIBUTIONS = {
    "normal": RNG.normal(size=50_000),
    "one hot value": np.where(
        RNG.random(30_000) < 1 / 3, 7.0, RNG.normal(7, 1e-6, 30_000)
    ),
    "adjacent doubles": 1 + np.arange(20_000) * 2.0**-52,
    "nested clusters": -np.concatenate(
        [1 + RNG.random(3000) * 10.0**-k for k in (1, 5, 9, 13)]
    ),
    "all magnitudes": RNG.choice([-1, 1], 20_000)
    * 10 ** RNG.uniform(-323, 308, 20_000),
    "subnormal": np.arange(-9000, 9000) * 5e-324,
    "zeros": np.array([0.0, -0.0] * 50),
    "single": np.array([3.5]),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_order_statistics_match_full_sort(spark, shape):
    values = np.sort(DISTRIBUTIONS[shape])
    ranks = sorted(
        {
            round(probability * (len(values) - 1))
            for probability in np.linspace(0, 1, 23)
        }
    )
    df = make_double_df(spark, DISTRIBUTIONS[shape].tolist())
    actual = quantiles.order_statistics(df, ["x"], [f"{rank}L" for rank in ranks])["x"]
    assert actual.n == len(values)
    assert actual.at_rank == {rank: values[rank] for rank in ranks}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_approximate_percentiles_stay_within_rank_error(spark, shape):
    values = DISTRIBUTIONS[shape]
    probabilities = np.linspace(0, 1, 11)
    actual = quantiles.percentiles(
        make_double_df(spark, values.tolist()), ["x"], probabilities, 0.01
    )["x"]
    assert actual == sorted(actual)
    for probability, value in zip(probabilities, actual, strict=True):
        assert_near_rank(value, values, probability, 0.01)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 10, None, NAN], [1.75, 2.5, 4.75]),
        ([1, INF], [INF, INF, INF]),
        ([-INF, 1, 2, 3, INF], [1, 2, 3]),
        ([-INF, INF], [None, None, None]),
        ([-1.7e308, 1.7e308], [-0.85e308, 0, 0.85e308]),
        ([None, NAN], [None, None, None]),
    ],
)
def test_quartiles_are_interpolated(spark, values, expected):
    actual = quantiles.percentiles(
        make_double_df(spark, values), ["x"], [0.25, 0.5, 0.75]
    )
    assert actual["x"] == pytest.approx(expected)


def test_statistics_are_computed_per_group_and_column(spark):
    groups = RNG.choice(np.array(["a", "b", None]), 30_000, p=[0.9, 0.05, 0.05])
    x, y = RNG.normal(100, 0.01, (2, 30_000))
    df = create_local_df(
        spark, zip(groups, x, y, strict=True), "g string, x double, y double"
    )
    summary = profile.describe_numeric(df, ["x", "y"], by=["g"]).collect()
    assert len(summary) == 6
    for row in summary:
        values = {"x": x, "y": y}[row.column_name][groups == row.g]
        expected = [
            values.mean(),
            values.std(ddof=1),
            *np.percentile(values, [0, 25, 50, 75, 100]),
        ]
        assert row.n == len(values)
        assert [row[name] for name in profile.STATISTICS] == pytest.approx(
            expected, rel=1e-11
        )


def test_high_cardinality_groups_are_not_collected_to_driver(spark, event_log):
    df = spark.range(500_000).selectExpr(
        "id DIV 5 AS g", "id DIV 5 + id % 5 / 4096 AS x"
    )
    with settings(spark, {BROADCAST_SETTING: "100000"}):
        summary = profile.describe_numeric(df, ["x"], by=["g"])
    is_correct = (
        "n = 5 AND p25 = g + 1 / 4096 AND p50 = g + 2 / 4096 AND abs(mean - p50) < 1e-9"
    )
    assert summary.selectExpr("count(*)", f"count_if({is_correct})").first() == (
        100_000,
        100_000,
    )
    task_metrics = [
        event["Task Metrics"]
        for event in event_log.read_new()
        if "Task Metrics" in event
    ]
    assert max(metrics["Result Size"] for metrics in task_metrics) < 100_000


def test_approximate_summary_scans_input_once(spark, event_log, data_dir):
    quality.describe_numeric_approx(spark, data_dir).collect()
    assert count_file_scans(event_log.read_new(), "parquet") == 1


def test_groups_without_finite_values_are_retained(spark):
    rows = [
        ("gaps", None),
        ("endless", INF),
        ("flat", 0.1),
        ("flat", 0.1),
        ("flat", 0.1),
    ]
    summary = profile.describe_numeric(
        create_local_df(spark, rows, "g string, x double"), ["x"], ["g"]
    )
    actual = {row.g: (row.n, row.std, row.p50) for row in summary.collect()}
    assert actual == {
        "gaps": (0, None, None),
        "endless": (1, None, None),
        "flat": (3, 0, 0.1),
    }


def test_infinities_are_counted_but_excluded_from_statistics(spark):
    (row,) = profile.describe_numeric(
        make_double_df(spark, [4, INF, NAN, None]), ["x"]
    ).collect()
    assert tuple(row) == ("x", 2, 0, 4, None, 4, 4, 4, 4, 4)
