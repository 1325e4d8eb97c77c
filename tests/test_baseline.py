import pytest

from featurecast.operators import mean_reversion, metrics
from featurecast.plans import baseline
from featurecast.runtime.frames import create_local_df
from tests import builders
from tests.support import column


def test_forecasts_revert_to_anchor_and_are_floored_at_zero(spark):
    schema = "newest_value double, anchor double, alpha double, trend double, volatility double"
    rows = [(200, 100, 0.6, 0, 0.1), (100, 100, 0.6, -2, 0.1), (200, None, 0.6, 0, 0.1)]
    forecasts = mean_reversion.forecast_mean_reversion(
        create_local_df(spark, rows, schema)
    )
    expected = [160, 136, 121.6, 20, 0, 0, None, None, None]
    assert column(forecasts, "prediction") == pytest.approx(expected)
    assert column(forecasts, "step_std") == [20] * 3 + [10] * 3 + [20] * 3


def test_estimate_mean_reversion_recovers_known_parameters(spark):
    rows = [("reverting", t, 50 + 400 * 0.7**t) for t in range(13)]
    rows += [("rising", t, 10 + t) for t in range(13)]
    rows += [("constant", t, 0.1) for t in range(13)]
    rows += [("gappy", t, t) for t in range(14) if t != 5]
    panel = create_local_df(spark, rows, "who string, t int, x double")
    estimates = mean_reversion.estimate_mean_reversion(panel, "who", "t", "x").collect()
    assert {row.who: row[1:] for row in estimates} == {
        "reverting": pytest.approx((12, 0.7, 50, 0)),
        "rising": pytest.approx((12, 1, None, 0)),
        "constant": (12, None, None, None),
    }


def test_metrics_match_hand_computed_values(spark):
    labels_and_predictions = {
        "one miss": [(1, 1), (2, 2), (3, 5), (99, None), (None, 4)],
        "pooled": [(1, 2), (11, 12), (3, 2), (13, 12)],
        "constant labels": [(2, 2), (2, 2)],
        "nothing": [],
    }
    rows = [
        (model, *pair)
        for model, pairs in labels_and_predictions.items()
        for pair in pairs
    ]
    scored_df = create_local_df(
        spark, rows, "model string, label double, prediction double"
    )
    comparison = metrics.model_comparison(scored_df, list(labels_and_predictions))
    assert {row.model: row[1:] for row in comparison.collect()} == {
        "one miss": pytest.approx((3, 2 / 3, (4 / 3) ** 0.5, -1)),
        "pooled": pytest.approx((4, 1, 1, 25 / 26)),
        "constant labels": (2, 0, 0, 1),
        "nothing": (0, None, None, None),
    }


def test_top_movers_breaks_ties_by_key_and_limits_to_twenty(spark, tmp_path):
    names = [f"{letter}{digit}" for letter in "éaZ" for digit in range(9)]
    data_dir = builders.write_tables(
        tmp_path,
        players=[builders.player(i, player=name) for i, name in enumerate(names)],
        player_snapshots=[
            builders.make_snapshot(i, name, 0, 10) for i, name in enumerate(names)
        ],
    )
    movers = baseline.top_value_movers(spark, data_dir).orderBy("mover_rank")
    assert column(movers, "player") == sorted(names)[:20]
    assert set(column(movers, "direction")) == {"rise"}


def test_all_null_market_values_yield_only_observed_values(spark, tmp_path):
    data_dir = builders.write_tables(
        tmp_path,
        players=[
            builders.player(i, player=f"/p/{i}", current_value=None) for i in range(2)
        ],
        player_snapshots=[builders.make_snapshot(1, "/p/0", 0, 100)],
    )
    forecasts = baseline.forecast_mean_reversion(spark, data_dir).filter("horizon = 1")
    assert sorted(forecasts.collect()) == [
        (0, 1, None, 100, None, 5),
        (1, 1, *[None] * 4),
    ]
    outlook = baseline.team_value_outlook(spark, data_dir).filter("horizon = 1")
    assert outlook.collect() == [("Example FC", 1, 2, 2, 100, None)]
