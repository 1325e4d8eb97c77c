import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor, LinearRegression

from featurecast.operators import forecasters
from featurecast.plans import forecasting, ranges
from featurecast.sources import model_store
from tests import builders
from tests.brute_force import (
    predict_linear,
    clip_form_channels,
    least_squares,
    rmse,
    compute_metrics,
    windows,
)
from tests.support import assert_same_rows, get_executed_plan, run_cases_concurrently

JOBS = {
    "univariate": forecasting.forecast_univariate,
    "multivariate": forecasting.forecast_multivariate,
    "encdec_seq": forecasting.forecast_multi_horizon,
    "nonlinear": forecasting.forecast_nonlinear,
    "boosted_trees": forecasting.forecast_boosted_trees,
}


def to_sorted_pandas(df):
    keys = [name for name in ("player", "step", "horizon") if name in df.columns]
    return df.toPandas().sort_values(keys, ignore_index=True)


def compute_split_metrics(rows, side):
    return compute_metrics(
        rows.label[rows.split == side], rows.prediction[rows.split == side]
    )


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("forecasts")


@pytest.fixture(scope="module")
def results(spark, data_dir, outputs):
    runs = run_cases_concurrently(
        lambda name: JOBS[name](spark, data_dir, str(outputs / name)), JOBS
    )
    return {name: to_sorted_pandas(run.result()) for name, run in runs.items()}


@pytest.mark.parametrize("name", JOBS)
def test_every_sample_is_scored_and_the_newest_value_is_beaten(results, data_dir, name):
    data, rows = windows(data_dir), results[name]
    horizon = 3 if name == "encdec_seq" else 1
    assert rows.player.tolist() == data.rows.player.repeat(horizon).tolist()
    assert rows.step.tolist() == data.rows.step.repeat(horizon).tolist()
    np.testing.assert_allclose(
        rows.label, data.targets[:, :horizon].ravel() / data.scale
    )

    naive = data.history[:, -1].repeat(horizon) / data.scale
    for side in (rows.split == "train", rows.split == "val"):
        assert rmse(rows.label[side], rows.prediction[side]) < rmse(
            rows.label[side], naive[side]
        )


def test_all_models_share_one_exact_split(results):
    (sides,) = {
        frozenset(zip(rows.player, rows.split, strict=True))
        for rows in results.values()
    }
    assert len(sides) == len(dict(sides))
    assert sum(side == "train" for _, side in sides) == len(sides) * 4 // 5


@pytest.mark.parametrize("name", JOBS)
def test_validation_scores_are_reported(results, outputs, name):
    (path,) = (outputs / name / "metrics").glob("*.csv")
    reported = pd.read_csv(path)[["n", "mae", "rmse", "r2"]].iloc[0]
    assert tuple(reported) == pytest.approx(compute_split_metrics(results[name], "val"))


def test_products_improve_on_the_best_linear_fit(results, data_dir):
    rows = results["nonlinear"]
    x = windows(data_dir).cells[:, :12].reshape(len(rows), -1)
    train = rows.split == "train"
    linear = predict_linear(least_squares(x[train], rows.label[train].to_numpy()), x)
    for side in (train, ~train):
        assert rmse(rows.label[side], rows.prediction[side]) < rmse(
            rows.label[side], linear[side]
        )


def test_the_comparison_agrees_with_the_single_jobs(spark, results, data_dir, tmp_path):
    forecasting.model_comparison(spark, data_dir, str(tmp_path))
    again = forecasting.model_comparison(spark, data_dir, str(tmp_path))
    n_players = results["univariate"].player.nunique()
    shared = (n_players - n_players * 4 // 5, windows(data_dir).scale)
    names = forecasting.STANDARD_NAMES
    assert_same_rows(
        again.collect(),
        [(n, *shared, *compute_split_metrics(results[n], "val")) for n in names],
    )
    assert {path.name for path in (tmp_path / "models").iterdir()} == set(names)


def test_losses_fall_and_end_at_those_of_the_predictions(spark, results, data_dir):
    curves = forecasting.loss_curve(spark, data_dir).toPandas()
    for name, epochs in (("univariate", 25), ("multivariate", 25), ("encdec_seq", 30)):
        curve = curves[curves.model == name]
        assert curve.epoch.tolist() == list(range(1, epochs + 1))
        assert (np.diff(curve.train_mse) < 0).all()
        for side in ("train", "val"):
            expected = compute_split_metrics(results[name], side)[2] ** 2
            assert curve[f"{side}_mse"].iloc[-1] == pytest.approx(expected, rel=1e-9)


def test_saved_weights_give_the_published_forecasts(spark, any_dir):
    newest = windows(any_dir, 0, newest_only=True)
    scored = (
        forecasting.forecast_univariate(spark, any_dir)
        .where("split = 'train'")
        .toPandas()
    )
    cells = clip_form_channels(newest.cells, any_dir, scored.player) / [
        newest.scale,
        1,
        1,
        1,
        1,
    ]
    weights = forecasting.model_persist(spark, any_dir).toPandas()
    expected = []
    for (name, horizon), terms in weights.groupby(["model", "horizon"]):
        grid = terms.dropna().pivot(index="lag", columns="input", values="weight")
        grid = grid.reindex(columns=forecasting.MULTIVARIATE.channels, fill_value=0)[
            ::-1
        ]
        intercept = terms.weight[terms.input == "intercept"].item()
        forecasts = (
            intercept + (cells * grid.to_numpy()).sum(axis=(1, 2))
        ) * newest.scale
        expected += [
            (row.player, name, int(horizon), row.step, row.value, forecasts[i])
            for i, row in newest.rows.iterrows()
        ]
    assert len(expected) == 5 * len(newest.rows)
    assert_same_rows(forecasting.score_saved_models(spark, any_dir).collect(), expected)


def test_a_signal_planted_in_a_form_channel_is_learned(spark, tmp_path):
    def goals_set_the_price(value, row, rng):
        return 0.5 * value + 50_000 * row["goals"] + rng.gauss(100_000, 5_000)

    snapshots = builders.histories(120, next_value=goals_set_the_price)
    data_dir = builders.write_tables(tmp_path, player_snapshots=snapshots)
    r2 = {
        row.model: row.r2
        for row in forecasting.model_comparison(spark, data_dir).collect()
    }
    assert r2["univariate"] < 0.4 < 0.99 < r2["multivariate"]


@pytest.mark.parametrize("side", ["train", "val"])
def test_a_goal_in_a_single_minute_spoils_no_forecaster(
    spark, results, data_dir, tmp_path, side
):
    sample = results["univariate"].query("split == @side").iloc[5]
    snapshots = pd.read_parquet(f"{data_dir}/player_snapshots.parquet")
    steps = 12 * snapshots.observed_at.dt.year + snapshots.observed_at.dt.month - 1
    cameo = (snapshots.player == sample.player) & (steps == sample.step)
    snapshots.loc[cameo, ["minutes_played", "goals", "assists"]] = [1, 1, 0]
    snapshots.to_parquet(tmp_path / "player_snapshots.parquet")

    names = ["multivariate", "encdec_seq", "nonlinear"]
    data = windows(str(tmp_path))
    for run in run_cases_concurrently(
        lambda name: JOBS[name](spark, str(tmp_path)), names
    ).values():
        rows = to_sorted_pandas(run.result())
        naive = data.history[:, -1].repeat(len(rows) // len(data.rows)) / data.scale
        for own in (rows.split == "train", rows.split == "val"):
            assert rmse(rows.label[own], rows.prediction[own]) < rmse(
                rows.label[own], naive[own]
            )
    assert_beats_linear_fit_on_train(rows, data)


def assert_beats_linear_fit_on_train(rows, data):
    train = rows[rows.split == "train"]
    x = data.cells[train.index, :12].reshape(len(train), -1)
    linear = predict_linear(least_squares(x, train.label.to_numpy()), x)
    assert rmse(train.label, train.prediction) < rmse(train.label, linear)


@pytest.mark.parametrize("months_later", [0, 3], ids=["an input", "never an input"])
def test_outliers_on_both_sides_do_not_spoil_the_nonlinear_forecaster(
    spark, results, data_dir, tmp_path, months_later
):
    snapshots = pd.read_parquet(f"{data_dir}/player_snapshots.parquet")
    steps = 12 * snapshots.observed_at.dt.year + snapshots.observed_at.dt.month - 1
    samples = results["univariate"]
    val = samples.query("split == 'val'").iloc[5]
    last = samples.query("split == 'train'").sort_values(["step", "player"]).iloc[-1]
    for player, step in [
        (val.player, val.step),
        (last.player, last.step + months_later),
    ]:
        cameo = (snapshots.player == player) & (steps == step)
        snapshots.loc[cameo, ["minutes_played", "goals", "assists"]] = [1, 1, 0]
    snapshots.to_parquet(tmp_path / "player_snapshots.parquet")

    rows = to_sorted_pandas(JOBS["nonlinear"](spark, str(tmp_path)))
    data = windows(str(tmp_path))
    val = rows.split == "val"
    naive = data.history[:, -1] / data.scale
    assert rmse(rows.label[val], rows.prediction[val]) < rmse(
        rows.label[val], naive[val]
    )
    assert_beats_linear_fit_on_train(rows, data)


def test_limits_widen_where_the_signal_lies_beyond_them(spark, tmp_path):
    draw = np.random.default_rng(0)
    snapshots = pd.DataFrame(builders.histories(120))
    snapshots["goals"] = draw.lognormal(1, 1.2, len(snapshots))
    earlier = (
        snapshots.sort_values("observed_at").groupby("player").goals.shift(fill_value=0)
    )
    snapshots["current_value"] = 50_000 * earlier + draw.normal(
        100_000, 500, len(snapshots)
    )
    snapshots.to_parquet(tmp_path / "player_snapshots.parquet", coerce_timestamps="us")
    rows = to_sorted_pandas(JOBS["nonlinear"](spark, str(tmp_path)))
    assert_beats_linear_fit_on_train(rows, windows(str(tmp_path)))


def test_all_models_are_scored_in_one_scan(spark, small_dir):
    run = forecasting.train(spark, small_dir, forecasting.STANDARD_MODELS)
    assert get_executed_plan(run.validation_metrics()).count("Scan ExistingRDD") == 1


def test_saved_trees_learn_a_step_that_the_linear_fit_cannot(spark, tmp_path):
    def middling_scorers_sell(value, row, rng):
        return (
            0.5 * value
            + 400_000 * (7 <= row["goals"] <= 13)
            + rng.gauss(200_000, 5_000)
        )

    snapshots = builders.histories(150, next_value=middling_scorers_sell)
    snapshots[40] |= {"minutes_played": 1}
    data_dir = builders.write_tables(tmp_path / "in", player_snapshots=snapshots)
    rows = to_sorted_pandas(
        forecasting.nonlinear_model_comparison(spark, data_dir, str(tmp_path))
    )

    data = windows(data_dir)
    train = (rows.split == "train").to_numpy()[::3]
    x = clip_form_channels(
        data.cells[:, :12], data_dir, data.rows.player[train]
    ).reshape(len(train), -1)
    linear = (
        predict_linear(least_squares(x[train], data.targets[train]), x) / data.scale
    )
    np.testing.assert_allclose(rows.linear_prediction, linear.ravel(), atol=1e-6)

    val = rows[rows.split == "val"]
    soon = val[val.horizon == 1]
    assert rmse(soon.label, soon.prediction) < 0.7 * rmse(
        soon.label, soon.linear_prediction
    )
    (path,) = (tmp_path / "metrics").glob("*.csv")
    assert pd.read_csv(path).set_index("model").rmse.to_dict() == {
        "boosted_seq": pytest.approx(rmse(val.label, val.prediction)),
        "least_squares": pytest.approx(rmse(val.label, val.linear_prediction)),
    }


def test_ranges_cover_held_out_values_at_less_cost_than_fixed_margins(
    spark, data_dir, tmp_path
):
    def cost(label, low, high):
        return (high - low + 10 * (label - np.clip(label, low, high)).abs()).mean()

    rows = to_sorted_pandas(
        ranges.forecast_value_ranges(spark, data_dir, str(tmp_path))
    )
    assert ((0 <= rows.low_value) & (rows.low_value <= rows.high_value)).all()
    future = rows[rows.split == "future"]
    data = windows(data_dir)
    assert future.label.isna().all()
    assert (
        future.player[::3].tolist() == windows(data_dir, 0, True).rows.player.tolist()
    )

    (path,) = (tmp_path / "coverage").glob("*.csv")
    reported = pd.read_csv(path).set_index("horizon").coverage
    for horizon, scored in rows[rows.split != "future"].groupby("horizon"):
        np.testing.assert_array_equal(scored.label, data.targets[:, horizon - 1])
        sides = dict(list(scored.assign(newest=data.history[:, -1]).groupby("split")))
        train, val = sides["train"], sides["val"]
        below = (val.label < val.low_value).mean()
        above = (val.label > val.high_value).mean()
        assert (below, above) == pytest.approx((0.1, 0.1), abs=0.04)
        assert reported[horizon] == pytest.approx(1 - below - above)
        fixed = [
            val.newest + m for m in np.percentile(train.label - train.newest, [10, 90])
        ]
        assert cost(val.label, val.low_value, val.high_value) < 0.9 * cost(
            val.label, *fixed
        )


def test_validation_players_never_influence_training(spark, tmp_path):
    def forecasts(folder, snapshots):
        data_dir = builders.write_tables(tmp_path / folder, player_snapshots=snapshots)
        return to_sorted_pandas(forecasting.forecast_multivariate(spark, data_dir))

    snapshots = builders.histories(20)
    before = forecasts("before", snapshots)
    held_out = set(before.player[before.split == "val"])
    changed = [
        row | {"goals": 99} if row["player"] in held_out else row for row in snapshots
    ]
    after = forecasts("after", changed[::-1])
    same = np.isclose(before.prediction, after.prediction, rtol=1e-10)
    assert (same == (before.split == "train")).all()


def test_a_lone_player_trains_nothing(spark, tmp_path):
    data_dir = builders.write_tables(tmp_path, player_snapshots=builders.histories(1))
    rows = to_sorted_pandas(forecasting.forecast_univariate(spark, data_dir))
    data = windows(data_dir)
    assert set(rows.split) == {"val"}
    np.testing.assert_allclose(rows.prediction, data.history[:, -1] / data.scale)
    assert forecasting.score_saved_models(spark, data_dir).isEmpty()
    assert forecasting.nonlinear_model_comparison(spark, data_dir).isEmpty()
    assert ranges.forecast_value_ranges(spark, data_dir).isEmpty()
    assert {row[2:] for row in forecasting.loss_curve(spark, data_dir).collect()} == {
        (None, None)
    }


def test_an_mllib_regression_equals_least_squares(spark, small_dir):
    run = forecasting.train(
        spark, small_dir, [forecasting.UNIVARIATE], LinearRegression()
    )
    rows = to_sorted_pandas(forecasters.predict(run.models, run.samples))
    data = windows(small_dir)
    train = rows.split == "train"
    weights = least_squares(data.history[train], data.targets[train, 0])
    np.testing.assert_allclose(
        rows.prediction, predict_linear(weights, data.history) / data.scale, atol=1e-8
    )
    losses = [compute_split_metrics(rows, side)[2] ** 2 for side in ("train", "val")]
    assert run.models[0].losses == [pytest.approx(losses)]


def test_boosted_trees_report_losses_and_survive_saving(spark, small_dir, tmp_path):
    spec = forecasting.MULTI_HORIZON
    run = forecasting.train(
        spark, small_dir, [spec], GBTRegressor(maxIter=3, maxDepth=2)
    )
    model_store.save_models(spark, str(tmp_path), run.models, run.stats)
    (loaded,), stats = model_store.load_models(spark, str(tmp_path), [spec.name])

    before, after = (
        to_sorted_pandas(forecasters.predict([m], run.samples))
        for m in (*run.models, loaded)
    )
    assert before.prediction.equals(after.prediction)
    assert stats == run.stats
    losses = [compute_split_metrics(after, side)[2] ** 2 for side in ("train", "val")]
    assert len(loaded.losses) == 3
    assert loaded.losses[-1] == pytest.approx(losses)


def test_models_of_different_runs_are_not_mixed(spark, small_dir, tmp_path):
    run = forecasting.train(spark, small_dir, forecasting.STANDARD_MODELS)
    folder = str(tmp_path)
    model_store.save_models(spark, folder, run.models, run.stats)
    model_store.save_models(spark, folder, run.models[:1], {"scale": {"value": 1.0}})
    with pytest.raises(ValueError, match="different training runs"):
        model_store.load_models(spark, folder, forecasting.STANDARD_NAMES)
