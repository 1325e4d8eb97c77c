import functools
import shutil

import numpy as np
import pandas as pd
import pytest

from featurecast import presets
from featurecast.plans import baseline_sql, forecasting, history_sql, publishing
from featurecast.runtime.frames import create_local_df
from featurecast.sources.model_store import load_models
from tests import builders
from tests.brute_force import windows
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("published")


@pytest.fixture(scope="module")
def published(spark, data_dir, folder):
    rows = (
        publishing.publish_value_forecasts(spark, data_dir, str(folder))
        .toArrow()
        .to_pandas()
    )
    return rows.sort_values(["player", "horizon"], ignore_index=True)


def test_baseline_forecast_uses_latest_record_per_player(
    published, folder, data_dir, tmp_path
):
    loaded = pd.read_parquet(folder / "clean").sort_values(["file_id", "line_no"])
    loaded["row_id"] = range(len(loaded))
    loaded[["row_id", *presets.PLAYER_COLUMNS]].to_parquet(tmp_path / "players.parquet")
    shutil.copy(f"{data_dir}/player_snapshots.parquet", tmp_path)
    mean_reversion = run_sql(baseline_sql.FORECAST_MEAN_REVERSION, tmp_path).to_pandas()
    latest = loaded[loaded.player.fillna("") != ""].drop_duplicates(
        "player", keep="last"
    )
    keys = ["player", "horizon", "file_id", "line_no", "newest_value"]
    assert_same_rows(
        published[[*keys, "baseline_prediction"]].itertuples(index=False),
        latest.merge(mean_reversion, on="row_id")[[*keys, "prediction"]].itertuples(
            index=False
        ),
    )

    steps = (
        run_sql(history_sql.MONTHLY_PANEL, data_dir)
        .to_pandas()
        .groupby("player")
        .step.max()
    )
    assert (
        published.step.fillna(-1).tolist()
        == published.player.map(steps).fillna(-1).tolist()
    )
    baseline = published[published.source == "baseline"]
    assert (
        baseline.prediction.equals(baseline.baseline_prediction)
        and baseline.val_rmse.isna().all()
    )


def test_players_with_full_year_of_history_are_scored_by_saved_model(
    spark, published, folder, data_dir
):
    latest = windows(data_dir, 0, newest_only=True)
    features = (latest.cells / [latest.scale, 1, 1, 1, 1]).swapaxes(1, 2).tolist()
    schema = ", ".join(
        ["player string", *(f"{c} array<double>" for c in presets.MODEL_CHANNELS)]
    )
    input_df = create_local_df(
        spark,
        [(p, *channels) for p, channels in zip(latest.rows.player, features)],
        schema,
    )
    (model,), _ = load_models(spark, f"{folder}/models", [forecasting.BOOSTED_SEQUENCE])
    published_players = set(published.player)
    expected = [
        (row.player, horizon, max(value * latest.scale, 0.0))
        for row in model.with_forecasts(input_df, "ahead").collect()
        for horizon, value in enumerate(row.ahead, start=1)
        if row.player in published_players
    ]
    rows = published[published.source == "model"]
    assert_same_rows(
        rows[["player", "horizon", "prediction"]].itertuples(index=False), expected
    )
    for _, group in rows.groupby("horizon"):
        assert len(group) > 100
        assert (
            0
            < (group.prediction - group.newest_value).abs().sum()
            < 0.3 * group.newest_value.sum()
        )


def test_published_rmse_matches_validation_rmse(spark, published, data_dir):
    val = (
        forecasting.nonlinear_model_comparison(spark, data_dir)
        .where("split = 'val'")
        .toPandas()
    )
    mse_by_horizon = ((val.prediction - val.label) ** 2).groupby(val.horizon).mean()
    rows = published[published.source == "model"]
    expected = rows.horizon.map(np.sqrt(mse_by_horizon) * windows(data_dir).scale)
    assert rows.val_rmse.tolist() == pytest.approx(expected.tolist())


def test_single_file_without_history_resumes_after_failure_in_each_stage(
    spark, tmp_path, monkeypatch
):
    values = [("/a", 100), ("/A", 300), (" /a ", 200), ("", 900)]
    lines = [
        builders.line(player=player, current_value=value) for player, value in values
    ]
    (tmp_path / "export.csv").write_text(
        "\r\n".join([builders.HEADER, *lines, '"open'])
    )
    data_dir = builders.write_tables(tmp_path / "in")
    job_args = (data_dir, f"{tmp_path}/out", f"{tmp_path}/export.csv")
    stages, calls = publishing.STAGES, []

    def fail_once(stage):
        @functools.wraps(stage)
        def wrapper(*args):
            stage(*args)
            calls.append(stage)
            if calls.count(stage) == 1:
                raise RuntimeError("injected failure")

        return wrapper

    monkeypatch.setattr(publishing, "STAGES", [fail_once(stage) for stage in stages])
    for _ in stages:
        with pytest.raises(RuntimeError, match="injected failure"):
            publishing.publish_value_forecasts(spark, *job_args)
    expected = [
        (player, horizon, 1, line_no, None, "baseline", value, value, value, None)
        for player, line_no, value in [("/A", 3, 300.0), ("/a", 4, 200.0)]
        for horizon in (1, 2, 3)
    ]
    assert_same_rows(
        publishing.publish_value_forecasts(spark, *job_args).collect(), expected
    )
    assert calls == [stage for stage in stages for _ in range(2)]
    assert pd.read_parquet(tmp_path / "out" / "quarantine").reason.tolist() == [
        "bad_quoting"
    ]
