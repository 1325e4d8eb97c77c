import json

import numpy as np
import pandas as pd
import pytest

from featurecast import presets
from featurecast.operators import fitted
from featurecast.plans import history_sql, quality, scaling
from tests import builders
from tests.builders import INF, NAN
from tests.support import assert_near_rank, column, make_double_df, run_sql


def index_by_player_step(pandas_df):
    return pandas_df.set_index(["player", "step"]).sort_index()


def test_impute_median_fills_missing_values(spark):
    imputed_df = fitted.impute_median(
        make_double_df(spark, [1, 2, 3, INF, None, NAN]), ["x"]
    )
    assert column(imputed_df, "x") == [1, 2, 3, INF, 2.5, 2.5]
    assert column(
        fitted.impute_median(make_double_df(spark, [None, NAN]), ["x"]), "x"
    ) == [None, None]


def test_minmax_rescale_maps_constant_column_to_lower_bound(spark):
    rescaled_df = fitted.minmax_rescale(
        make_double_df(spark, [5, 5]), "x", 0.6, 0.8, "y"
    )
    assert column(rescaled_df, "y") == [0.6, 0.6]


def test_fitted_statistics_apply_to_new_data_without_clipping(spark):
    stats = fitted.fit_ranges(make_double_df(spark, [0, 10, INF]), ["x"])
    new_df = make_double_df(spark, [20, None])
    rescaled_df = fitted.minmax_rescale(new_df, "x", 0, 1, "y", stats)
    assert column(rescaled_df, "y") == pytest.approx([2, None])
    assert column(fitted.add_centered_score(new_df, {"x": -2}, "y", stats), "y") == [
        -30,
        None,
    ]


def test_winsorize_clips_outliers_and_leaves_missing_values_null(spark):
    clipped_df = fitted.winsorize(
        make_double_df(spark, [1, 2, 3, 10, None, NAN]), ["x"]
    )
    assert column(clipped_df, "x") == pytest.approx([1.015, 2, 3, 9.895, None, None])


def test_median_scale_ignores_missing_values_and_scales_arrays(spark):
    df = make_double_df(spark, [0, 0.5, 3, 10, None, NAN, -INF]).selectExpr(
        "x", "array(x, 4D) AS xs"
    )
    assert fitted.median_scale(df, "x", ["x", "xs"]).collect()[2] == (1.5, [1.5, 2])


def test_transforms_fitted_on_empty_data_return_nulls(spark, tmp_path):
    data_dir = builders.write_tables(
        tmp_path / "in", player_updates=[builders.update(1)]
    )
    rows = scaling.fit_apply_transforms(spark, data_dir, str(tmp_path)).collect()
    assert rows == [(1, None, None, None, None)]
    saved_stats = json.loads((tmp_path / "statistics.json").read_text())
    assert saved_stats.keys() == {"median", "scale", "min", "max", "mean"}


def test_approximate_quartiles_are_within_rank_error(spark, any_dir):
    snapshots = pd.read_parquet(f"{any_dir}/player_snapshots.parquet")
    rows = quality.describe_numeric_approx(spark, any_dir).collect()
    assert len(rows) == 13
    for row in rows:
        values = snapshots[row.column_name].dropna()
        finite_values = values[np.isfinite(values)]
        assert (row.n, row.mean, row.std) == pytest.approx(
            (len(values), finite_values.mean(), finite_values.std())
        )
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert_near_rank(row[name], finite_values, p, 0.0005)


def test_approximate_medians_impute_and_scale_deduplicated_snapshots(spark, any_dir):
    snapshots = pd.read_parquet(f"{any_dir}/player_snapshots.parquet")
    values = (
        snapshots.drop_duplicates("snapshot_id").set_index("snapshot_id").current_value
    )
    is_finite = np.isfinite(values)
    result = (
        scaling.impute_and_scale_approx(spark, any_dir)
        .toPandas()
        .set_index("snapshot_id")
    )
    assert len(result) == len(values)

    result = result.loc[values.index]
    (fill_value,), (scale,) = result.fill_value.unique(), result.scale.unique()
    assert_near_rank(fill_value, values[is_finite], 0.5, 0.0005)
    assert_near_rank(scale, values[is_finite].clip(lower=1), 0.5, 0.0005)
    assert (result.imputed == ~is_finite).all()
    np.testing.assert_allclose(
        result.scaled_value, values.where(is_finite, fill_value) / scale
    )


def test_winsorize_approx_clips_panel_to_approximate_quantiles(spark, any_dir):
    panel = index_by_player_step(
        run_sql(history_sql.MONTHLY_PANEL, any_dir).to_pandas()
    )
    result = index_by_player_step(scaling.winsorize_approx(spark, any_dir).toPandas())
    for name in presets.FORM_CHANNELS:
        lower = result[name].min()
        upper = result[name].max()
        assert_near_rank(lower, panel[name], 0.005, 0.00025)
        assert_near_rank(upper, panel[name], 0.995, 0.00025)
        assert result[name].equals(panel[name].clip(lower, upper))


def test_statistics_are_fitted_on_training_split_only(spark, any_dir):
    panel = index_by_player_step(
        run_sql(history_sql.MONTHLY_PANEL, any_dir).to_pandas()
    )
    result = index_by_player_step(scaling.train_only_scaling(spark, any_dir).toPandas())
    player_splits = result.groupby("player").split.agg(["first", "nunique"])
    assert (player_splits["nunique"] == 1).all()
    assert (player_splits["first"] == "train").sum() == len(player_splits) * 4 // 5

    train = panel[result.split == "train"]
    assert result.value.equals(panel.value)
    np.testing.assert_allclose(
        result.scaled_value, panel.value / train.value.clip(lower=1).median()
    )
    for name in presets.FORM_CHANNELS:
        bounds = train[name].quantile([0.005, 0.995])
        np.testing.assert_allclose(result[name], panel[name].clip(*bounds), rtol=1e-12)


def test_empty_training_split_yields_null_scaled_values(spark, tmp_path):
    data_dir = builders.write_tables(
        tmp_path, player_snapshots=[builders.make_snapshot(1, "a", 0, 5)]
    )
    (row,) = scaling.train_only_scaling(spark, data_dir).collect()
    assert row[2:] == ("val", 5, None, None, None, None, None)
