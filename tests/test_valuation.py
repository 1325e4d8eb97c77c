import numpy as np
import pandas as pd
import pytest

from featurecast.plans.valuation import RAW_INPUTS, estimate_value_from_features
from tests import builders
from tests.brute_force import rmse, compute_metrics
from tests.support import run_cases_concurrently


def compute_estimates(spark, data_dir, output_dir=None):
    estimates = estimate_value_from_features(spark, data_dir, output_dir).toPandas()
    return estimates.set_index("row_id").sort_index()


def test_every_row_has_a_split_and_prediction(spark, any_dir):
    values = (
        pd.read_parquet(f"{any_dir}/players.parquet").set_index("row_id").current_value
    )
    estimates = compute_estimates(spark, any_dir)
    assert estimates.label.equals(values.where(np.isfinite(values)).sort_index())
    assert ((estimates.split == "unlabeled") == estimates.label.isna()).all()
    assert (estimates.split == "train").sum() == estimates.label.count() * 4 // 5
    assert np.isfinite(estimates.prediction).all()
    assert estimates.prediction.min() >= 0


def test_validation_predictions_beat_mean_baseline(spark, data_dir, tmp_path):
    estimates = compute_estimates(spark, data_dir, str(tmp_path))
    val = estimates[estimates.split == "val"]
    train_mean = estimates.label[estimates.split == "train"].mean()
    assert rmse(val.label, val.prediction) < 0.8 * rmse(val.label, train_mean)
    (metrics_path,) = (tmp_path / "metrics").glob("*.csv")
    assert tuple(pd.read_csv(metrics_path).iloc[0]) == pytest.approx(
        compute_metrics(val.label, val.prediction)
    )


def test_no_target_leakage_and_outlier_predictions_stay_in_range(spark, tmp_path):
    players = [
        builders.player(i, award=i % 10, current_value=1e5 * (i % 10 + 1))
        for i in range(300)
    ]
    players.append(builders.player(300, award=3, current_value=None, highest_value=9e9))
    players.append(builders.player(301, award=1e300, goals=-1e300, current_value=None))
    predictions = compute_estimates(
        spark, builders.write_tables(tmp_path, players=players)
    ).prediction
    assert predictions[300] == predictions[3] == pytest.approx(4e5, rel=0.02)
    assert predictions[301] == predictions[9]


def test_model_is_robust_to_many_labelled_outliers(spark, tmp_path):
    def estimate_with_outliers(feature):
        players = [
            builders.player(i, award=i % 10, current_value=1e5 * (i % 10 + 1))
            for i in range(1000)
        ]
        players += [
            builders.player(1000 + i, **{feature: (-1) ** i * 1e200}) for i in range(20)
        ]
        return compute_estimates(
            spark, builders.write_tables(tmp_path / feature, players=players)
        )

    feature_columns = [
        *RAW_INPUTS,
        "goals",
        "assists",
        "red_cards",
        "days_injured",
        "games_injured",
    ]
    for future in run_cases_concurrently(
        estimate_with_outliers, feature_columns
    ).values():
        estimates = future.result()
        val = estimates[estimates.split == "val"]
        train_mean = estimates.label[estimates.split == "train"].mean()
        assert (
            np.isfinite(estimates.prediction).all() and estimates.prediction.min() >= 0
        )
        assert rmse(val.label, val.prediction) < rmse(val.label, train_mean)
