"""Compare the least-squares studies with in-memory reference fits."""

import numpy as np

from featurecast import presets
from featurecast.plans import studies
from tests.brute_force import (
    predict_linear,
    least_squares,
    rmse,
    compute_metrics,
    windows,
)
from tests.support import assert_same_rows

TOLERANCE = 1e-7


def test_weights_per_horizon_match_reference_fit(spark, any_dir):
    samples = windows(any_dir)
    weights = least_squares(
        samples.history / samples.scale, samples.targets / samples.scale
    )
    terms = ["intercept", *(f"lag_{lag}" for lag in range(11, -1, -1))]
    expected = [
        (h + 1, term, weights[i, h], len(samples.rows))
        for i, term in enumerate(terms)
        for h in range(3)
    ]
    assert_same_rows(
        studies.linear_forecast_weights(spark, any_dir).collect(), expected, TOLERANCE
    )


def test_fits_one_model_per_role(spark, any_dir):
    samples = windows(any_dir)
    test_mask = samples.rows.step > samples.rows.step.max() - 6
    expected = []
    for role, rows in samples.rows[test_mask].groupby("role_group"):
        train_mask = (samples.rows.role_group == role) & ~test_mask
        n_train = int(train_mask.sum())
        weights = (
            least_squares(samples.history[train_mask], samples.targets[train_mask, 0])
            if n_train
            else None
        )
        for i, row in rows.iterrows():
            prediction = (
                predict_linear(weights, samples.history[i]) if n_train >= 30 else None
            )
            expected.append(
                (row.player, row.step, role, n_train, samples.targets[i, 0], prediction)
            )
    assert_same_rows(
        studies.forecast_per_role(spark, any_dir).collect(), expected, TOLERANCE
    )


def test_walk_forward_backtest_trains_on_earlier_quarters(spark, any_dir):
    samples = windows(any_dir)
    quarters = ((samples.rows.step + 1) // 3 * 3).to_numpy()
    labels = samples.targets[:, 0]
    expected = []
    for quarter in np.unique(quarters).tolist():
        train_mask = quarters < quarter
        test_mask = quarters == quarter
        if train_mask.sum() >= 100:
            weights = least_squares(samples.history[train_mask], labels[train_mask])
            metrics = compute_metrics(
                labels[test_mask], predict_linear(weights, samples.history[test_mask])
            )
            naive_rmse = rmse(labels[test_mask], samples.history[test_mask, -1])
            expected.append((quarter, int(train_mask.sum()), *metrics, naive_rmse))
    assert expected
    assert_same_rows(
        studies.walk_forward_backtest(spark, any_dir).collect(), expected, TOLERANCE
    )


def test_recursive_forecast_feeds_back_predictions_clipped_at_zero(spark, any_dir):
    samples = windows(any_dir)
    latest_samples = windows(any_dir, 0, newest_only=True)
    weights, series = (
        least_squares(samples.history, samples.targets[:, 0]),
        latest_samples.history,
    )
    for _ in range(12):
        series = np.column_stack(
            [series, predict_linear(weights, series[:, -12:]).clip(min=0)]
        )
    expected = [
        (row.player, h, row.step, series[i, 11 + h])
        for i, row in latest_samples.rows.iterrows()
        for h in range(1, 13)
    ]
    assert_same_rows(
        studies.recursive_value_outlook(spark, any_dir).collect(), expected, TOLERANCE
    )


def test_ablation_refits_without_each_channel(spark, any_dir):
    samples = windows(any_dir)
    test_mask = (samples.rows.step > samples.rows.step.max() - 6).to_numpy()
    inputs = samples.cells[:, :12] / [samples.scale, 1, 1, 1, 1]
    labels = samples.targets[:, 0] / samples.scale
    expected = []
    for dropped_channel in ("none", *presets.MODEL_CHANNELS):
        x = inputs[:, :, np.array(presets.MODEL_CHANNELS) != dropped_channel].reshape(
            len(labels), -1
        )
        predictions = predict_linear(
            least_squares(x[~test_mask], labels[~test_mask]), x
        )
        errors = [
            rmse(labels[mask], predictions[mask]) for mask in (~test_mask, test_mask)
        ]
        expected.append((dropped_channel, int(test_mask.sum()), *errors))
    assert_same_rows(
        studies.channel_ablation(spark, any_dir).collect(), expected, TOLERANCE
    )
