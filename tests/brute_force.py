"""In-memory NumPy reference implementations of windowing and model fitting for small datasets."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from featurecast import presets
from featurecast.plans.panel_sql import PANEL
from tests.support import run_sql


@dataclass(frozen=True)
class Windows:
    """Sliding windows over the panel.

    ``rows`` holds the panel row at each window's step; ``cells`` has shape (window, month, channel).
    """

    rows: pd.DataFrame
    cells: np.ndarray
    scale: float

    @property
    def history(self):
        return self.cells[:, :12, 0]

    @property
    def targets(self):
        return self.cells[:, 12:, 0]


@cache
def windows(data_dir, horizon=3, newest_only=False):
    """Return unscaled windows of 12 + ``horizon`` consecutive months, sorted by player and step."""
    panel = run_sql(f"FROM ({PANEL}) ORDER BY player, step", data_dir).to_pandas()
    index_by_key = {
        key: i for i, key in enumerate(zip(panel.player, panel.step, strict=True))
    }
    latest_steps = dict(index_by_key.keys())
    candidate_windows = [
        [
            index_by_key.get((player, step + offset))
            for offset in range(-11, horizon + 1)
        ]
        for player, step in index_by_key
        if not newest_only or step == latest_steps[player]
    ]
    complete_windows = np.array(
        [indices for indices in candidate_windows if None not in indices]
    )
    cells = panel[list(presets.MODEL_CHANNELS)].to_numpy()[complete_windows]
    rows = panel.iloc[complete_windows[:, 11]].reset_index(drop=True)
    return Windows(rows, cells, panel.value.clip(lower=1).median())


def clip_form_channels(cells, data_dir, players):
    """Clip each form channel to its 0.5th and 99.5th percentiles among the given players."""
    panel = run_sql(PANEL, data_dir).to_pandas()
    form_values = panel[panel.player.isin(players)][list(presets.FORM_CHANNELS)]
    lower, upper = np.percentile(form_values, [0.5, 99.5], axis=0)
    return cells.clip([-np.inf, *lower], [np.inf, *upper])


def least_squares(x, y):
    """Fit ordinary least squares and return the intercept followed by the coefficients."""
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(axis=0))[0]
    return np.concatenate(
        [[y.mean(axis=0) - x.mean(axis=0) @ coefficients], coefficients]
    )


def predict_linear(weights, x):
    return weights[0] + x @ weights[1:]


def rmse(labels, predictions):
    return float(np.sqrt(np.mean((np.asarray(predictions) - np.asarray(labels)) ** 2)))


def compute_metrics(labels, predictions):
    """Return the sample count, MAE, RMSE and R-squared."""
    labels = np.ravel(labels)
    predictions = np.ravel(predictions)
    rmse_value = rmse(labels, predictions)
    r2 = 1 - rmse_value**2 / (labels.var() + 1e-9)
    return len(labels), np.abs(predictions - labels).mean(), rmse_value, r2
