"""DuckDB reference queries for the final output of the ``snapshots`` streaming jobs."""

from featurecast.plans.baseline_sql import PLAYER_FORECASTS
from featurecast.plans.history_sql import MONTHLY_PANEL
from featurecast.plans.panel_sql import SAMPLES
from featurecast.plans.players_sql import select_latest_per_player

STREAM_MONTHLY_PANEL = MONTHLY_PANEL

STREAM_SEQUENCE_WINDOWS = f"SELECT player, step, history, targets FROM ({SAMPLES})"

STREAM_MEAN_REVERSION = f"""
SELECT player, horizon, snapshot_id, newest_value, prediction, step_std
FROM ({select_latest_per_player(PLAYER_FORECASTS)}) WHERE snapshot_id IS NOT NULL"""
