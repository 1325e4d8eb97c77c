"""DuckDB SQL reference queries for the ``incremental`` jobs."""

from featurecast.plans.panel_sql import SAMPLES, STEP
from featurecast.plans.players_sql import (
    FEATURE_COLUMNS,
    FEATURED_PLAYERS,
    LATEST_UPDATES,
    select_latest_per_player,
    with_features,
)

UPSERT_FEATURE_TABLE = f"""
WITH starting AS ({select_latest_per_player(FEATURED_PLAYERS)}), winners AS ({LATEST_UPDATES})
SELECT player, if(player IN (SELECT player FROM starting), 'updated', 'inserted') AS outcome,
    update_id, team, current_value, {FEATURE_COLUMNS}
FROM winners
UNION ALL
SELECT player, 'kept', NULL, team, current_value, {FEATURE_COLUMNS}
FROM starting ANTI JOIN winners USING (player)"""

BACKFILL_FEATURE_HISTORY = f"""
SELECT snapshot_id, player, {STEP} AS step, {FEATURE_COLUMNS}
FROM ({with_features("SELECT DISTINCT * FROM player_snapshots WHERE observed_at IS NOT NULL")})"""

REFRESH_TRAINING_SAMPLES = f"""
WITH received AS (FROM player_snapshots WHERE received_at < TIMESTAMP '2024-07-16'),
earlier AS (WITH player_snapshots AS (FROM received) {SAMPLES})
SELECT player, step,
    CASE WHEN earlier.history IS NULL THEN 'inserted'
        WHEN earlier.history = latest.history AND earlier.targets = latest.targets THEN 'unchanged'
        ELSE 'updated' END AS outcome,
    latest.history, latest.targets
FROM ({SAMPLES}) AS latest LEFT JOIN earlier USING (player, step)"""
