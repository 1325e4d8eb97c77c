"""DuckDB SQL reference queries for the monthly panel and its samples."""

from featurecast.plans.players_sql import with_features

STEP = "CAST(12 * year(observed_at) + month(observed_at) - 1 AS INTEGER)"

PANEL = with_features(f"""
FROM (SELECT *, {STEP} AS step, greatest(current_value, 0) AS value FROM player_snapshots)
WHERE player IS NOT NULL AND observed_at IS NOT NULL AND isfinite(current_value)
QUALIFY row_number() OVER (
    PARTITION BY player, step ORDER BY observed_at DESC, snapshot_id DESC) = 1""")

PANEL_SCALE = f"(SELECT median(greatest(value, 1)) FROM ({PANEL}))"

# One row per sample, including all panel columns at the sample's step.
SAMPLES = f"""
SELECT *, list(value) OVER past AS history, list(value) OVER coming AS targets,
    list([value, ga_p90, availability_rate, injury_games_share, discipline_score])
        OVER past AS cells
FROM ({PANEL})
WINDOW past AS (PARTITION BY player ORDER BY step RANGE BETWEEN 11 PRECEDING AND CURRENT ROW),
    coming AS (PARTITION BY player ORDER BY step RANGE BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
QUALIFY len(history) = 12 AND len(targets) = 3"""
