"""DuckDB SQL reference queries for the ``history`` jobs."""

from featurecast.plans.panel_sql import PANEL, PANEL_SCALE, SAMPLES
from featurecast.presets import MODEL_CHANNELS

MONTHLY_PANEL = (
    f"SELECT player, step, snapshot_id, {', '.join(MODEL_CHANNELS)} FROM ({PANEL})"
)

SEQUENCE_WINDOWS = f"""
SELECT player, step, history, targets, step = max(step) OVER (PARTITION BY player) AS is_latest
FROM ({SAMPLES})"""

ASSEMBLE_SEQUENCES = f"""
SELECT player, step, [[x / scale] FOR x IN history] AS univariate,
    [[x[1] / scale] || x[2:] FOR x IN cells] AS multivariate,
    [x / scale FOR x IN targets] AS targets
FROM (SELECT *, {PANEL_SCALE} AS scale FROM ({SAMPLES}))"""

HISTORY_COVERAGE_REPORT = f"""
WITH runs AS (
    SELECT player, min(step) AS opens, max(step) AS closes, count(*) AS months
    FROM (
        SELECT player, step, step - rank() OVER (PARTITION BY player ORDER BY step) AS run
        FROM ({PANEL}))
    GROUP BY player, run
), seen AS (
    SELECT player, count(DISTINCT snapshot_id) AS n_snapshots
    FROM player_snapshots WHERE player IS NOT NULL GROUP BY player
)
SELECT player, n_snapshots, CAST(coalesce(sum(months), 0) AS INT) AS n_months,
    min(opens) AS first_step, max(closes) AS last_step, CAST(count(months) AS INT) AS n_runs,
    CAST(coalesce(max(months), 0) AS INT) AS longest_run,
    CAST(sum(greatest(months - 14, 0)) AS INT) AS n_samples
FROM seen LEFT JOIN runs USING (player) GROUP BY player, n_snapshots"""
