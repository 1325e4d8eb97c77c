"""DuckDB SQL reference queries for the ``baseline`` jobs."""

from featurecast.plans.panel_sql import PANEL
from featurecast.plans.players_sql import (
    FEATURED_PLAYERS,
    FINITE_OR_NULL,
    MEDIAN_VALUE,
    select_latest_per_player,
)


def with_parameters(source_query: str, fit_query: str) -> str:
    """Add ``alpha``, ``volatility`` and ``trend`` to ``source_query``, fitted on ``fit_query``."""
    return f"""
SELECT *, 0.6 + 0.2 * (ga_p90 - g[1]) / (g[2] - g[1] + 1e-9) AS alpha,
    0.05 + 0.1 * (injury_games_share - s[1]) / (s[2] - s[1] + 1e-9) AS volatility,
    0.02 * (ga_p90 - g[3]) - 0.03 * (injury_games_share - s[3]) AS trend
FROM (
    WITH form AS MATERIALIZED (SELECT ga_p90 AS g, injury_games_share AS s FROM ({fit_query}))
    SELECT *, (SELECT [min(g), max(g), avg(g)] FROM form) AS g,
        (SELECT [min(s), max(s), avg(s)] FROM form) AS s
    FROM ({source_query}))"""


def with_forecasts(source_query: str) -> str:
    """Repeat each row of the query per ``horizon``, adding ``prediction`` and ``step_std``."""
    return f"""
SELECT *, anchor * (1 + trend) AS level, level + alpha ** horizon * (newest_value - level) AS path,
    if(path < 0, 0, path) AS prediction, volatility * newest_value AS step_std
FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM ({source_query}))"""


PLAYER_FORECASTS = with_forecasts(f"""
SELECT *, coalesce(observed, if(anchor < 1, 1, anchor)) AS newest_value
FROM (
    SELECT *, coalesce({FINITE_OR_NULL.format("current_value")}, {MEDIAN_VALUE}) AS anchor
    FROM ({with_parameters(FEATURED_PLAYERS, FEATURED_PLAYERS)}))
LEFT JOIN (
    SELECT player, arg_max(value, step) AS observed, arg_max(snapshot_id, step) AS snapshot_id
    FROM ({PANEL}) GROUP BY player) USING (player)""")

FORECAST_MEAN_REVERSION = f"""
SELECT row_id, horizon, anchor, newest_value, prediction, step_std FROM ({PLAYER_FORECASTS})"""

TOP_VALUE_MOVERS = f"""
SELECT role_group, if(prediction > newest_value, 'rise', 'fall') AS direction,
    CAST(row_number() OVER (
        PARTITION BY role_group, direction ORDER BY abs(prediction - newest_value) DESC, player
    ) AS INT) AS mover_rank,
    player, newest_value, prediction, prediction - newest_value AS value_change
FROM ({select_latest_per_player(PLAYER_FORECASTS)})
WHERE horizon = 3 AND prediction <> observed
QUALIFY mover_rank <= 20"""

TEAM_VALUE_OUTLOOK = f"""
SELECT coalesce(team, '') AS team, horizon, count(*) AS n_players,
    count(*) - count({FINITE_OR_NULL.format("current_value")}) AS n_imputed,
    sum(newest_value) AS newest_total, sum(prediction) AS predicted_total
FROM ({select_latest_per_player(PLAYER_FORECASTS)}) GROUP BY ALL"""
