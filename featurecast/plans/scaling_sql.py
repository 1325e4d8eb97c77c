"""DuckDB SQL reference queries for the ``scaling`` jobs."""

from featurecast.plans.baseline_sql import with_parameters
from featurecast.plans.panel_sql import PANEL
from featurecast.plans.players_sql import (
    CLEAN_PLAYERS,
    FEATURED_PLAYERS,
    FEATURED_UPDATES,
    FINITE_OR_NULL,
    MEDIAN_VALUE,
    PLAYER_SCALE,
    apply_to_columns,
)
from featurecast.presets import FORM_CHANNELS

_PLAYER_PARAMETERS = with_parameters(FEATURED_PLAYERS, FEATURED_PLAYERS)
_CLIP = """least(greatest({0}, (SELECT quantile_cont({0}, 0.005) FROM panel)),
    (SELECT quantile_cont({0}, 0.995) FROM panel))"""

IMPUTE_MEDIAN = f"""
SELECT row_id, coalesce(current_value, median(current_value) OVER ()) AS current_value,
    current_value IS NULL AS imputed, median(current_value) OVER () AS fill_value
FROM ({CLEAN_PLAYERS})"""

MINMAX_RESCALE = f"SELECT row_id, alpha, volatility FROM ({_PLAYER_PARAMETERS})"

CENTERED_SCORE = (
    f"SELECT row_id, ga_p90, injury_games_share, trend FROM ({_PLAYER_PARAMETERS})"
)

WINSORIZE = f"""
WITH panel AS MATERIALIZED ({PANEL}) SELECT player, step, {apply_to_columns(_CLIP, FORM_CHANNELS)} FROM panel"""

MEDIAN_SCALE = f"""
SELECT player, step, scale, value / scale AS scaled_value
FROM (SELECT *, {PLAYER_SCALE} AS scale FROM ({PANEL}))"""

FIT_APPLY_TRANSFORMS = f"""
SELECT update_id,
    coalesce({FINITE_OR_NULL.format("current_value")}, {MEDIAN_VALUE}) / {PLAYER_SCALE} AS scaled_value,
    alpha, volatility, trend
FROM ({with_parameters(FEATURED_UPDATES, FEATURED_PLAYERS)})"""
