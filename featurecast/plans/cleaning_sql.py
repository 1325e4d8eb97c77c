"""DuckDB SQL reference queries for the ``cleaning`` jobs."""

from featurecast.plans.players_sql import (
    CLEAN_PLAYERS,
    CLEAN_UPDATES,
    FINITE_OR_ZERO,
    PLAYER_COLUMNS,
    apply_to_columns,
)
from featurecast.presets import NUMERIC_COLUMNS

CLEAN_PLAYER_UPDATES = f"SELECT update_id, {PLAYER_COLUMNS} FROM ({CLEAN_UPDATES})"

COERCE_NUMERIC = (
    f"SELECT update_id, {', '.join(NUMERIC_COLUMNS)} FROM ({CLEAN_UPDATES})"
)

TRIM_STRINGS = f'SELECT row_id, player, team, name, "position" FROM ({CLEAN_PLAYERS})'

FILL_CONSTANT = f"""
SELECT row_id, coalesce(minutes_played, 0) AS minutes_played FROM ({CLEAN_PLAYERS})"""

NULL_SENTINEL = f"""
SELECT row_id, {apply_to_columns("nullif({0}, 0)", ("minutes_played", "appearance", "highest_value"))}
FROM ({CLEAN_PLAYERS})"""

REPLACE_NON_FINITE = (
    f"SELECT row_id, {apply_to_columns(FINITE_OR_ZERO, NUMERIC_COLUMNS)} FROM players"
)

CLIP_FLOOR = f"""
SELECT row_id, if(current_value < 1, 1, current_value) AS current_value FROM ({CLEAN_PLAYERS})"""
