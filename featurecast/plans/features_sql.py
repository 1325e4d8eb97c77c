"""DuckDB SQL reference queries for the ``features`` jobs."""

from featurecast import presets
from featurecast.plans.ingest_sql import INGEST_PLAYER_CSV
from featurecast.plans.players_sql import (
    FEATURE_COLUMNS,
    FEATURED_PLAYERS,
    PLAYER_COLUMNS,
    MARKER_AS_NULL,
    apply_to_columns,
    with_features,
)


def _select_player_features(*columns: str) -> str:
    return (
        f"SELECT row_id, {apply_to_columns('{0}', columns)} FROM ({FEATURED_PLAYERS})"
    )


PLAYER_FEATURES = _select_player_features(*presets.FEATURE_COLUMNS)
SELECT_FEATURES = _select_player_features(
    *presets.NUMERIC_FEATURES, *presets.LABEL_FEATURES
)
PREVIEW_FEATURES = f"{SELECT_FEATURES} ORDER BY row_id LIMIT 3"
EXPOSURE_RATES = _select_player_features(*presets.RATE_COUNTS)
AVAILABILITY_RATIOS = _select_player_features(
    "injury_days_per_app", "injury_games_share", "availability_rate"
)
VALUE_RATIOS = _select_player_features(
    "value_to_peak_ratio", "value_per_appearance", "value_per_90"
)
KEYWORD_CLASSIFY = _select_player_features("role_group")
OPTIONAL_FLAG = _select_player_features("is_winger")
BIN_LABELED = _select_player_features("career_stage")
WEIGHTED_SCORE = _select_player_features("discipline_score")

BUILD_FEATURE_TABLE = f"""
SELECT file_id, line_no, {PLAYER_COLUMNS}, {FEATURE_COLUMNS}
FROM (
    SELECT * REPLACE ({apply_to_columns(MARKER_AS_NULL, presets.TEXT_COLUMNS)},
        coalesce(minutes_played, 0) AS minutes_played)
    FROM ({with_features(INGEST_PLAYER_CSV)}))"""
