"""DuckDB SQL fragments for cleaning and features, shared by the other ``*_sql`` modules."""

from featurecast import presets
from featurecast.functions.text import MISSING_MARKERS

PLAYER_COLUMNS = ", ".join(f'"{name}"' for name in presets.PLAYER_COLUMNS)
FEATURE_COLUMNS = ", ".join(presets.FEATURE_COLUMNS)
MISSING_MARKER_LITERALS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

# SQL expression templates; {0} is the column placeholder.
STRIP = r"regexp_replace({0}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
MARKER_AS_NULL = f"CASE WHEN {{0}} NOT IN ({MISSING_MARKER_LITERALS}) THEN {{0}} END"
NAN_AS_NULL = "CASE WHEN NOT isnan({0}) THEN {0} END"
FINITE_OR_NULL = "CASE WHEN isfinite({0}) THEN {0} END"
FINITE_OR_ZERO = "CASE WHEN isfinite({0}) THEN {0} ELSE 0 END"
_NUMBER_PATTERN = (
    r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"
)
PARSE_NUMBER = rf"TRY_CAST(regexp_extract({{0}}, '^[\t-\r ]*({_NUMBER_PATTERN})[\t-\r ]*$', 1) AS DOUBLE)"

_CARD_COUNT_EXPRS = [
    f"coalesce({NAN_AS_NULL.format(name)}, 0)" for name in presets.CARD_POINTS
]
_RATIO_EXPRS = {
    "goals_p90": "goals * 90 / minutes_played",
    "assists_p90": "assists * 90 / minutes_played",
    "yc_p90": "yellow_cards * 90 / minutes_played",
    "s2y_p90": "second_yellow_cards * 90 / minutes_played",
    "rc_p90": "red_cards * 90 / minutes_played",
    "ga_p90": "(goals + assists) * 90 / minutes_played",
    "injury_days_per_app": "days_injured / appearance",
    "injury_games_share": "games_injured / (games_injured + appearance)",
    "availability_rate": "appearance / (games_injured + appearance)",
    "value_to_peak_ratio": "current_value / highest_value",
    "value_per_appearance": "current_value / appearance",
    "value_per_90": "current_value / minutes_played * 90",
    "discipline_score": "({} + 2 * {} + 5 * {}) / appearance".format(
        *_CARD_COUNT_EXPRS
    ),
}


def apply_to_columns(template: str, cols: tuple[str, ...]) -> str:
    """Build a SELECT list that applies an expression template to each column."""
    return ", ".join(f"{template} AS {{0}}".format(f'"{name}"') for name in cols)


def with_features(query: str) -> str:
    """Wrap a query to add the 16 feature columns."""
    ratios = ", ".join(
        f"{FINITE_OR_ZERO.format(expr)} AS {name}"
        for name, expr in _RATIO_EXPRS.items()
    )
    return f"""
SELECT *, {ratios},
    CASE WHEN "position" ILIKE '%goalkeeper%' THEN 'gk'
        WHEN "position" ILIKE '%defender%' THEN 'def'
        WHEN "position" ILIKE '%midfield%' THEN 'mid'
        WHEN regexp_matches(lower("position"), 'winger|forward|striker') THEN 'att'
        ELSE 'other' END AS role_group,
    coalesce(TRY_CAST(trunc(winger) AS BIGINT), 0) AS is_winger,
    CASE WHEN isnan(age) OR age NOT BETWEEN 0 AND 100 THEN NULL
        WHEN age > 32 THEN 'veteran' WHEN age > 28 THEN 'u32' WHEN age > 24 THEN 'peak'
        WHEN age > 20 THEN 'u24' WHEN age >= 0 THEN 'teen' END AS career_stage
FROM ({query})"""


def clean_and_cast(query: str) -> str:
    """Wrap a query of raw strings to clean its text columns and cast its numeric columns."""
    text_exprs = apply_to_columns(STRIP.format(MARKER_AS_NULL), presets.TEXT_COLUMNS)
    return f"SELECT * REPLACE ({text_exprs}, {apply_to_columns(PARSE_NUMBER, presets.NUMERIC_COLUMNS)}) FROM ({query})"


def select_latest_per_player(query: str) -> str:
    """Wrap a query to keep the rows with the highest ``row_id`` for each non-empty player key."""
    return f"""
FROM ({query}) WHERE player <> '' QUALIFY row_id = max(row_id) OVER (PARTITION BY player)"""


CLEAN_PLAYERS = f"""
SELECT * REPLACE ({apply_to_columns(STRIP, presets.TEXT_COLUMNS)}, {apply_to_columns(NAN_AS_NULL, presets.NUMERIC_COLUMNS)})
FROM players"""
FEATURED_PLAYERS = with_features(CLEAN_PLAYERS)

CLEAN_UPDATES = clean_and_cast("SELECT DISTINCT * FROM player_updates")
FEATURED_UPDATES = with_features(CLEAN_UPDATES)
LATEST_UPDATES = f"""
SELECT *, count(*) OVER (PARTITION BY player) AS n_updates
FROM ({FEATURED_UPDATES}) WHERE player <> '' AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player ORDER BY updated_at DESC, update_id DESC) = 1"""

MEDIAN_VALUE = (
    "(SELECT median(current_value) FROM players WHERE isfinite(current_value))"
)
PLAYER_SCALE = """
(SELECT median(greatest(current_value, 1)) FROM players WHERE isfinite(current_value))"""
