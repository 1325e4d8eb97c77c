"""Football domain constants: column names, feature definitions and model settings."""

# The 22 columns of a player record.
TEXT_COLUMNS = ("player", "team", "name", "position")
NUMERIC_COLUMNS = (
    "height",
    "age",
    "appearance",
    "goals",
    "assists",
    "yellow_cards",
    "second_yellow_cards",
    "red_cards",
    "goals_conceded",
    "clean_sheets",
    "minutes_played",
    "days_injured",
    "games_injured",
    "award",
    "current_value",
    "highest_value",
    "position_encoded",
    "winger",
)
PLAYER_COLUMNS = TEXT_COLUMNS + NUMERIC_COLUMNS

# Columns required to derive the features, in alphabetical order.
REQUIRED_COLUMNS = (
    "age",
    "appearance",
    "assists",
    "current_value",
    "days_injured",
    "games_injured",
    "goals",
    "highest_value",
    "minutes_played",
    "position",
    "red_cards",
    "second_yellow_cards",
    "yellow_cards",
)

# Numeric columns of a historical snapshot.
SNAPSHOT_NUMERIC_COLUMNS = (
    "age",
    "appearance",
    "goals",
    "assists",
    "yellow_cards",
    "second_yellow_cards",
    "red_cards",
    "minutes_played",
    "days_injured",
    "games_injured",
    "current_value",
    "highest_value",
    "winger",
)

# Maps each per-90 rate to the count columns summed in its numerator.
MATCH_MINUTES = 90
RATE_COUNTS = {
    "goals_p90": ("goals",),
    "assists_p90": ("assists",),
    "yc_p90": ("yellow_cards",),
    "s2y_p90": ("second_yellow_cards",),
    "rc_p90": ("red_cards",),
    "ga_p90": ("goals", "assists"),
}

# Maps each role to its position keywords. The first matching role takes precedence.
ROLE_KEYWORDS = {
    "gk": ("goalkeeper",),
    "def": ("defender",),
    "mid": ("midfield",),
    "att": ("winger", "forward", "striker"),
}
OTHER_ROLE = "other"

# Age bin edges and their career stage labels.
CAREER_STAGE_EDGES = (0, 20, 24, 28, 32, 100)
CAREER_STAGES = ("teen", "u24", "peak", "u32", "veteran")
UNKNOWN_STAGE = "unknown"

# Penalty points per card.
CARD_POINTS = {"yellow_cards": 1, "second_yellow_cards": 2, "red_cards": 5}

# Derived columns in feature table order, and their groupings.
RATIO_FEATURES = (
    *RATE_COUNTS,
    "injury_days_per_app",
    "injury_games_share",
    "availability_rate",
    "value_to_peak_ratio",
    "value_per_appearance",
    "value_per_90",
)
FEATURE_COLUMNS = (
    *RATIO_FEATURES,
    "role_group",
    "is_winger",
    "career_stage",
    "discipline_score",
)
NUMERIC_FEATURES = (*RATIO_FEATURES, "discipline_score")
LABEL_FEATURES = ("role_group", "career_stage", "team", "position")
CATEGORICAL_FEATURES = (*LABEL_FEATURES, "is_winger")

# Monthly forecaster inputs: the market value and four form features.
FORM_CHANNELS = (
    "ga_p90",
    "availability_rate",
    "injury_games_share",
    "discipline_score",
)
MODEL_CHANNELS = ("value", *FORM_CHANNELS)

# Plausible season-level ranges of the form features, for models that cannot fit clip limits.
PLAUSIBLE_FORM_RANGES = {
    "ga_p90": (0, 2),
    "availability_rate": (0, 1),
    "injury_games_share": (0, 1),
    "discipline_score": (0, 2),
}

# Sample shape and preprocessing settings.
HISTORY_LENGTH = 12
HORIZON = 3
TRAIN_FRACTION = 0.8
SEED = 42
JITTER_SIGMA = 0.02
CLIP_PERCENTILES = (0.005, 0.995)
VALUE_FLOOR = 1.0

# Mean-reversion baseline: attacking output increases persistence, injuries increase volatility.
PERSISTENCE_RANGE = (0.6, 0.8)
VOLATILITY_RANGE = (0.05, 0.15)
TREND_WEIGHTS = {"ga_p90": 0.02, "injury_games_share": -0.03}
