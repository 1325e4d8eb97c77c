"""Shared player transformations: cleaning, feature engineering and latest-record selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.operators import clean, derive
from featurecast.operators.latest import latest_per_key, deduplicate_by_key
from featurecast.sources import tables

# Sort columns for a player's updates, and a filter requiring a player key and a timestamp.
UPDATE_ORDER = ("updated_at", "update_id")
VALID_UPDATE_FILTER = "coalesce(player, '') <> '' AND updated_at IS NOT NULL"


def clean_players(players: DataFrame) -> DataFrame:
    """Trim text columns and cast numeric ones to double, with invalid values and NaN as null."""
    trimmed_df = clean.trim_strings(players, presets.TEXT_COLUMNS)
    return clean.coerce_numeric(trimmed_df, presets.NUMERIC_COLUMNS)


def clean_text_records(records: DataFrame) -> DataFrame:
    """Clean records of raw CSV strings, converting missing-value markers to null."""
    return clean_players(clean.null_markers(records, presets.TEXT_COLUMNS))


def clean_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate the batch or streaming update feed by ``update_id`` and clean it."""
    return clean_text_records(deduplicate_by_key(updates, "update_id"))


def with_rates(df: DataFrame) -> DataFrame:
    """Add goals, assists and cards per 90 minutes."""
    return derive.add_exposure_rates(
        df, presets.RATE_COUNTS, "minutes_played", presets.MATCH_MINUTES
    )


def with_availability(df: DataFrame) -> DataFrame:
    """Add the three injury and availability ratios."""
    return derive.add_availability_ratios(
        df, "appearance", "games_injured", "days_injured"
    )


def with_value_ratios(df: DataFrame) -> DataFrame:
    """Add the market value relative to its peak, per game and per 90 minutes."""
    return derive.add_value_ratios(
        df,
        "current_value",
        "highest_value",
        "appearance",
        "minutes_played",
        presets.MATCH_MINUTES,
    )


def with_role(df: DataFrame) -> DataFrame:
    """Add ``role_group`` by matching keywords in the free-text position."""
    return derive.classify_by_keyword(
        df, "position", presets.ROLE_KEYWORDS, "role_group", presets.OTHER_ROLE
    )


def with_wing_flag(df: DataFrame) -> DataFrame:
    """Add ``is_winger``, defaulting to 0 if the source has no ``winger`` flag."""
    return clean.add_optional_flag(df, "winger", "is_winger")


def with_career_stage(df: DataFrame) -> DataFrame:
    """Add ``career_stage``, which is null for a missing or out-of-range age."""
    return derive.add_bin_label(
        df, "age", presets.CAREER_STAGE_EDGES, presets.CAREER_STAGES, "career_stage"
    )


def with_discipline(df: DataFrame) -> DataFrame:
    """Add ``discipline_score``, the penalty points for cards per game."""
    return derive.add_weighted_score(
        df, presets.CARD_POINTS, "appearance", "discipline_score"
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add all 16 features. Spark's column pruning removes any that are unused downstream."""
    clean.require_columns(df, presets.REQUIRED_COLUMNS)
    return (
        df.transform(with_rates)
        .transform(with_availability)
        .transform(with_value_ratios)
        .transform(with_role)
        .transform(with_wing_flag)
        .transform(with_career_stage)
        .transform(with_discipline)
    )


def fill_unknown_career_stage(df: DataFrame) -> DataFrame:
    """Fill null ``career_stage`` values with a default label for reports that group by it."""
    return clean.fill_constant(df, {"career_stage": presets.UNKNOWN_STAGE})


def read_featured_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the player table without cleaning it and add the feature columns."""
    return with_features(tables.read_table(spark, data_dir, tables.PLAYERS))


def filter_valid_player_keys(df: DataFrame) -> DataFrame:
    """Trim the ``player`` key and drop rows where it is null or empty."""
    return clean.trim_strings(df, ["player"]).filter("player <> ''")


def get_latest_player_rows(
    players: DataFrame, cols: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return ``cols`` from the most recently loaded row for each valid player key."""
    return latest_per_key(filter_valid_player_keys(players), ["player"], order_by, cols)
