"""Jobs that clean the update feed and the player table, end to end or one rule at a time."""

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.operators import clean
from featurecast.operators.latest import deduplicate_by_key
from featurecast.plans.players import clean_updates
from featurecast.sources import tables

# Columns used as denominators in derived features.
DENOMINATORS = ("minutes_played", "appearance", "highest_value")


def clean_player_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the all-string update feed, trimming text and nulling missing markers and invalid values."""
    updates_df = clean_updates(tables.read_table(spark, data_dir, tables.UPDATES))
    return updates_df.selectExpr(
        "update_id", *(c for c in presets.PLAYER_COLUMNS if c in updates_df.columns)
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 18 numeric columns of each update; unparseable values become null."""
    updates_df = deduplicate_by_key(
        tables.read_table(spark, data_dir, tables.UPDATES), "update_id"
    )
    numeric_df = updates_df.selectExpr("update_id", *presets.NUMERIC_COLUMNS)
    return clean.coerce_numeric(numeric_df, presets.NUMERIC_COLUMNS)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the four player text columns so that padded values compare equal."""
    return clean.trim_strings(
        _read_player_columns(spark, data_dir, *presets.TEXT_COLUMNS),
        presets.TEXT_COLUMNS,
    )


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing ``minutes_played`` with 0, treating the player as not having played."""
    return clean.fill_constant(
        _read_player_columns(spark, data_dir, "minutes_played"), {"minutes_played": 0}
    )


def null_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace 0 with null in minutes, appearances and highest value to avoid division by zero."""
    return clean.null_sentinel(
        _read_player_columns(spark, data_dir, *DENOMINATORS), DENOMINATORS
    )


def replace_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing and infinite numeric values with 0, for tools that require finite input."""
    numeric_df = _read_player_columns(spark, data_dir, *presets.NUMERIC_COLUMNS)
    return clean.replace_non_finite(numeric_df, presets.NUMERIC_COLUMNS)


def clip_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip market values to a minimum of 1 so that they can serve as a level or scale factor."""
    values_df = _read_player_columns(spark, data_dir, "current_value")
    return clean.clip_floor(values_df, "current_value", presets.VALUE_FLOOR)


def _read_player_columns(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return clean.select_features(
        tables.read_table(spark, data_dir, tables.PLAYERS), "row_id", [cols]
    )


JOBS = (
    clean_player_updates,
    coerce_numeric,
    trim_strings,
    fill_constant,
    null_sentinel,
    replace_non_finite,
    clip_floor,
)
