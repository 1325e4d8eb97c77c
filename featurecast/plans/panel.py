"""Shared transformations that build the monthly panel and time series from snapshot history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.numeric import clip_lower, is_finite
from featurecast.functions.periods import month_index
from featurecast.functions.sql import aggregate, double, with_expressions
from featurecast.operators import fitted, sequences
from featurecast.operators.latest import latest_per_key, partition_by_first_key
from featurecast.plans.players import with_features
from featurecast.sources import tables
from featurecast.sources.keyed_table import KeyedTable

PANEL_KEYS = ("player", "step")
SNAPSHOT_ORDER = ("observed_at", "snapshot_id")
VALID_OBSERVATION_FILTER = f"observed_at IS NOT NULL AND {is_finite('current_value')}"

# Number of steps from the first month of a sample to the last.
SAMPLE_SPAN = presets.HISTORY_LENGTH + presets.HORIZON - 1


def get_valid_observations(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a player, timestamp and finite value, and add ``step`` and ``value``."""
    return with_expressions(
        snapshots.filter(f"player IS NOT NULL AND {VALID_OBSERVATION_FILTER}"),
        {"step": month_index("observed_at"), "value": clip_lower("current_value", 0)},
    )


def build_panel(
    snapshots: DataFrame, cols: Sequence[str], by_player: bool = False
) -> DataFrame:
    """Return the latest observation per player and month, for batch or streaming input.

    ``cols`` may include ``value``, any snapshot column and any feature. ``by_player`` partitions
    by player, which avoids another shuffle when building series; it requires batch input.
    """
    observations = with_features(get_valid_observations(snapshots))
    if by_player:
        observations = partition_by_first_key(
            observations, PANEL_KEYS, SNAPSHOT_ORDER, cols
        )
    return latest_per_key(observations, PANEL_KEYS, SNAPSHOT_ORDER, cols)


def read_panel(
    spark: SparkSession, data_dir: str, cols: Sequence[str], by_player: bool = False
) -> DataFrame:
    """Build the monthly panel from the full snapshot table."""
    return build_panel(
        tables.read_table(spark, data_dir, tables.SNAPSHOTS), cols, by_player
    )


def build_series(
    panel: DataFrame, channels: Sequence[str], by_player: bool = False
) -> DataFrame:
    """Collect the panel into one row per player, with an array column per channel."""
    return sequences.pack_series(
        panel, "player", "step", channels, partitioned=by_player
    )


def read_series(
    spark: SparkSession, data_dir: str, channels: Sequence[str], by_player: bool = False
) -> DataFrame:
    """Build per-player time series from the full snapshot table."""
    return build_series(
        read_panel(spark, data_dir, channels, by_player), channels, by_player
    )


def fit_series_scale(series: DataFrame) -> fitted.Statistics:
    """Fit the median monthly value used to scale model inputs and metrics."""
    return fitted.fit_scale(sequences.unpack_series(series, ["value"]), "value")


def get_scale_literal(stats: fitted.Statistics) -> str:
    """Return the fitted value scale as a SQL literal."""
    return double(stats["scale"]["value"])


def in_scaled_units(
    df: DataFrame, stats: fitted.Statistics, cols: Sequence[str] = ("value",)
) -> DataFrame:
    """Divide monetary columns by the fitted value scale."""
    return fitted.median_scale(df, "value", cols, stats)


def build_value_samples(panel: DataFrame) -> DataFrame:
    """Build sliding-window samples of market value only, as ``history`` and ``targets``."""
    samples = sequences.sequence_windows(panel, "player", "step", ["value"])
    return samples.withColumnRenamed("value", "history")


def open_monthly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table keyed by player and step, sorted by step to enable data skipping."""
    return KeyedTable(spark, path, PANEL_KEYS, sort_by="step")


def get_step_range(df: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum step, or the empty range ``(0, -1)`` if there are no rows."""
    min_step, max_step = df.selectExpr(
        "coalesce(min(step), 0)", "coalesce(max(step), -1)"
    ).first()
    return min_step, max_step


def build_affected_steps_filter(changed_df: DataFrame) -> str:
    """Build a literal range predicate for steps that can share a sample with a changed month."""
    min_step, max_step = get_step_range(changed_df)
    return f"step BETWEEN {min_step - SAMPLE_SPAN} AND {max_step + SAMPLE_SPAN}"


def select_months_around_changes(
    panel: DataFrame, changed_df: DataFrame, before: int, after: int | None
) -> DataFrame:
    """Select each player's changed step range, plus ``before`` earlier and ``after`` later steps.

    With ``after=None`` the range extends to the player's latest month. The global step range is
    also applied as a literal predicate so that it can be pushed down to a stored panel's scan.
    """
    min_step, max_step = get_step_range(changed_df)
    step_ranges = aggregate(
        changed_df, ["player"], {"_first": "min(step)", "_last": "max(step)"}
    )
    predicate = f"step >= {min_step - before} AND step >= _first - {before}"
    if after is not None:
        predicate += f" AND step <= {max_step + after} AND step <= _last + {after}"
    return panel.join(step_ranges, "player").filter(predicate).drop("_first", "_last")
