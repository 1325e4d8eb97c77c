"""Data profiling and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.sql import with_expressions
from featurecast.operators import profile
from featurecast.operators.latest import deduplicate_by_key
from featurecast.plans import players
from featurecast.plans.ingest import read_clean_rows
from featurecast.plans.panel import read_panel
from featurecast.runtime.scratch import materialize
from featurecast.sources import tables

MOST_MISSING = 20


def profile_delivery(clean_df: DataFrame) -> DataFrame:
    """Profile stored or materialized clean rows, returning one row per player column."""
    rank_expr = "row_number() OVER (PARTITION BY row_count ORDER BY missing_share DESC, column_name)"
    profile_df = profile.table_profile(clean_df, presets.PLAYER_COLUMNS).selectExpr(
        "*", f"if({rank_expr} <= {MOST_MISSING}, {rank_expr}, NULL) AS missing_rank"
    )
    stats_df = profile.describe_numeric(clean_df, presets.NUMERIC_COLUMNS)
    return profile_df.join(
        stats_df.select("column_name", *profile.STATISTICS), "column_name", "left"
    )


def profile_player_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a loaded delivery's shape, types, statistics and top 20 columns by missing rate."""
    return profile_delivery(materialize(read_clean_rows(spark, data_dir)))


def missing_share_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each file's top 20 columns by missing rate to detect exports that lose data."""
    ranked_df = profile.missing_share_topk(
        read_clean_rows(spark, data_dir),
        presets.PLAYER_COLUMNS,
        MOST_MISSING,
        by=["file_id"],
    )
    return ranked_df.select(
        "file_id", "missing_rank", "column_name", "missing_share", "row_count"
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the player table and each column's type and completeness."""
    return profile.table_profile(tables.read_table(spark, data_dir, tables.PLAYERS))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three player rows in load order, without cleaning."""
    return profile.preview(tables.read_table(spark, data_dir, tables.PLAYERS), "row_id")


def describe_numeric(
    spark: SparkSession, data_dir: str, rank_error: float = 0
) -> DataFrame:
    """Summarize each numeric snapshot column over all rows, with exact quartiles by default."""
    snapshots = tables.read_table(spark, data_dir, tables.SNAPSHOTS)
    summary = profile.describe_numeric(
        snapshots, presets.SNAPSHOT_NUMERIC_COLUMNS, rank_error=rank_error
    )
    return summary.drop("n_zero")


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize snapshots with approximate quartiles (0.05% rank error), usually in one scan."""
    return describe_numeric(spark, data_dir, rank_error=0.0005)


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the update feed values that numeric coercion silently sets to null, per column."""
    updates = deduplicate_by_key(
        tables.read_table(spark, data_dir, tables.UPDATES), "update_id"
    )
    return profile.profile_numeric_coercion(updates, presets.NUMERIC_COLUMNS)


def player_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and missing player keys, with the count of distinct cleaned rows per key."""
    clean_df = players.clean_players(tables.read_table(spark, data_dir, tables.PLAYERS))
    keyed_df = with_expressions(clean_df, {"player": "nullif(player, '')"})
    return profile.audit_keys(keyed_df, "player", "row_id", presets.PLAYER_COLUMNS)


def feature_summary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric feature by role and career stage, to compare a player with peers."""
    segment_cols = ["role_group", "career_stage"]
    features_df = players.fill_unknown_career_stage(
        players.read_featured_players(spark, data_dir)
    )
    summary = profile.describe_numeric(
        features_df, presets.NUMERIC_FEATURES, by=segment_cols
    )
    return summary.withColumnRenamed("column_name", "feature")


def channel_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five model channels per month to detect drift from the fitted statistics.

    ``mean_shift`` is the monthly mean minus the overall mean, in overall standard deviations.
    Both overall statistics are derived from the monthly aggregates, which avoids another scan.
    """
    panel = materialize(
        read_panel(spark, data_dir, presets.MODEL_CHANNELS).drop("player")
    )
    monthly_stats = profile.describe_numeric(
        panel, presets.MODEL_CHANNELS, by=["step"], quantiles={"p50": 0.5}
    )
    window = "OVER (PARTITION BY column_name)"
    sum_of_squares = (
        f"sum((n - 1) * coalesce(std * std, 0) + n * shift * shift) {window}"
    )
    overall_std = f"sqrt({sum_of_squares} / (sum(n) {window} - 1))"
    has_variance = f"min(min_value) {window} < max(max_value) {window}"
    return monthly_stats.selectExpr(
        "*", f"mean - sum(n * mean) {window} / sum(n) {window} AS shift"
    ).selectExpr(
        "step",
        "column_name AS channel",
        "n",
        "mean",
        "std",
        "p50",
        f"if({has_variance}, try_divide(shift, {overall_std}), NULL) AS mean_shift",
    )


JOBS = (
    profile_player_csv,
    missing_share_topk,
    table_profile,
    preview,
    describe_numeric,
    describe_numeric_approx,
    coercion_loss_report,
    player_key_audit,
    feature_summary_by_segment,
    channel_drift_by_month,
)
