"""Idempotent jobs that update stored tables incrementally and are safe to interrupt and rerun."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.periods import in_month, month_index
from featurecast.functions.sql import string
from featurecast.operators.latest import latest_per_key, deduplicate_by_key
from featurecast.plans import panel, players
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.scratch import materialize, resolve_output_folder
from featurecast.sources import files, tables
from featurecast.sources.keyed_table import VERSION_COLUMN, KeyedTable

_DETAILS = [name for name in presets.PLAYER_COLUMNS if name != "player"]
_KEYS = list(panel.PANEL_KEYS)
_PANEL_COLUMNS = [*panel.SNAPSHOT_ORDER, "value"]


def initialize_feature_table(table: KeyedTable, players_df: DataFrame) -> None:
    """Initialize the table with each player's most recently loaded row and its features."""
    latest_players = players.get_latest_player_rows(
        players.clean_players(players_df), _DETAILS
    ).selectExpr(
        "*",
        "'kept' AS outcome",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
        "CAST(NULL AS BIGINT) AS update_id",
    )
    table.upsert(players.with_features(latest_players))


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert each player's latest update, unless the stored row is at least as recent.

    ``updates`` must already be cleaned. The result is independent of batching, arrival order and
    duplicate delivery.
    """
    order_columns = players.UPDATE_ORDER
    latest_updates = latest_per_key(
        updates.filter(players.VALID_UPDATE_FILTER),
        ["player"],
        order_columns,
        [*_DETAILS, *order_columns],
    )
    existing_df = table.read().selectExpr(
        "player",
        "outcome AS stored_outcome",
        "struct(updated_at, update_id) AS stored_order",
    )
    upserts_df = (
        latest_updates.join(existing_df, "player", "left")
        .filter(
            "stored_order.update_id IS NULL OR struct(updated_at, update_id) > stored_order"
        )
        .selectExpr(
            "player",
            *_DETAILS,
            "if(stored_outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
            *order_columns,
        )
    )
    table.upsert(players.with_features(upserts_df))


def upsert_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the update feed into a stored feature table with one current row per player.

    The first run initializes ``current_features`` from the player table. An update replaces the
    whole row, and conflicts are resolved by last-write-wins on the source timestamp. Updates with
    no player or timestamp are written to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(spark, f"{folder}/current_features", ["player"])
    if table.last_version() is None:
        initialize_feature_table(
            table, tables.read_table(spark, data_dir, tables.PLAYERS)
        )

    updates = players.clean_text_records(
        tables.read_table(spark, data_dir, tables.UPDATES)
    )
    invalid_updates = deduplicate_by_key(
        updates.filter(f"NOT ({players.VALID_UPDATE_FILTER})"), "update_id"
    )
    reason_expr = "if(player <> '', 'no_time', 'no_player') AS reason"
    quarantine = KeyedTable(spark, f"{folder}/quarantine", ["update_id"])
    if quarantine.last_version() is not None:
        invalid_updates = invalid_updates.join(
            quarantine.read(), "update_id", "left_anti"
        )
    run_concurrently(
        spark,
        lambda: quarantine.upsert(invalid_updates.selectExpr("*", reason_expr)),
        lambda: merge_updates(table, updates),
    )
    return table.read().selectExpr(
        "player",
        "outcome",
        "update_id",
        "team",
        "current_value",
        *presets.FEATURE_COLUMNS,
    )


def backfill_feature_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Derive features for every timestamped snapshot and write them partitioned by observation month.

    If ``months`` is given (e.g. ``2024-07``), only those partitions are overwritten.
    Writes ``feature_history``.
    """
    snapshots = tables.read_table(spark, data_dir, tables.SNAPSHOTS)
    with_step_df = snapshots.selectExpr("*", f"{month_index('observed_at')} AS step")
    month_filter = (
        " OR ".join(in_month("observed_at", m) for m in months)
        or "observed_at IS NOT NULL"
    )
    history = players.with_features(
        deduplicate_by_key(with_step_df.filter(month_filter), "snapshot_id")
    ).selectExpr("snapshot_id", "player", "step", *presets.FEATURE_COLUMNS)
    path = f"{resolve_output_folder(spark, output_dir)}/feature_history"
    files.require_replaceable(spark, path)
    # Rebalance to avoid small files while still splitting skewed months across tasks.
    history.hint("rebalance", "step").write.option(
        "partitionOverwriteMode", "dynamic" if months else "static"
    ).parquet(path, mode="overwrite", partitionBy="step")
    return spark.read.schema(history.schema).parquet(path).selectExpr(*history.columns)


class SampleStore:
    """Persisted training samples and the monthly panel needed to update them incrementally."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.months = panel.open_monthly_table(spark, f"{folder}/panel")
        self.samples = panel.open_monthly_table(spark, f"{folder}/samples")

    def start(self, snapshots: DataFrame) -> None:
        """Run the initial load of the panel and sample tables from ``snapshots``."""
        panel_df = self.months.upsert(
            panel.build_panel(snapshots, _PANEL_COLUMNS), version=0
        )
        samples = panel.build_value_samples(panel_df).drop("is_latest")
        self.samples.upsert(samples.selectExpr("*", "'inserted' AS outcome"), version=0)

    def refresh(self, new_snapshots: DataFrame) -> DataFrame:
        """Merge new snapshots and return all samples, marked inserted, updated or unchanged.

        Samples are recomputed only around the incoming months, whether or not those months changed
        the panel, so a refresh interrupted between its two writes can be safely retried.
        """
        incoming_months = materialize(panel.build_panel(new_snapshots, _PANEL_COLUMNS))
        affected_steps_filter = panel.build_affected_steps_filter(incoming_months)
        self._merge_months(incoming_months, affected_steps_filter)
        self._merge_samples(incoming_months, affected_steps_filter)
        outcome_expr = f"if({VERSION_COLUMN} = {self.samples.last_version()}, outcome, 'unchanged') AS outcome"
        return self.samples.read_with_versions().selectExpr(
            *_KEYS, outcome_expr, "history", "targets"
        )

    def _merge_months(self, arrived: DataFrame, near: str) -> None:
        order_expr = "struct(observed_at, snapshot_id)"
        existing_df = (
            self.months.read().filter(near).selectExpr(*_KEYS, f"{order_expr} AS known")
        )
        upserts_df = arrived.join(existing_df, _KEYS, "left").filter(
            f"known IS NULL OR {order_expr} > known"
        )
        self.months.upsert(upserts_df.drop("known"))

    def _merge_samples(self, arrived: DataFrame, near: str) -> None:
        span = panel.SAMPLE_SPAN
        values_expr = "concat(history, targets)"
        recomputed_df = panel.build_value_samples(
            panel.select_months_around_changes(self.months.read(), arrived, span, span)
        )
        existing_df = (
            self.samples.read().filter(near).selectExpr(*_KEYS, f"{values_expr} AS old")
        )
        upserts_df = recomputed_df.join(existing_df, _KEYS, "left").filter(
            f"old IS NULL OR old <> {values_expr}"
        )
        outcome_expr = "if(old IS NULL, 'inserted', 'updated') AS outcome"
        self.samples.upsert(
            upserts_df.selectExpr(*_KEYS, "history", "targets", outcome_expr)
        )


def refresh_training_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-07-16",
) -> DataFrame:
    """Update the stored samples with the snapshots received on or after ``cutoff``.

    An empty store is first initialized from the snapshots received before the cutoff. A
    late-arriving snapshot can fill a gap, which inserts samples, or correct a month, which updates
    up to 15 samples. Writes ``samples`` and ``panel``.
    """
    store = SampleStore(spark, resolve_output_folder(spark, output_dir))
    snapshots = tables.read_table(spark, data_dir, tables.SNAPSHOTS)
    before_cutoff = f"received_at < CAST({string(cutoff)} AS TIMESTAMP_NTZ)"
    if store.samples.last_version() is None:
        store.start(snapshots.filter(before_cutoff))
    return store.refresh(snapshots.filter(f"NOT ({before_cutoff})"))


JOBS = (upsert_feature_table, backfill_feature_history, refresh_training_samples)
