"""Streaming jobs for CSV deliveries and player updates."""

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.sql import aggregate
from featurecast.operators import profile
from featurecast.operators.latest import latest_per_key
from featurecast.operators.lookup import lookup_join
from featurecast.plans import players
from featurecast.plans.ingest import validate_player_records
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.scratch import materialize, resolve_output_folder
from featurecast.sources import deliveries, tables
from featurecast.sources.deliveries import LINE_KEYS
from featurecast.sources.keyed_table import KeyedTable
from featurecast.streaming.runner import process_available_batches


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest CSV files, each exactly once, and return the per-file ingestion ledger.

    A file's lines may arrive across any number of batches, in any order. Redelivered lines are
    deduplicated, so a corrected file needs a new ``file_id``. Appends to ``clean``, records the
    validation status of each line in ``lines``, and writes ``ledger``. Read the first two with
    ``read_streamed_rows`` and ``read_streamed_quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir)
    line_table = _open_line_table(spark, folder)
    ledger = KeyedTable(spark, f"{folder}/ledger", ["file_id"])

    def ingest_batch(records: DataFrame, batch_id: int) -> None:
        batch_df = pending_df = materialize(records.dropDuplicates(LINE_KEYS))
        if (previous_df := line_table.read_before(batch_id)) is not None:
            existing_df = _filter_to_batch_files(batch_df, previous_df)
            # New lines need their file's header, and lines rejected for lacking one are retried.
            reprocess_df = existing_df.filter(
                "line_no = 1 OR reason = 'bad_header'"
            ).select(*batch_df.columns)
            pending_df = materialize(
                batch_df.join(existing_df, list(LINE_KEYS), "left_anti").union(
                    reprocess_df
                )
            )
        delivery = validate_player_records(pending_df)
        clean_df = delivery.spread_unlisted(players.clean_text_records(delivery.rows()))
        text_expr = "if(line_no = 1 OR reason IS NOT NULL OR line_text = '', line_text, NULL) line_text"
        line_status_df = delivery.lines.selectExpr(
            *LINE_KEYS, "reason", "missing_columns", text_expr
        )
        run_concurrently(
            spark,
            lambda: tables.store(clean_df, f"{folder}/clean/batch-{batch_id}"),
            lambda: line_table.upsert(line_status_df, batch_id),
        )
        ledger.upsert(
            deliveries.summarize_file_status(
                _filter_to_batch_files(batch_df, line_table.read())
            ),
            batch_id,
        )

    record_stream = tables.read_table_stream(
        spark, data_dir, tables.DELIVERIES, files_per_batch
    )
    process_available_batches(record_stream, folder, ingest_batch)
    return ledger.read()


def read_streamed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the clean rows written by ``stream_csv_ingest``, merging every batch's extra columns."""
    return spark.read.parquet(
        f"{folder}/clean", mergeSchema=True, recursiveFileLookup=True
    )


def read_streamed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines rejected by ``stream_csv_ingest``, with their rejection reasons."""
    return deliveries.get_quarantined_lines(_open_line_table(spark, folder).read())


def stream_player_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean each incoming update and append its 16 features to ``feature_log`` exactly once."""
    folder = resolve_output_folder(spark, output_dir)
    features_df = players.with_features(
        _read_clean_update_stream(spark, data_dir, files_per_batch)
    )
    log_df = features_df.selectExpr("update_id", "player", *presets.FEATURE_COLUMNS)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.store(batch_df, f"{folder}/feature_log/batch={batch_id}")

    process_available_batches(log_df, folder, append_batch)
    return (
        spark.read.schema(log_df.schema).parquet(f"{folder}/feature_log").drop("batch")
    )


def stream_current_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each player's latest features into ``current_features`` from out-of-order updates.

    The latest update is chosen by event time, regardless of arrival order. Updates without a
    player or a timestamp are dropped, and ``n_updates`` counts the rest.
    """
    folder = resolve_output_folder(spark, output_dir)
    updates = _read_clean_update_stream(spark, data_dir, files_per_batch)
    features_df = players.with_features(updates.filter(players.VALID_UPDATE_FILTER))
    value_columns = ["team", "current_value", *presets.FEATURE_COLUMNS]
    latest_df = latest_per_key(
        features_df,
        ["player"],
        players.UPDATE_ORDER,
        ["update_id", *value_columns],
        "n_updates",
    )
    table = KeyedTable(spark, f"{folder}/current_features", ["player"])
    process_available_batches(
        latest_df.selectExpr("player", "update_id", "n_updates", *value_columns),
        folder,
        table.upsert,
    )
    return table.read()


def stream_daily_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain null rates and statistics per numeric column and arrival day in ``daily_profile``."""
    folder = resolve_output_folder(spark, output_dir)
    updates = _read_clean_update_stream(spark, data_dir, files_per_batch)
    dated_df = updates.selectExpr("*", "CAST(received_at AS DATE) AS received_day")
    unpivoted_df = profile.unpivot_numeric(
        dated_df, presets.NUMERIC_COLUMNS, by=["received_day"]
    )
    completeness_metrics = {
        "row_count": "count(*)",
        "missing_share": "count_if(value IS NULL) / count(*)",
    }
    table = KeyedTable(
        spark, f"{folder}/daily_profile", ["received_day", "column_name"]
    )
    process_available_batches(
        aggregate(unpivoted_df, table.keys, completeness_metrics | profile.MOMENTS),
        folder,
        table.upsert,
    )
    return table.read()


def _open_line_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/lines", LINE_KEYS, sort_by="file_id")


def _filter_to_batch_files(arrived: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter stored lines to the files in a batch, using their ID range to prune the scan."""
    batch_files = materialize(
        arrived.selectExpr("file_id", "true AS touched").distinct()
    )
    in_range = lines.file_id.between(
        *batch_files.selectExpr("min(file_id)", "max(file_id)").first()
    )
    return lookup_join(
        lines.filter(in_range), batch_files, "file_id", "line_no"
    ).filter("touched")


def _read_clean_update_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return players.clean_updates(
        tables.read_table_stream(spark, data_dir, tables.UPDATES, files_per_batch)
    )


JOBS = (
    stream_csv_ingest,
    stream_player_features,
    stream_current_features,
    stream_daily_profile,
)
