"""Jobs that ingest CSV deliveries and export tables as CSV."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.functions.sql import string_list
from featurecast.operators import clean
from featurecast.plans.players import clean_text_records, clean_updates
from featurecast.runtime.concurrency import run_concurrently
from featurecast.runtime.scratch import resolve_output_folder
from featurecast.sources import deliveries, files, raw_files, tables
from featurecast.sources.csv_files import publish_csv
from featurecast.sources.deliveries import LINE_KEYS


def resolve_csv_source(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> str:
    """Return ``csv_path`` if set, else the deliveries table path if it exists, else raw files."""
    deliveries_path = tables.table_path(data_dir, tables.DELIVERIES)
    raw_files_path = tables.table_path(data_dir, tables.RAW_FILES)
    return csv_path or (
        deliveries_path if files.exists(spark, deliveries_path) else raw_files_path
    )


def read_records(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    csv_path: str | None,
    single_line: bool,
) -> DataFrame:
    """Read records from the source chosen by ``resolve_csv_source``; see ``read_raw_records``."""
    if resolve_csv_source(spark, data_dir, csv_path) == tables.table_path(
        data_dir, tables.DELIVERIES
    ):
        return tables.read_deliveries(spark, data_dir)
    return read_raw_records(spark, folder, data_dir, csv_path, single_line)


def read_raw_records(
    spark: SparkSession,
    folder: str,
    data_dir: str | None,
    csv_path: str | None,
    single_line: bool,
) -> DataFrame:
    """Read records from ``csv_path`` if set, otherwise from the raw files table in ``data_dir``.

    The IDs assigned to files on disk are written to the ``files`` table in ``folder``.
    """
    if csv_path:
        listing = tables.store(raw_files.list_files(spark, csv_path), f"{folder}/files")
        return raw_files.read_records(spark, csv_path, single_line, listing=listing)
    if single_line:
        raise ValueError("single_line applies only to the files at csv_path")
    return raw_files.split_records(tables.read_table(spark, data_dir, tables.RAW_FILES))


def validate_player_records(records: DataFrame) -> deliveries.ValidatedDelivery:
    """Validate CSV records against the 22-column player schema."""
    return deliveries.validate_delivery(
        records, presets.PLAYER_COLUMNS, presets.REQUIRED_COLUMNS
    )


def read_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed player columns of every valid line without writing any output."""
    delivery = validate_player_records(tables.read_deliveries(spark, data_dir))
    return clean_text_records(delivery.rows()).drop(deliveries.EXTRA_COLUMNS_FIELD)


def ingest_delivery(
    records: DataFrame, folder: str, write_rows: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Write rejected lines to ``quarantine`` and clean rows via ``write_rows(rows, folder)``.

    Clean rows include any extra columns outside the schema. Each writer recomputes the validation,
    which is cheaper than materializing every line. Returns the result of ``write_rows``.
    """
    delivery = validate_player_records(records)
    clean_df = clean_text_records(delivery.rows())
    stored_df, _ = run_concurrently(
        records.sparkSession,
        lambda: write_rows(delivery.spread_unlisted(clean_df), folder),
        lambda: tables.store(
            deliveries.get_quarantined_lines(delivery.lines), f"{folder}/quarantine"
        ),
    )
    return stored_df


def store_clean_rows(rows: DataFrame, folder: str) -> DataFrame:
    """Write the ``clean`` table and return the stored result."""
    return tables.store(rows, f"{folder}/clean")


def ingest_player_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load player CSV files with differing schemas into one clean, typed table.

    Fields are mapped to columns by name, strings are trimmed, and missing-value markers and
    unparseable values become null. Rows are not deduplicated. Writes ``clean``, which also retains
    extra columns, and ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir)
    stored_df = ingest_delivery(
        tables.read_deliveries(spark, data_dir), folder, store_clean_rows
    )
    return stored_df.selectExpr(*LINE_KEYS, *presets.PLAYER_COLUMNS)


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Parse CSV files from raw bytes and report every record as loaded or rejected.

    Reads the files at ``csv_path`` if set, otherwise the raw files table. Schemas and line endings
    may differ. Each non-empty data record yields one row with its cleaned values or a rejection
    ``reason``. Writes ``clean`` and ``quarantine`` like ``ingest_player_csv``, plus the IDs of
    on-disk files to ``files``. A file of any size can be split across many tasks.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = read_raw_records(spark, folder, data_dir, csv_path, single_line)
    loaded_df = ingest_delivery(records, folder, store_clean_rows)
    rejected_df = spark.read.parquet(f"{folder}/quarantine").filter("line_no <> 1")
    return rejected_df.select(*LINE_KEYS, "reason").unionByName(
        loaded_df.select(*LINE_KEYS, *presets.PLAYER_COLUMNS), allowMissingColumns=True
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every rejected data line with its rejection reason so it can be resubmitted.

    Writes ``quarantine``, which also includes the headers of rejected files.
    """
    delivery = validate_player_records(
        tables.read_table(spark, data_dir, tables.DELIVERIES)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/quarantine"
    return tables.store(deliveries.get_quarantined_lines(delivery.lines), path).filter(
        "line_no <> 1"
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each parseable header to normalized names, flagging extra columns and collisions."""
    kind_expr = f"""CASE WHEN column_name IN ({string_list(presets.TEXT_COLUMNS)}) THEN 'text'
        WHEN column_name IN ({string_list(presets.NUMERIC_COLUMNS)}) THEN 'numeric'
        ELSE 'unlisted' END"""
    fields = deliveries.extract_header_fields(
        tables.read_table(spark, data_dir, tables.DELIVERIES)
    )
    return fields.selectExpr(
        "file_id",
        "field_no",
        "raw_name",
        "column_name",
        f"{kind_expr} AS kind",
        "collides",
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines as untrimmed, uncast strings, with missing-value markers set to null."""
    delivery = validate_player_records(tables.read_deliveries(spark, data_dir))
    return clean.null_markers(
        delivery.rows().drop(deliveries.EXTRA_COLUMNS_FIELD), presets.PLAYER_COLUMNS
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the player table to ``players`` as CSV and read it back.

    Numbers and strings round-trip exactly; NaN, empty strings and missing-value markers are read
    back as null.
    """
    players = tables.read_table(spark, data_dir, tables.PLAYERS)
    return publish_csv(players, f"{resolve_output_folder(spark, output_dir)}/players")


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned update feed to ``updates`` as CSV and return the written rows."""
    updates = clean_updates(tables.read_table(spark, data_dir, tables.UPDATES))
    export_df = updates.selectExpr("update_id", *presets.PLAYER_COLUMNS)
    return publish_csv(export_df, f"{resolve_output_folder(spark, output_dir)}/updates")


JOBS = (
    ingest_player_csv,
    load_csv_files,
    csv_quarantine,
    normalize_columns,
    csv_scan,
    csv_round_trip,
    csv_sink,
)
