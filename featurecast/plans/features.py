"""Jobs that derive and publish the player features. Feature derivation requires no shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurecast import presets
from featurecast.operators import clean, profile
from featurecast.plans import players
from featurecast.plans.ingest import ingest_delivery, read_raw_records, read_records
from featurecast.runtime.scratch import resolve_output_folder
from featurecast.sources import csv_files, files, tables
from featurecast.sources.deliveries import LINE_KEYS, escape_reserved_name


def build_features(clean_rows: DataFrame) -> DataFrame:
    """Fill null minutes with 0 and append the 16 feature columns to the clean player rows.

    An input column whose name collides with a feature is kept and prefixed with ``source_``.
    """
    renamed_df = clean_rows.toDF(
        *(escape_reserved_name(c, presets.FEATURE_COLUMNS) for c in clean_rows.columns)
    )
    return players.with_features(clean.fill_constant(renamed_df, {"minutes_played": 0}))


def publish_feature_table(clean_rows: DataFrame, folder: str) -> DataFrame:
    """Write ``features`` as CSV along with its schema and ``manifest``, and return the manifest."""
    spark = clean_rows.sparkSession
    path = f"{folder}/features"
    features_df = build_features(clean_rows)
    observation = Observation()
    csv_files.csv_sink(
        features_df.observe(observation, F.count("*").alias("rows")), path
    )
    files.write_json(
        spark, f"{folder}/features_schema.json", features_df.schema.jsonValue()
    )
    manifest = profile.feature_manifest(
        features_df,
        presets.NUMERIC_FEATURES,
        presets.CATEGORICAL_FEATURES,
        path,
        observation.get["rows"],
    )
    return csv_files.publish_csv(manifest, f"{folder}/manifest")


def read_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feature table written by ``publish_feature_table``, using its saved schema."""
    schema = StructType.fromJson(
        files.read_json(spark, f"{folder}/features_schema.json")
    )
    return csv_files.read_published_csv(spark, f"{folder}/features", schema)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest written by ``publish_feature_table``."""
    return csv_files.read_published_csv(
        spark, f"{folder}/manifest", profile.MANIFEST_SCHEMA
    )


def player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's per-90 rates, ratios, role, winger flag, career stage and discipline score.

    The 13 numeric features are always finite: missing values, zero denominators and infinities
    yield 0.
    """
    features_df = players.read_featured_players(spark, data_dir)
    return clean.select_features(features_df, "row_id", [presets.FEATURE_COLUMNS])


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Build and publish the feature table from raw CSV files, then read it back and return it.

    CSV files are read from ``csv_path`` if given, otherwise from ``data_dir``.
    Writes ``features`` (including any extra input columns), ``manifest`` and ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = read_records(spark, folder, data_dir, csv_path, single_line)
    ingest_delivery(records, folder, publish_feature_table)
    return read_feature_table(spark, folder).selectExpr(
        *LINE_KEYS, *presets.PLAYER_COLUMNS, *presets.FEATURE_COLUMNS
    )


def features_from_csv(
    spark: SparkSession, csv_path: str, output_dir: str, single_line: bool = False
) -> DataFrame:
    """Publish the feature table from a CSV file, or a folder of files that each have a header.

    Files and lines are validated as in ``ingest_player_csv``. Set ``single_line`` only if no field
    contains a line break. Writes ``features``, ``manifest``, ``quarantine`` and ``files`` (the file
    IDs), and returns the manifest.
    """
    records = read_raw_records(spark, output_dir, None, csv_path, single_line)
    return ingest_delivery(records, output_dir, publish_feature_table)


def feature_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the player features and return a manifest of their path, size, names and types."""
    clean_df = players.clean_players(tables.read_table(spark, data_dir, tables.PLAYERS))
    return publish_feature_table(clean_df, resolve_output_folder(spark, output_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric and categorical feature groups of every row for use as model input."""
    features_df = clean.trim_strings(
        players.read_featured_players(spark, data_dir), presets.TEXT_COLUMNS
    )
    return clean.select_features(
        features_df, "row_id", [presets.NUMERIC_FEATURES, presets.LABEL_FEATURES]
    )


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature groups of the first three rows in load order."""
    return profile.preview(select_features(spark, data_dir), "row_id")


def exposure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give goals, assists and cards per 90 minutes, to compare starters with substitutes."""
    return _select_derived_columns(players.with_rates, spark, data_dir)


def availability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute injury days per appearance, share of games missed and availability rate."""
    return _select_derived_columns(players.with_availability, spark, data_dir)


def value_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market value relative to peak value, per appearance and per 90 minutes."""
    return _select_derived_columns(players.with_value_ratios, spark, data_dir)


def keyword_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify free-text positions as goalkeeper, defender, midfielder, attacker or other."""
    return _select_derived_columns(players.with_role, spark, data_dir)


def optional_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winger flag as an integer, defaulting to 0 when it is missing from the source."""
    return _select_derived_columns(players.with_wing_flag, spark, data_dir)


def bin_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin players by age into five career stages."""
    return _select_derived_columns(players.with_career_stage, spark, data_dir)


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a discipline score from cards per game, weighting dismissals highest."""
    return _select_derived_columns(players.with_discipline, spark, data_dir)


def _select_derived_columns(
    step: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    players_df = tables.read_table(spark, data_dir, tables.PLAYERS)
    derived_df = step(players_df)
    return clean.select_features(
        derived_df, "row_id", [derived_df.columns[len(players_df.columns) :]]
    )


JOBS = (
    player_features,
    build_feature_table,
    feature_manifest,
    select_features,
    preview_features,
    exposure_rates,
    availability_ratios,
    value_ratios,
    keyword_classify,
    optional_flag,
    bin_labeled,
    weighted_score,
)
