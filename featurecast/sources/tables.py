"""I/O for the five input tables, each a Parquet file or directory ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from featurecast import presets
from featurecast.sources import files

PLAYERS = "players"
DELIVERIES = "player_csv"
RAW_FILES = "player_files"
UPDATES = "player_updates"
SNAPSHOTS = "player_snapshots"

ROW_GROUP_BYTES = 128 * 2**20
BATCH_BYTES_PER_CORE = 4 * ROW_GROUP_BYTES

# A stream may start on an empty directory, so its schema is declared rather than inferred.
STREAM_SCHEMAS = {
    DELIVERIES: "file_id bigint, line_no bigint, line_text string",
    UPDATES: ", ".join(
        [
            "update_id bigint",
            *(f"{name} string" for name in presets.PLAYER_COLUMNS),
            "updated_at timestamp_ntz, received_at timestamp_ntz",
        ]
    ),
    SNAPSHOTS: ", ".join(
        [
            "snapshot_id bigint, player string, team string, position string",
            *(f"{name} double" for name in presets.SNAPSHOT_NUMERIC_COLUMNS),
            "observed_at timestamp_ntz, received_at timestamp_ntz",
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, so missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, name))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV records, partitioned so that parsing uses all cores.

    Parsing costs far more than reading. A small table has too few row groups to saturate the
    cluster and is worth repartitioning; a large one is parsed without a shuffle.
    """
    records = read_table(spark, data_dir, DELIVERIES)
    cores = spark.sparkContext.defaultParallelism
    if (
        files.get_total_size(spark, table_path(data_dir, DELIVERIES))
        < cores * ROW_GROUP_BYTES
    ):
        return records.repartition(cores, "file_id", "line_no")
    return records


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first.

    By default a backlog is split into micro-batches sized to the cluster. No stream's result
    depends on the batch boundaries.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob, but not the literal path of a single file.
        path = f"{files.escape_glob(str(data_dir))}/{{{name}.parquet}}"
    return reader.parquet(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write or overwrite a Parquet table and return it read back from storage."""
    files.require_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compute_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or rewritten.

    It hashes file paths, sizes and modification times; file contents are not read.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    count, digest = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count}:{digest}"
