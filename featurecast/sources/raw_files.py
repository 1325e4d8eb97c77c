"""Splitting of CSV files, on disk or in a binary column, into delivery records."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.functions.sql import aggregate
from featurecast.operators.lookup import lookup_join
from featurecast.runtime.frames import create_local_df
from featurecast.runtime.scratch import materialize
from featurecast.sources.blocks import BLOCK_BYTES, split_into_blocks, read_file_blocks
from featurecast.sources.record_scan import scan_records


def split_records(contents_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split ``(file_id, content)`` rows of binary CSV into ``(file_id, line_no, line_text)``.

    The task that reads a row only splits it into blocks. Records are then located and parsed in
    parallel across all tasks.
    """
    return scan_records(split_into_blocks(contents_df, block_bytes))


def read_records(
    spark: SparkSession,
    path: str,
    single_line: bool = False,
    block_bytes: int = BLOCK_BYTES,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read the records of a CSV file or directory, using the file IDs from ``list_files``.

    A file of any size is read in parallel, and line breaks inside quotes are preserved. With
    ``single_line`` every line break ends a record, so an unclosed quote corrupts only its own line.
    Pass an existing ``listing`` to avoid listing the files again.
    """
    if listing is None:
        listing = list_files(spark, path)
    if not single_line:
        return scan_records(read_file_blocks(path, listing, block_bytes))

    lines = materialize(
        spark.read.text(path).selectExpr(
            "struct(_metadata.file_path AS path, _metadata.file_block_start AS offset) AS block",
            "monotonically_increasing_id() AS number",
            "value AS line_text",
        )
    )
    block_stats = aggregate(
        lines, ["block"], {"n_lines": "count(*)", "first": "min(number)"}
    )
    preceding_lines = (
        "sum(n_lines) OVER (PARTITION BY file_id ORDER BY block.offset) - n_lines"
    )
    line_offsets = materialize(
        block_stats.join(listing, F.col("block.path") == listing.path).selectExpr(
            "block", "file_id", f"{preceding_lines} + 1 - first AS shift"
        )
    )
    return lookup_join(lines, line_offsets, "block", "number").selectExpr(
        "file_id", "number + shift AS line_no", "line_text"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_id``, ``path`` and ``size`` of non-empty files, with IDs from 1 in path order.

    Each partition numbers its own range of paths; only one row per partition is collected.
    """
    files_df = spark.read.format("binaryFile").load(path)
    sorted_df = files_df.selectExpr(
        "_metadata.file_path AS path", "length AS size"
    ).orderBy("path")
    id_exprs = ("spark_partition_id() AS task", "monotonically_increasing_id() AS n")
    indexed_df = materialize(sorted_df.selectExpr("*", *id_exprs))
    partition_stats = sorted(
        aggregate(indexed_df, ["task"], {"low": "min(n)", "held": "count(*)"}).collect()
    )
    start_ids = accumulate((row.held for row in partition_stats), initial=1)
    offsets = [
        (row.task, start_id - row.low)
        for row, start_id in zip(partition_stats, start_ids, strict=False)
    ]
    joined_df = indexed_df.join(
        F.broadcast(create_local_df(spark, offsets, "task int, shift long")), "task"
    )
    return joined_df.selectExpr("n + shift AS file_id", "path", "size")
