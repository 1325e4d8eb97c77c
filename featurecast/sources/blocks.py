"""Split files, on disk or in a binary column, into bounded-size blocks for ``record_scan``.

Blocks are checkpointed. Concatenating a file's blocks in ``place`` order reproduces its bytes,
excluding any leading byte-order mark.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.functions.sql import aggregate
from featurecast.operators.lookup import lookup_join
from featurecast.runtime.scratch import materialize

BLOCK_BYTES = 2**20
MAX_BLOCKS_PER_SEGMENT = 16
SEPARATORS = ("\n", "\r", ",")

# File extensions that Spark uses to select a decompression codec.
COMPRESSED_EXTENSIONS = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")


def split_into_blocks(
    contents_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split rows of ``file_id`` and binary ``content`` into blocks, and repartition the blocks."""
    start_expr = "if(startswith(content, X'EFBBBF'), 4, 1)"
    offsets_expr = f"sequence({start_expr}, greatest(length(content), {start_expr}), {block_bytes})"
    blocks_expr = (
        f"transform({offsets_expr}, start -> substring(content, start, {block_bytes}))"
    )
    blocks_df = contents_df.selectExpr(
        "file_id", f"posexplode({blocks_expr}) AS (place, data)"
    )
    num_partitions = int(
        contents_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = blocks_df.repartition(num_partitions, "file_id", "place")
    return materialize(
        repartitioned_df.withColumn("block", F.monotonically_increasing_id())
    )


def read_file_blocks(
    path: str, listing_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the files at ``path`` in parallel, given their ``file_id``, ``path`` and ``size``.

    Spark can split a file on any Hadoop file system, but only at a separator, and a file may not
    contain the chosen one. The reader therefore skips any segment longer than
    ``MAX_BLOCKS_PER_SEGMENT`` blocks, and the bytes read are reconciled against the file size.
    Incomplete files are retried with the next of the ``SEPARATORS``. If every separator fails
    because a single field exceeds the limit, the file is read by line with no length limit.
    Compressed files are read only once, with no limit, because their size does not indicate how
    many bytes to expect.
    """
    is_compressed = F.substring_index("path", ".", -1).isin(*COMPRESSED_EXTENSIONS)
    block_dfs, file_filter = [], ~is_compressed
    for attempt in range(len(SEPARATORS)):
        blocks_df, reconciliation_df = _attempt_block_read(
            path, listing_df, file_filter, attempt, block_bytes
        )
        block_dfs.append(blocks_df)
        # Safe to collect: these are only the large files from a listing the driver already holds.
        incomplete_paths = [
            row.path for row in reconciliation_df.filter("NOT is_whole").collect()
        ]
        file_filter = F.col("path").isin(incomplete_paths)
        if not incomplete_paths:
            break
    file_filter |= is_compressed
    if not listing_df.filter(file_filter).isEmpty():
        blocks_df, _ = _attempt_block_read(
            path, listing_df, file_filter, len(SEPARATORS), block_bytes
        )
        block_dfs.append(blocks_df)
    return reduce(DataFrame.union, block_dfs)


def _attempt_block_read(
    path: str,
    listing_df: DataFrame,
    file_filter: Column,
    attempt: int,
    block_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks of fully read files, and the size reconciliation of all selected files."""
    is_final = attempt == len(SEPARATORS)
    separator = "\n" if is_final else SEPARATORS[attempt]
    max_bytes = None if is_final else MAX_BLOCKS_PER_SEGMENT * block_bytes
    segments_df = _read_segments(
        listing_df.sparkSession, path, separator, max_bytes
    ).filter(file_filter)
    block_id = F.monotonically_increasing_id() * (len(SEPARATORS) + 1) + attempt
    blocks_df = materialize(
        _merge_segments(segments_df, block_bytes).withColumn("block", block_id)
    )
    reconciliation_df = _reconcile_file_sizes(
        listing_df.filter(file_filter), blocks_df, is_final
    )
    data_expr = (
        "substring(data, 1, length(data) - int(place = last AND has_extra)) AS data"
    )
    complete_df = lookup_join(blocks_df, reconciliation_df, "path", "block").filter(
        "is_whole"
    )
    return (
        complete_df.selectExpr("block", "file_id", "place", data_expr),
        reconciliation_df,
    )


def _read_segments(
    spark: SparkSession, path: str, separator: str, max_bytes: int | None
) -> DataFrame:
    """Read delimited segments in order within each file split, appending the separator to each."""
    reader = spark.read
    if max_bytes:
        reader = reader.option(
            "mapreduce.input.linerecordreader.line.maxlength", max_bytes
        )
    return reader.text(path, lineSep=separator).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.concat("value", F.lit(separator)).cast("binary").alias("data"),
    )


def _merge_segments(segments_df: DataFrame, block_bytes: int) -> DataFrame:
    """Concatenate consecutive segments of each file split into blocks, without a shuffle."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_counter = count()
        for batch in batches:
            block_indices = (
                np.cumsum(pc.binary_length(batch["data"]).to_numpy()) // block_bytes
            )
            file_indices = batch["path"].dictionary_encode().indices.to_numpy()
            group_keys = np.stack(
                [file_indices, batch["split"].to_numpy(), block_indices]
            )
            block_starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
            offsets = np.append(block_starts, len(batch))
            data = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["data"]), b"")
            part_ids = [next(part_counter) for _ in block_starts]
            first_rows = batch.select(["path", "split"]).take(block_starts)
            yield first_rows.append_column("part", pa.array(part_ids)).append_column(
                "data", data
            )

    merged_df = segments_df.mapInArrow(
        merge_partition, "path string, split long, part long, data binary"
    )
    return merged_df.selectExpr("path", "struct(split, part) AS place", "data")


def _reconcile_file_sizes(
    listing_df: DataFrame, blocks_df: DataFrame, is_final: bool
) -> DataFrame:
    """Check whether each file was fully read and whether its ``last`` block has an extra separator.

    The reader strips the byte-order mark, so a fully read file may be three bytes short.
    """
    bytes_read_df = aggregate(
        blocks_df, ["path"], {"arrived": "sum(length(data))", "last": "max(place)"}
    )
    missing_bytes = "size - coalesce(arrived, 0)"
    return materialize(
        listing_df.join(bytes_read_df, "path", "left").selectExpr(
            "path",
            "file_id",
            "last",
            f"{missing_bytes} NOT IN (0, 3) AS has_extra",
            f"{is_final} OR {missing_bytes} IN (-1, 0, 2, 3) AS is_whole",
        )
    )
