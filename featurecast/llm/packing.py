"""Pack tokenized documents into few training sequences, splitting only oversized documents."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurecast.llm.batches import map_batches, slice_text_batches
from featurecast.llm.bin_packing import best_fit_decreasing, lower_bound
from featurecast.llm.vocabularies import TextEncoder
from featurecast.llm.words import positions_in_runs
from featurecast.runtime.scratch import materialize

ID_TYPE = np.dtype("<u4")
PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
PLAN_COLUMNS = ("item", "length", "tie_break", *PLACEMENT_COLUMNS)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize every row, append ``end_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``token_ids`` (little-endian uint32). Every piece of a document except the first
    is full. A null or empty text yields one piece containing only ``end_id``. Rows with null or
    duplicate ids are all processed, other columns are ignored, and empty input gives empty output.
    """
    encoder = TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    piece_fields = StructType.fromDDL(
        "piece int, start long, length long, token_ids binary"
    )
    schema = StructType([*docs.select("doc_id").schema, *piece_fields])
    column_names = schema.names

    def tokenize_batches(batches):
        end_token = np.array([end_id], ID_TYPE)
        for batch in slice_text_batches(batches):
            encoded = [
                encoder.encode(text) for text in batch.column("text").to_pylist()
            ]
            ids = np.concatenate(
                [part for tokens in encoded for part in (tokens, end_token)],
                dtype=ID_TYPE,
            )
            n_full, remainder = np.divmod([len(tokens) for tokens in encoded], capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_full + 1)
            piece = positions_in_runs(n_full + 1)
            length = np.where(piece == 0, remainder[row_indices] + 1, capacity)
            start = remainder[row_indices] + 1 + piece * capacity - length
            token_ids = [part.tobytes() for part in np.split(ids, length.cumsum()[:-1])]
            columns = [
                batch.column(0).take(row_indices),
                piece.astype(np.int32),
                start,
                length,
                token_ids,
            ]
            yield pa.record_batch(columns, column_names)

    return map_batches(docs.select("doc_id", "text"), tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    partition_size: int = 65_536,
    exchanges: int = 3,
) -> DataFrame:
    """Add ``PLACEMENT_COLUMNS`` to pieces (``doc_id``, ``piece``, ``length`` and any others).

    A full piece forms its own sequence and has a null partition. The rest are hashed evenly into
    partitions of up to about ``partition_size`` pieces, each packed by best-fit decreasing. A
    partition whose ``partition_sequences`` equals its ``partition_bound`` is provably optimal. One
    that exceeds the bound is repacked with up to ``exchanges`` other partitions, one at a time.

    ``offset`` is a piece's position in its sequence, contiguous from 0. Ties in length are broken
    by a hash of ``doc_id`` and ``piece``; duplicate rows are all placed. Input columns with the same
    names as the added ones are replaced. A null length, or one outside 1 to ``capacity``, raises an
    error.
    """
    length_error = F.raise_error(F.lit(f"A piece must hold 1 to {capacity} tokens"))
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        length_error
    )
    indexed_pieces = materialize(
        pieces.drop(*PLACEMENT_COLUMNS).select(
            F.struct("*").alias("given"),
            F.monotonically_increasing_id().alias("item"),
            length.cast("long").alias("length"),
            F.xxhash64("doc_id", "piece").alias("tie_break"),
        )
    )
    is_full = F.col("length") == capacity
    partial_pieces = materialize(indexed_pieces.drop("given").where(~is_full))
    partition_bits = math.ceil(
        math.log2(max(partial_pieces.count() / partition_size, 1))
    )
    schema = ", ".join(f"{name} long" for name in PLAN_COLUMNS)
    plan = (
        partial_pieces.withColumn(
            "partition", F.pmod(F.xxhash64("item"), 2**partition_bits)
        )
        .groupBy("partition")
        .applyInPandas(
            lambda pdf: _with_packing_stats(_pack_best_fit(pdf, capacity), capacity),
            schema,
        )
    )
    # Pair partitions whose ids differ in one bit, so each round combines a new set of pieces.
    for bit in range(min(partition_bits, exchanges)):
        partition_pairs = plan.groupBy(
            F.col("partition").bitwiseOR(1 << bit).alias("pair")
        )
        plan = partition_pairs.applyInPandas(
            lambda pdf: _repack_partition_pair(pdf, capacity), schema
        )

    # Full pieces bypass the join, so only partial pieces have their payload columns shuffled.
    placed_full = indexed_pieces.where(is_full).selectExpr(
        "given", "item AS sequence_id", "0L AS offset"
    )
    placed_partial = (
        indexed_pieces.where(~is_full).select("given", "item").join(plan, "item")
    )
    return placed_partial.unionByName(placed_full, allowMissingColumns=True).select(
        "given.*", *PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids``, with the ``doc_ids`` and ``offsets`` of its pieces.

    A sequence has no more pieces than tokens, so the groups are small.
    """
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _repack_partition_pair(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack the underfilled sequences of two partitions together if that saves a sequence."""
    if pieces["partition_sequences"].equals(pieces["partition_bound"]):
        return pieces
    in_full_sequence = (
        pieces.groupby("sequence_id")["length"].transform("sum") == capacity
    )
    candidates = pieces[~in_full_sequence]
    repacked = _pack_best_fit(candidates, capacity)
    if repacked["sequence_id"].nunique() >= candidates["sequence_id"].nunique():
        return pieces
    partition_ids = np.unique(pieces["partition"])
    repacked["partition"] = partition_ids[
        pd.factorize(repacked["sequence_id"])[0] % len(partition_ids)
    ]
    return _with_packing_stats(
        pd.concat([pieces[in_full_sequence], repacked]), capacity
    )


def _pack_best_fit(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack pieces by best-fit decreasing. Each sequence takes its first piece's unique id."""
    pieces = pieces.sort_values(["length", "tie_break", "item"], ascending=False)
    sequences = pieces.groupby(
        best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    )
    return pieces.assign(
        sequence_id=sequences["item"].transform("first"),
        offset=sequences["length"].cumsum() - pieces["length"],
    )


def _with_packing_stats(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    partitions = pieces.groupby("partition")
    return pieces.assign(
        partition_sequences=partitions["sequence_id"].transform("nunique"),
        partition_bound=partitions["length"].transform(lower_bound, capacity),
    )
