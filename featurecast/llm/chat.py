"""Render conversations as training text with a loss mask, and audit the rendered output."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurecast.llm.batches import SLICE_BYTES, slice_text_batches, sanitize_text
from featurecast.llm.chat_grammar import ChatTemplate, Turn
from featurecast.operators.lookup import lookup_join
from featurecast.runtime.scratch import materialize

SEGMENT_COLUMNS = """block long, part int, text string,
    loss_spans array<struct<start: long, end: long>>, n_turns int, n_escaped int"""
DIGEST_COLUMNS = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""
ROW_BYTES = 200
BLOCK_TURNS = 256


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    trained_role: str = "assistant",
    block_turns: int = BLOCK_TURNS,
    segment_chars: int = 2**20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per segment.

    A typical conversation is a single segment. Longer ones are split at turn boundaries, first into
    blocks of ``block_turns`` turn numbers that are rendered in parallel, then into parts of about
    ``segment_chars`` characters. Concatenating segments by ``block`` (nulls last) and ``part``
    gives the full conversation. ``loss_spans`` are the code-point ranges in ``text`` that contain
    the messages of ``trained_role``, and ``n_escaped`` counts the messages that needed escaping.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turns sort last, ties are broken by role and text, and duplicate rows are all rendered. A
    turn is never split. Other columns are ignored, and an empty input returns no rows.
    """
    template = template or ChatTemplate()
    df = turns.select(
        "conv_id",
        _block_id(block_turns),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    schema = StructType([df.schema[0], *StructType.fromDDL(SEGMENT_COLUMNS)])

    def render_partition(batches):
        for key, block in groupby(
            _iter_records(batches), itemgetter("conv_id", "block")
        ):
            messages = map(itemgetter("role", "text"), block)
            for part, segment in enumerate(_split_segments(messages, segment_chars)):
                text, parsed = template.render(segment)
                spans = [
                    (turn.start, turn.end)
                    for turn in parsed
                    if turn.role == trained_role
                ]
                n_escaped = sum(
                    turn.end - turn.start > len(turn.text) for turn in parsed
                )
                yield *key, part, text, spans, len(parsed), n_escaped

    sorted_df = df.repartition("conv_id", "block").sortWithinPartitions(
        "conv_id", "block", "turn", "role", "text"
    )
    return _map_rows(sorted_df, render_partition, schema)


def digest_conversations(
    segments: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute per-conversation checksums from rendered segments, to validate against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask, and ``formatted_chars`` is the
    rendered length. Hashing is order-dependent, so each conversation is streamed through a single
    task, one segment at a time.
    """
    sorted_df = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "part"
    )
    return _digest_partitions(sorted_df, template)


def format_and_digest(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    block_turns: int = BLOCK_TURNS,
    **options,
) -> DataFrame:
    """Return the same result as ``format_conversations`` followed by ``digest_conversations``.

    A single-block conversation is digested by the task that rendered it, so its text is shuffled
    only once. Only the segments of multi-block conversations need a second shuffle.
    """
    df = turns.select("conv_id", "turn", "role", "text", _block_id(block_turns))
    spans_blocks = F.expr("min(block) < max(block) OR count(block) < count(*)").alias(
        "spans_blocks"
    )
    multi_block_ids = materialize(
        df.groupBy("conv_id").agg(spans_blocks).where("spans_blocks")
    )
    flagged = lookup_join(df, multi_block_ids, "conv_id", "turn")
    is_single_block = F.expr("spans_blocks IS NULL AND conv_id IS NOT NULL")
    single_df, multi_df = (
        format_conversations(
            flagged.where(condition), template, block_turns=block_turns, **options
        )
        for condition in (is_single_block, ~is_single_block)
    )
    return _digest_partitions(single_df, template).union(
        digest_conversations(multi_df, template)
    )


def _block_id(block_turns: int) -> Column:
    return F.floor(F.col("turn") / block_turns).cast("long").alias("block")


def _digest_partitions(segments: DataFrame, template: ChatTemplate | None) -> DataFrame:
    """Digest conversations whose segments are already sorted and contiguous in one partition."""
    template = template or ChatTemplate()
    df = segments.select("conv_id", "block", "part", "text", "loss_spans")
    schema = StructType([df.schema[0], *StructType.fromDDL(DIGEST_COLUMNS)])

    def digest_partition(batches):
        for conv_id, conversation in groupby(
            _iter_records(batches), itemgetter("conv_id")
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for text, spans in map(itemgetter("text", "loss_spans"), conversation):
                n_chars += len(text)
                for turn in template.parse(text):
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                    n_turns += 1
                for span in spans:
                    loss_text = template.unescape(text[span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    return _map_rows(df, digest_partition, schema)


def _split_segments(turns: Iterable[Turn], segment_chars: int) -> Iterator[list[Turn]]:
    return _runs(turns, lambda turn: len(turn[0]) + len(turn[1]) + 1, segment_chars)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_text_batches(batches):
        yield from batch.to_pylist()


def _map_rows(df: DataFrame, generate_rows, schema: StructType) -> DataFrame:
    """Apply a tuple generator to each partition and emit its rows in small Arrow batches."""
    row_type = pa.struct(to_arrow_schema(schema))

    def estimate_size(row):
        return ROW_BYTES + sum(len(value) for value in row if isinstance(value, str))

    def make_batches(batches):
        for chunk in _runs(generate_rows(batches), estimate_size, SLICE_BYTES):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(make_batches, schema)


def _runs(items: Iterable, size_of, limit: int) -> Iterator[list]:
    """Group consecutive items into chunks, ending each once its total size reaches ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
