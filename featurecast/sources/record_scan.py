"""Parallel detection of CSV record boundaries in byte blocks split at arbitrary offsets.

Whether a line break ends a record depends on every quote before it. However, the parser can enter a
block in only four states, so each block is summarized for all four at once: the exit state and the
record boundaries found. Composing these summaries in order gives each block its actual entry state
and first record number. Blocks can then be split into records independently.

LF, CRLF and a lone CR end a record, except inside a quoted field. Quoting opens only at the start
of a field and closes at the next unescaped (not doubled) quote. EOF ends a record in any state.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from featurecast.functions.sql import aggregate
from featurecast.operators.lookup import broadcast_if_small
from featurecast.runtime.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parser states. OPEN: a quote would open quoting. BARE: a quote would be literal text.
# QUOTED: inside quotes. RETURN: just after a CR that ended a record.
STATES = OPEN, BARE, QUOTED, RETURN = range(4)
QUOTE, COMMA, CR, LF = b'",\r\n'
IS_FIELD_TERMINATOR = np.isin(np.arange(256), [COMMA, CR, LF])

ENTRY_COLUMNS = ("block", "entry", "line_no", "n_ends", "first_end", "last_end")


def scan_records(blocks: DataFrame) -> DataFrame:
    """Convert materialized blocks to records: ``file_id``, 1-based ``line_no`` and ``line_text``.

    ``blocks`` has a unique ID ``block``, ``file_id``, a ``place`` that orders a file's blocks, and
    the bytes in ``data``. Records keep their raw bytes, so they may be invalid UTF-8. Empty records
    are preserved, and a trailing line ending produces a final empty record.

    Only the summaries and the records at block boundaries are shuffled. No task holds more than a
    batch of blocks or one record in memory.
    """
    summaries = blocks.selectExpr("block", "file_id", "place", "data")
    summaries = summaries.mapInArrow(
        _summarize_blocks, summaries.drop("data").schema.add("outcomes", "binary")
    )
    entry_states = materialize(
        summaries.repartition("file_id")
        .sortWithinPartitions("file_id", "place")
        .mapInArrow(
            _resolve_entry_states, ", ".join(f"{name} long" for name in ENTRY_COLUMNS)
        )
    )
    resolved_blocks = blocks.join(broadcast_if_small(entry_states), "block")
    inner_df = resolved_blocks.filter("n_ends > 1").select(
        "file_id", "entry", "line_no", "data"
    )
    inner_df = inner_df.mapInArrow(
        _inner_records, "file_id long, line_no long, record binary"
    )
    # A header is always a boundary record. This filter lets header queries prune the inner records.
    records = inner_df.filter("line_no <> 1").union(
        _assemble_boundary_records(resolved_blocks)
    )
    # A record ends at the CR of a CRLF, so a leading LF can only be left over from that CRLF.
    text_expr = (
        "CAST(if(startswith(record, X'0A'), substring(record, 2), record) AS STRING)"
    )
    return records.selectExpr("file_id", "line_no", f"{text_expr} AS line_text")


class BlockReader:
    """Index a block's quotes and line breaks once, so it can be scanned from any entry state."""

    def __init__(self, data: bytes):
        self._bytes = np.frombuffer(data, np.uint8)
        quote_offsets = np.flatnonzero(self._bytes == QUOTE)
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        self._runs = quote_offsets[run_starts]
        self._is_odd = np.diff(run_starts, append=len(quote_offsets)) % 2 == 1
        self._breaks = np.flatnonzero((self._bytes == CR) | (self._bytes == LF))

    def read(self, entry_state: int) -> tuple[int, np.ndarray]:
        """Return the block's exit state and the byte offsets of its record terminators.

        An even-length run of quotes has no effect. An odd-length run toggles quoting where a field
        would start, and resets to unquoted anywhere else.
        """
        data, runs = self._bytes, self._runs
        starts_field = np.where(
            runs > 0, IS_FIELD_TERMINATOR[data[runs - 1]], entry_state != BARE
        )
        toggles = np.cumsum(
            np.append(entry_state == QUOTED, self._is_odd & starts_field)
        )
        toggles_at_reset = np.maximum.accumulate(
            toggles * np.append(False, self._is_odd & ~starts_field)
        )
        in_quotes = (toggles - toggles_at_reset) % 2 == 1

        line_breaks = self._breaks[~in_quotes[np.searchsorted(runs, self._breaks)]]
        follows_cr = np.where(
            line_breaks > 0, data[line_breaks - 1] == CR, entry_state == RETURN
        )
        record_ends = line_breaks[~(follows_cr & (data[line_breaks] == LF))]

        if not len(data):
            return entry_state, record_ends
        if in_quotes[-1]:
            return QUOTED, record_ends
        if data[-1] == QUOTE:
            return OPEN if in_quotes[-2] or starts_field[-1] else BARE, record_ends
        return {CR: RETURN, LF: OPEN, COMMA: OPEN}.get(data[-1], BARE), record_ends


def _summarize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``data`` with a state transition table.

    Each entry state maps to the exit state, the number of record terminators, and the offsets of
    the first and last terminator.
    """

    def encode_transitions(data):
        scans = map(BlockReader(data.as_buffer()).read, STATES)
        transitions = [
            (state, len(ends), *(ends[[0, -1]] if len(ends) else (-1, -1)))
            for state, ends in scans
        ]
        return np.array(transitions, np.int32).tobytes()

    for batch in batches:
        outcomes = pa.array(map(encode_transitions, batch["data"]), pa.binary())
        yield batch.drop_columns("data").append_column("outcomes", outcomes)


def _resolve_entry_states(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve entry states by scanning summaries in order: one step per block, constant state."""
    current_file_id = None
    for batch in batches:
        entries = []
        for summary in batch.to_pylist():
            if summary["file_id"] != current_file_id:
                current_file_id = summary["file_id"]
                state = OPEN
                line_no = 1
            transitions = np.frombuffer(summary["outcomes"], np.int32).reshape(
                len(STATES), -1
            )
            exit_state, n_ends, first_end, last_end = transitions[state].tolist()
            entries.append(
                (summary["block"], state, line_no, n_ends, first_end, last_end)
            )
            state, line_no = exit_state, line_no + n_ends
        yield pa.record_batch(list(zip(*entries, strict=True)), ENTRY_COLUMNS)


def _inner_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the records between each block's first and last record terminator."""
    for batch in batches:
        block_batches = []
        for block in batch.to_pylist():
            _, record_ends = BlockReader(block["data"]).read(block["entry"])
            offsets = (
                np.column_stack([record_ends, record_ends + 1])
                .ravel()[1:]
                .astype(np.int32)
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(block["data"])]
            records_and_terminators = pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, buffers
            )
            indices = np.arange(len(record_ends) - 1)
            columns = {
                "file_id": np.full(len(indices), block["file_id"]),
                "line_no": block["line_no"] + 1 + indices,
                "record": records_and_terminators.take(2 * indices),
            }
            block_batches.append(pa.record_batch(columns))
        yield pa.concat_batches(block_batches)


def _assemble_boundary_records(resolved_blocks: DataFrame) -> DataFrame:
    """Reassemble the records at block boundaries from fragments, which may span many blocks."""
    head = "line_no, if(n_ends > 0, substring(data, 1, first_end), NULL)"
    tail = "line_no + n_ends, substring(data, last_end + 2)"
    fragments = resolved_blocks.selectExpr(
        "file_id", "place", f"stack(2, {head}, {tail}) AS (line_no, piece)"
    )
    sorted_fragments = (
        "sort_array(collect_list(struct(place, CAST(piece AS STRING) AS text))).text"
    )
    return aggregate(
        fragments.filter("piece IS NOT NULL"),
        ["file_id", "line_no"],
        {"record": f"CAST(array_join({sorted_fragments}, '') AS BINARY)"},
    )
