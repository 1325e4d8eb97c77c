"""Detect and collapse periodic runs of words, such as repetition loops in generated text."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featurecast.llm.batches import map_texts
from featurecast.llm.suffix_automaton import find_maximal_runs
from featurecast.llm.words import flatten_strings, mix64

RUNS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def find_runs(docs: DataFrame, min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, ``runs`` sorted by start and period, and ``collapsed`` text.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal
    periodic span of at least ``min_words`` words and at least ``min_periods`` times its smallest
    period. Runs may overlap or nest, and can have any period. The collapsed text drops every word
    that lies past the first period of any run, and joins the rest with single spaces.

    A null or empty text has no runs and collapses to an empty string. Time and memory are nearly
    linear in text length. Rows with null or duplicate ids are all processed, other columns are
    ignored, and empty input gives empty output. No shuffle is required.
    """
    if min(min_words, min_periods) < 2:
        raise ValueError("A run has at least two words and two periods")

    def collapse_runs(texts):
        words, row_indices = flatten_strings(pc.ascii_split_whitespace(texts))
        row_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        word_ids = words.dictionary_encode().indices.to_numpy()
        runs = [[] for _ in texts]
        keep_mask = np.ones(len(words), bool)
        for start, period, length in sorted(
            _runs(word_ids, row_indices, min_words, min_periods)
        ):
            runs[row_indices[start]].append(
                (start - row_offsets[row_indices[start]], length, period)
            )
            keep_mask[start + period : start + length] = False
        collapsed_offsets = np.append(0, np.cumsum(keep_mask))[row_offsets]
        return runs, pc.binary_join(
            pa.ListArray.from_arrays(collapsed_offsets, words.filter(keep_mask)), " "
        )

    return map_texts(docs.select("doc_id", "text"), collapse_runs, RUNS_SCHEMA)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each ``find_runs`` row as ``n_runs``, the longest run, and checksums.

    Ties for the longest run are broken by earliest start, then smallest period; its columns are
    null if there are no runs. ``exponent_milli`` is its number of periods in thousandths. For
    comparing results, ``runs_sha256`` hashes one ``start,length,period`` line per run, and
    ``collapsed_sha256`` hashes the collapsed text.
    """
    longest_run_expr = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    line_expr = r"concat(run.start, ',', run.length, ',', run.period, '\n')"
    return runs_df.selectExpr("*", f"{longest_run_expr} AS longest").selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join(transform(runs, run -> {line_expr}), ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def _runs(
    word_ids: np.ndarray, row_indices: np.ndarray, min_words: int, min_periods: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, period, length) for every run in the flattened words of a batch of texts."""
    # Any window of this size inside a run recurs in that run, one period earlier or later.
    window_size = min(
        max(min_words, min_periods * q) - 2 * q + 1 for q in range(1, min_words + 1)
    )
    for range_start, range_stop in _find_repetitive_ranges(
        word_ids, row_indices, window_size
    ):
        for start, length, period in find_maximal_runs(
            word_ids[range_start:range_stop].tolist()
        ):
            if length >= max(min_words, min_periods * period):
                yield range_start + start, period, length


def _find_repetitive_ranges(
    word_ids: np.ndarray, row_indices: np.ndarray, window_size: int
) -> list[tuple[int, int]]:
    """Return the maximal ranges where every window of ``window_size`` words recurs in its text.

    A run cannot contain a unique window, so the automaton can be reset at each one and stays small.
    Windows are compared by hash; a collision can only make a range longer than necessary.
    """
    n_windows = max(len(word_ids) - window_size + 1, 0)
    hashes = row_indices[:n_windows].astype(np.uint64) << 32
    for offset in range(window_size):
        hashes = mix64(hashes + word_ids[offset : offset + n_windows].astype(np.uint64))
    is_within_text = row_indices[:n_windows] == row_indices[window_size - 1 :]
    window_starts = np.flatnonzero(
        pd.Index(hashes).duplicated(keep=False) & is_within_text
    )
    breaks = np.flatnonzero(
        np.diff(window_starts + row_indices[window_starts], prepend=-2, append=2**62)
        > 1
    )
    range_starts = window_starts[breaks[:-1]]
    range_stops = window_starts[breaks[1:] - 1] + window_size
    return list(zip(range_starts.tolist(), range_stops.tolist(), strict=True))
