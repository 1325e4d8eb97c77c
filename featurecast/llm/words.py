"""Vectorized byte and word operations on batches of texts, with no Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, WORD, MARK = range(3)
BYTE_KINDS = np.array(
    [
        WORD if b > 127 or chr(b).isalnum() else MARK if b > 32 else SPACE
        for b in range(256)
    ],
    np.int8,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pack_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into a binary array with one element per run."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_runs(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_runs`` into flat values and offsets."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    data, bounds = utf8_bytes(packed)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def flatten_strings(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array and return its non-empty strings with their parent list indices."""
    strings = lists.flatten()
    parent_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    return strings.filter(is_non_empty), parent_indices[is_non_empty]


def hash_words(
    texts: pa.Array, with_marks: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every lowercased word and the offsets that bound each text's words.

    A word is a run of letters and digits, or a standalone run of punctuation. Punctuation adjacent
    to a word is dropped unless ``with_marks`` is set, in which case it counts as a separate word.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", "*"
    )
    data, bounds = utf8_bytes(normalized)
    kinds = BYTE_KINDS.take(data)
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = kinds[1:] != kinds[:-1]
    is_run_start[bounds] = True
    run_bounds = np.flatnonzero(is_run_start)
    run_kinds = kinds.take(run_bounds[:-1])
    is_token = run_kinds != SPACE
    if not with_marks:
        is_word = run_kinds == WORD
        same_text = ~np.isin(run_bounds[1:-1], bounds, kind="table")
        is_token[1:] &= ~(is_word[:-1] & same_text)
        is_token[:-1] &= ~(is_word[1:] & same_text)
    token_idx = np.flatnonzero(is_token)
    starts = run_bounds.take(token_idx)
    return _hash_spans(data, starts, run_bounds.take(token_idx + 1)), np.searchsorted(
        starts, bounds
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data), "<u8", padded, strides=1)
    n_blocks = (stops - starts + 7) >> 3
    block_idx = positions_in_runs(n_blocks)
    offsets = np.repeat(starts, n_blocks) + 8 * block_idx
    excess_bytes = np.maximum(offsets + 8 - np.repeat(stops, n_blocks), 0).view(
        np.uint64
    )
    block_hashes = mix64(
        (blocks[offsets] << 8 * excess_bytes) + mix64(block_idx.view(np.uint64))
    )
    return np.add.reduceat(block_hashes, np.cumsum(n_blocks) - n_blocks)
