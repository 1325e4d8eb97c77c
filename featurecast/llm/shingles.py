"""Word shingles with TF-IDF weights, based on the exact document frequency of every shingle.

Frequencies are counted and joined back in one shuffle round trip. Each *chunk* of texts
pre-aggregates its document frequencies and hash-partitions its distinct shingles into *buckets*.
Each bucket sums the counts and returns the shingles that occur in more than one text. A chunk sends
only one posting per shingle to a bucket, so a shingle that occurs in every text causes no skew. All
postings for a (chunk, bucket) pair are packed into one row, which is far cheaper in Spark than one
row per posting.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from featurecast.llm.batches import map_batches, release_memory, slice_text_batches
from featurecast.llm.words import hash_words, pack_runs, mix64, unpack_runs

Bag = tuple[np.ndarray, np.ndarray]

CHUNK_BYTES = 2**22
BATCHES_PER_CHUNK = 8
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Relative tolerance for bounds on weight sums, so that rounding errors never drop a tie.
FLOAT_TOLERANCE = 1e-9

# Packed array columns, with one entry per posting (a shingle-text pair) or one entry per text.
POSTING_DTYPES = {
    "shingle": np.uint64,
    "holder": np.uint32,
    "tf": np.uint32,
    "df": np.int64,
}
PER_TEXT_COLUMNS = ("keys", "masses", "sizes")
SHUFFLE_SCHEMA = ", ".join(
    [
        "bucket long",
        "chunk long",
        *(f"{name} binary" for name in (*POSTING_DTYPES, *PER_TEXT_COLUMNS)),
    ]
)
BAG_SCHEMA = (
    "text_key binary, shingles binary, weights binary, total double, shared double, "
    "plain_weights binary, plain_total double, plain_shared double"
)


@dataclass(frozen=True)
class Weighting:
    """TF-IDF weights for ``width``-word shingles: ``(1 + ln tf) * (1 + ln((N + s) / (df + s)))``.

    The ``smoothing`` term s is a pseudo-count of texts that contain every shingle. It keeps IDF
    from down-weighting a text just because it has a few near-duplicates.
    """

    width: int = 5
    smoothing: float = 100

    def idf(self, df: np.ndarray, n_texts: int) -> np.ndarray:
        """Return the smoothed IDF of shingles that occur in ``df`` of ``n_texts`` texts."""
        return 1 + np.log((n_texts + self.smoothing) / (df + self.smoothing))


def shingle_counts(texts: pa.Array, width: int) -> Iterator[Bag]:
    """Yield the sorted hashes and counts of each text's distinct ``width``-word shingles.

    A text with fewer words is a single shingle, and a text without words has none.
    """
    words, bounds = hash_words(texts)
    shingles = _runs(words, width)
    for start, stop in pairwise(bounds.tolist()):
        if stop - start >= width:
            yield np.unique(shingles[start : stop - width + 1], return_counts=True)
        else:
            yield np.unique(
                _runs(words[start:stop], max(stop - start, 1)), return_counts=True
            )


def build_weighted_bags(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    weighting: Weighting,
    min_shared: float,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a weighted bag of shingles, rarest first, for each (``text_key``, ``text``) row.

    ``texts`` must hold ``n_texts`` distinct rows. Shingles unique to a text are merged into one
    entry with their summed weight, which does not affect similarity. ``total`` is the weight of the
    bag and ``shared`` is the weight of its non-unique shingles, so ``shared / total`` is an upper
    bound on its similarity to any other text. The ``plain_`` columns are the equivalents with a
    weight of 1 per shingle. Texts with both ratios below ``min_shared`` are dropped. ``n_bytes``
    (the total size of the texts) and ``chunk_bytes`` affect only partitioning.
    """
    n_buckets = max(math.ceil(n_bytes / chunk_bytes), 1)

    def emit_postings(batches):
        first_chunk_id = TaskContext.get().partitionId() << 32
        for chunk_id, rows in enumerate(
            slice_text_batches(batches, chunk_bytes), first_chunk_id
        ):
            postings = _partition_postings(rows, chunk_id, n_buckets, weighting.width)
            step = math.ceil(len(postings) / BATCHES_PER_CHUNK)
            yield from (
                postings.slice(start, step) for start in range(0, len(postings), step)
            )

    def compute_weights(chunk_rows):
        return _compute_bag_weights(chunk_rows, weighting, n_texts, min_shared)

    # Sort so that a retried task produces identical chunks.
    sorted_df = texts.select("text_key", "text").sortWithinPartitions("text_key")
    # Buckets are few and equally sized, so round-robin balances them far better than hashing.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_expr = (
        f"int(pmod(if(bucket < 0, xxhash64(bucket), bucket), {n_partitions})) AS task"
    )
    postings_df = map_batches(sorted_df, emit_postings, SHUFFLE_SCHEMA).selectExpr(
        "*", partition_expr
    )
    by_bucket = postings_df.repartitionById(n_partitions, "task").groupBy(
        "task", "bucket"
    )
    frequencies_df = by_bucket.applyInArrow(_add_document_frequencies, SHUFFLE_SCHEMA)
    return frequencies_df.groupBy("chunk").applyInArrow(compute_weights, BAG_SCHEMA)


def unpack_bags(rows: pa.RecordBatch) -> Iterator[Bag]:
    """Unpack the shingles and weights of each row produced by ``build_weighted_bags``."""
    shingles, bounds = unpack_runs(rows["shingles"], np.uint64)
    weights, _ = unpack_runs(rows["weights"], np.float64)
    return (
        (shingles[start:stop], weights[start:stop]) for start, stop in pairwise(bounds)
    )


def _partition_postings(
    rows: pa.RecordBatch, chunk_id: int, n_buckets: int, width: int
) -> pa.RecordBatch:
    """Pack a chunk's postings into one row per bucket, preceded by a row for a chunk-only bucket.

    The leading row holds every posting after a shingle's first, with a ``df`` of 0. It also holds
    per-text metadata: ``keys``, ``masses`` (sums of log-scaled term frequencies) and ``sizes``
    (distinct shingle counts).
    """
    bags = [
        bag
        for batch in slice_text_batches([rows])
        for bag in shingle_counts(batch["text"], width)
    ]
    shingles, tf = map(np.concatenate, zip(*bags, strict=True))
    text_ids = np.repeat(
        np.arange(len(bags), dtype=np.uint32), [len(hashes) for hashes, _ in bags]
    )
    shingle_ids = pd.factorize(shingles)[0]
    is_first = np.diff(np.maximum.accumulate(shingle_ids), prepend=-1) > 0
    doc_freq = np.bincount(shingle_ids)[shingle_ids] * is_first

    bucket_ids = np.where(
        is_first, (shingles % np.uint64(n_buckets)).view(np.int64), -1
    )
    bucket_ids, order = np.divmod(
        np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))), 2**32
    )
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    bounds = np.concatenate([[0], starts, [len(bucket_ids)]])
    postings = zip(
        POSTING_DTYPES.items(), (shingles, text_ids, tf, doc_freq), strict=True
    )
    per_text = {
        "keys": unpack_runs(rows["text_key"], np.uint8)[0],
        "masses": np.bincount(text_ids, 1 + np.log(tf), len(bags)).astype(float),
        "sizes": np.bincount(text_ids, minlength=len(bags)).astype(float),
    }
    return pa.record_batch(
        {
            "bucket": np.append(-1 - chunk_id, bucket_ids[starts]),
            "chunk": np.full(1 + len(starts), chunk_id),
            **{
                name: pack_runs(arr.astype(dtype)[order], bounds)
                for (name, dtype), arr in postings
            },
            **{
                name: [arr.tobytes()] + [None] * len(starts)
                for name, arr in per_text.items()
            },
        }
    )


def _add_document_frequencies(mail: pa.Table) -> pa.Table:
    """Sum ``df`` per shingle in a bucket's rows, and drop shingles that occur in only one text."""
    postings, bounds = _aggregate_postings(mail)
    shared_idx = np.flatnonzero(postings["df"] != 1)
    bounds = np.searchsorted(shared_idx, bounds)
    columns = {name: mail[name] for name in ("bucket", "chunk", *PER_TEXT_COLUMNS)}
    result = pa.table(
        columns | {n: pack_runs(arr[shared_idx], bounds) for n, arr in postings.items()}
    )
    return result.filter((np.diff(bounds) > 0) | (mail["bucket"].to_numpy() < 0))


def _compute_bag_weights(
    chunk_rows: pa.Table, weighting: Weighting, n_texts: int, min_shared: float
) -> pa.Table:
    """Compute the weighted bags for the texts in one chunk."""
    (per_text,) = chunk_rows.select(PER_TEXT_COLUMNS).drop_null().to_pylist()
    keys = np.frombuffer(per_text["keys"], "V16")
    tf_sums = np.frombuffer(per_text["masses"])
    postings, _ = _aggregate_postings(chunk_rows)
    log_tf = 1 + np.log(postings["tf"])
    unshared_tf = (tf_sums - np.bincount(postings["holder"], log_tf, len(keys))).round(
        9
    )
    n_unshared = np.frombuffer(per_text["sizes"]) - np.bincount(
        postings["holder"], minlength=len(keys)
    )
    unshared_text_ids = np.flatnonzero(n_unshared)

    text_ids = np.append(postings["holder"], unshared_text_ids)
    shingles = np.append(
        postings["shingle"], keys.view(np.uint64)[2 * unshared_text_ids]
    )
    doc_freq = np.append(postings["df"], np.ones_like(unshared_text_ids))
    weights = np.append(log_tf, unshared_tf[unshared_text_ids]) * weighting.idf(
        doc_freq, n_texts
    )
    plain_weights = np.append(np.ones_like(log_tf), n_unshared[unshared_text_ids])
    total, shared, plain_total, plain_shared = (
        np.bincount(text_ids, w, len(keys)).astype(float)
        for w in (
            weights,
            weights * (doc_freq > 1),
            plain_weights,
            plain_weights * (doc_freq > 1),
        )
    )
    threshold = min_shared - FLOAT_TOLERANCE
    is_candidate = (shared > threshold * total) | (
        plain_shared > threshold * plain_total
    )

    order = np.flatnonzero(is_candidate[text_ids])
    order = order[np.lexsort((shingles[order], doc_freq[order], text_ids[order]))]
    bounds = np.searchsorted(
        text_ids[order], np.append(np.flatnonzero(is_candidate), len(keys))
    )
    return pa.table(
        {
            "text_key": pack_runs(keys[is_candidate], np.arange(len(bounds))),
            "shingles": pack_runs(shingles[order], bounds),
            "weights": pack_runs(weights[order], bounds),
            "total": total[is_candidate],
            "shared": shared[is_candidate],
            "plain_weights": pack_runs(plain_weights[order], bounds),
            "plain_total": plain_total[is_candidate],
            "plain_shared": plain_shared[is_candidate],
        }
    )


def _aggregate_postings(rows: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the unpacked postings, with ``df`` summed per shingle, and the row offsets."""
    release_memory()
    postings = {
        name: unpack_runs(rows[name], dtype)[0]
        for name, dtype in POSTING_DTYPES.items()
    }
    shingle_ids = pd.factorize(postings["shingle"])[0]
    postings["df"] = np.bincount(shingle_ids, postings["df"]).astype(np.int64)[
        shingle_ids
    ]
    return postings, unpack_runs(rows["tf"], POSTING_DTYPES["tf"])[1]


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash of every window of ``width`` consecutive words."""
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = hashes * ROLLING_HASH_MULTIPLIER + words[offset : offset + len(hashes)]
    return mix64(hashes)
