"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Each word has a sparse index vector of a few +1s and -1s, derived from its hash. Its context
vector is the sum of the index vectors of its neighbours across the corpus. Summation is not
iterative, so training takes a single pass over the texts.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurecast.llm.batches import (
    map_batches,
    map_texts,
    slice_text_batches,
    sanitize_text,
)
from featurecast.llm.words import hash_words, pack_runs, positions_in_runs, unpack_runs
from featurecast.runtime.scratch import materialize

NONZEROS = 2
WORDS_PER_PASS = 4096
LOT_BYTES = 2**24
LOT_WORDS = 5_000_000
BROADCAST_WORDS = 2**18


@dataclass(frozen=True)
class WordVectors:
    """A materialized ``table`` of ``word`` (64-bit hash), ``n`` (count) and mean ``context``.

    ``rare`` is the mean context of out-of-vocabulary words, and ``usual`` is the global mean.
    Vectors are centred on the global mean, because the most frequent neighbours would otherwise
    make them all similar. Up to ``broadcast_words`` frequent words are broadcast, and the rest are
    looked up with a join.
    """

    table: DataFrame
    rare: np.ndarray
    usual: np.ndarray
    broadcast_words: int = BROADCAST_WORDS

    @property
    def pooled_sizes(self) -> list[int]:
        """The number of values in each statistic returned by ``Lexicon.pool``."""
        return [len(self.usual)] * 2 + [1] * 4

    def map_pooled(
        self, rows: DataFrame, compute: Callable[[np.ndarray], Sequence], schema: str
    ) -> DataFrame:
        """Replace ``text`` with the columns that ``compute`` derives from the pooled vectors."""
        (frequent, infrequent_df), oov_mean, global_mean = (
            self._parts,
            self.rare,
            self.usual,
        )
        if infrequent_df is None:
            return map_texts(
                rows, lambda texts: compute(frequent.value.pool(texts)), schema
            )
        out_schema = StructType(
            [*rows.drop("text").schema, *StructType.fromDDL(schema)]
        )

        def find_missing_words(bucket):
            slices = (
                batch["text"] for batch in slice_text_batches(bucket.to_batches())
            )
            words = pd.unique(
                np.concatenate([_hash_words(texts)[0] for texts in slices])
            )
            words = words[frequent.value.words.get_indexer(words) < 0]
            return pa.table(
                {"lot": np.full(len(words), bucket["lot"][0].as_py()), "word": words}
            )

        def pool_bucket(bucket, matched_words):
            lexicon = frequent.value.extended(
                Lexicon.of(matched_words, oov_mean, global_mean)
            )
            pooled = [
                lexicon.pool(b["text"]) for b in slice_text_batches(bucket.to_batches())
            ]
            columns = [
                *bucket.drop_columns(["text", "lot"]).columns,
                *compute(np.vstack(pooled)),
            ]
            return pa.table(columns, out_schema.names).cast(to_arrow_schema(out_schema))

        size_df = rows.selectExpr(
            "coalesce(sum(octet_length(string(text))), 0) + count(*) * 64"
        )
        bucket_id = F.pmod(
            F.xxhash64(*rows.columns), math.ceil(size_df.first()[0] / LOT_BYTES) or 1
        )
        buckets = rows.withColumns({"text": sanitize_text(), "lot": bucket_id}).groupBy(
            "lot"
        )
        missing_df = buckets.applyInArrow(find_missing_words, "lot long, word long")
        matched_words = missing_df.join(infrequent_df.hint("merge"), "word").groupBy(
            "lot"
        )
        return buckets.cogroup(matched_words).applyInArrow(pool_bucket, out_schema)

    @cached_property
    def _parts(self) -> tuple[Broadcast, DataFrame | None]:
        """A broadcast ``Lexicon`` of the frequent words, and a DataFrame of the rest, if any."""
        freq_bin = F.floor(4 * F.log2("n"))
        histogram = sorted(self.table.groupBy(freq_bin).count().collect(), reverse=True)
        n_broadcast_bins = np.sum(
            np.cumsum([size for _, size in histogram]) <= self.broadcast_words
        )
        cutoff = (
            histogram[n_broadcast_bins][0] if n_broadcast_bins < len(histogram) else -1
        )
        frequent = Lexicon.of(
            self.table.where(freq_bin > cutoff).toArrow(), self.rare, self.usual
        )
        infrequent_df = self.table.where(freq_bin <= cutoff) if cutoff >= 0 else None
        return self.table.sparkSession.sparkContext.broadcast(frequent), infrequent_df


@dataclass(frozen=True)
class Lexicon:
    """A lookup from ``words`` to unit vectors, quantized to int8 with a scale of 127.

    The last row of ``table`` is the out-of-vocabulary vector.
    """

    words: pd.Index
    table: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.Table, oov_mean: np.ndarray, global_mean: np.ndarray
    ) -> "Lexicon":
        """Build a lexicon from rows of ``WordVectors.table``."""
        contexts = unpack_runs(rows["context"], np.float16)[0].reshape(
            -1, len(global_mean)
        )
        table = np.vstack([contexts, oov_mean], dtype=np.float32)
        table -= global_mean
        table /= np.maximum(np.sqrt(np.einsum("ij,ij->i", table, table)), 1e-9)[:, None]
        return cls(
            pd.Index(rows["word"].to_numpy()), np.rint(table * 127).astype(np.int8)
        )

    def extended(self, other: "Lexicon") -> "Lexicon":
        """Return this lexicon merged with ``other``. Their vocabularies must be disjoint."""
        return Lexicon(
            self.words.append(other.words), np.vstack([self.table[:-1], other.table])
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool word vectors into one row per text, all zeros for a text without words.

        A row holds the mean and standard deviation of the word vectors, the mean cosine similarity
        at distances one and two, the norm of the mean, and the inverse square root of the word
        count, which indicates how small the sample is.
        """
        words, bounds = _hash_words(texts)
        word_ids = self.words.get_indexer(words)
        pooled = np.zeros((len(texts), 2 * self.table.shape[1] + 4))
        for text_idx, (start, stop) in enumerate(pairwise(bounds.tolist())):
            if stop > start:
                pooled[text_idx] = self._pool_one(word_ids[start:stop])
        return pooled

    def _pool_one(self, rows: np.ndarray) -> np.ndarray:
        total, sum_squares = np.zeros((2, self.table.shape[1]))
        cosines = np.zeros(2)
        for start in range(0, len(rows), WORDS_PER_PASS):
            with_lookahead = self.table.take(
                rows[start : start + WORDS_PER_PASS + 2], axis=0
            )
            with_lookahead = with_lookahead * np.float32(1 / 127)
            vectors = with_lookahead[:WORDS_PER_PASS]
            ones = np.ones(len(vectors), np.float32)
            total += ones @ vectors
            sum_squares += ones @ (vectors * vectors)
            for distance in (1, 2):
                shifted = with_lookahead[distance : WORDS_PER_PASS + distance]
                cosines[distance - 1] += np.vdot(vectors[: len(shifted)], shifted)
        mean = total / len(rows)
        std = np.sqrt(np.maximum(sum_squares / len(rows) - mean**2, 0))
        extras = [np.sqrt(mean @ mean), len(rows) ** -0.5]
        return np.concatenate([mean, std, cosines / len(rows), extras])


def fit_word_vectors(
    docs: DataFrame, dimensions: int = 64, window: int = 2, min_count: int = 20
) -> WordVectors:
    """Fit word vectors by summing the index vectors of the ``window`` words on each side.

    Runs of punctuation count as words. The vocabulary size is unbounded: every word that occurs at
    least ``min_count`` times gets its own vector. Rarer words have too little context to be
    informative, so they share one out-of-vocabulary vector.
    """
    if not 0 < dimensions <= 256:
        raise ValueError("Vectors have from 1 to 256 dimensions")

    def compute_partial_sums(batches):
        for chunk in _batch_word_hashes(batches):
            yield from _partial_sums(chunk, dimensions, window)

    def merge_partial_sums(batches):
        totals = np.zeros((2, dimensions + 1), np.int64)
        for words, sums in _sum_by_word(batches, dimensions):
            is_rare = sums[:, -1] < min_count
            totals += [sums[is_rare].sum(axis=0), sums.sum(axis=0)]
            words, sums = words[~is_rare], sums[~is_rare]
            means = (sums[:, :-1] / sums[:, -1:]).astype(np.float16).ravel()
            contexts = pack_runs(means, np.arange(len(words) + 1) * dimensions)
            yield pa.record_batch(
                {"word": words, "n": sums[:, -1], "context": contexts}
            )
        # Emit this task's totals as a sentinel row with a count of 0.
        yield pa.record_batch({"word": [0], "n": [0], "context": [totals.tobytes()]})

    partials_df = map_batches(
        docs.select("text"),
        compute_partial_sums,
        "word long, n long, places binary, sums binary",
    )
    sorted_df = partials_df.repartition("word").sortWithinPartitions("word")
    vectors_df = materialize(
        sorted_df.mapInArrow(merge_partial_sums, "word long, n long, context binary")
    )
    totals = np.zeros((2, dimensions + 1))
    for row in vectors_df.where("n = 0").collect():
        totals += np.frombuffer(row.context, np.int64).reshape(totals.shape)
    return WordVectors(
        vectors_df.where("n > 0"), *(totals[:, :-1] / np.maximum(totals[:, -1:], 1))
    )


def index_entries(
    words: np.ndarray, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and signs of each nonzero entry in the words' index vectors."""
    for entry in range(NONZEROS):
        bits = (words >> 16 * entry).astype(np.uint16).astype(np.int32)
        yield (bits >> 1) % dimensions, 2 * (bits & 1) - 1


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = hash_words(texts, with_marks=True)
    return hashes.view(np.int64), bounds


def _batch_word_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Group ``_hash_words`` results into chunks so repeated words are pre-aggregated locally."""
    chunk = []
    for batch in slice_text_batches(batches):
        chunk.append(_hash_words(batch["text"]))
        if sum(len(words) + len(bounds) for words, bounds in chunk) >= LOT_WORDS:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _partial_sums(
    slices: list[tuple], dimensions: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each word's count and sparse context sum within a chunk.

    A sum that would overflow int8 is split across several entries.
    """
    vocab = pd.Index(
        pd.unique(np.concatenate([pd.unique(words) for words, _ in slices]))
    )
    counts = np.zeros(len(vocab), int)
    sums = np.zeros(len(vocab) * dimensions, np.int32)
    for words, bounds in slices:
        word_ids = vocab.get_indexer(words)
        text_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        flat_idx = word_ids * dimensions
        np.add.at(counts, word_ids, 1)
        for pos, sign in index_entries(words, dimensions):
            for distance in range(1, window + 1):
                same_text = text_ids[distance:] == text_ids[:-distance]
                np.add.at(
                    sums,
                    flat_idx[:-distance] + pos[distance:],
                    sign[distance:] * same_text,
                )
                np.add.at(
                    sums,
                    flat_idx[distance:] + pos[:-distance],
                    sign[:-distance] * same_text,
                )

    for start in range(0, len(vocab), WORDS_PER_PASS):
        block = slice(start, start + WORDS_PER_PASS)
        contexts = sums.reshape(-1, dimensions)[block]
        flat_idx = np.flatnonzero(contexts)
        n_parts = (np.abs(contexts.take(flat_idx)) + 126) // 127
        flat_idx = np.repeat(flat_idx, n_parts)
        totals = contexts.take(flat_idx)
        values = np.sign(totals) * np.minimum(
            np.abs(totals) - 127 * positions_in_runs(n_parts), 127
        )
        bounds = np.searchsorted(flat_idx, np.arange(len(contexts) + 1) * dimensions)
        yield pa.record_batch(
            {
                "word": vocab.to_numpy()[block],
                "n": counts[block],
                "places": pack_runs((flat_idx % dimensions).astype(np.uint8), bounds),
                "sums": pack_runs(values.astype(np.int8), bounds),
            }
        )


def _sum_by_word(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge partial sums, which must be sorted by word, and yield ``(words, sums)``.

    Each row of ``sums`` holds a word's context sum followed by its count.
    """
    carry = np.zeros(0, np.int64), np.zeros((0, dimensions + 1), np.int64)
    for batch in batches:
        word_ids, words = pd.factorize(np.append(carry[0], batch["word"].to_numpy()))
        word_ids = word_ids[len(carry[0]) :]
        sums = np.zeros((len(words), dimensions + 1), np.int64)
        sums[: len(carry[0])] = carry[1]
        positions, bounds = unpack_runs(batch["places"], np.uint8)
        flat_idx = np.repeat(word_ids * (dimensions + 1), np.diff(bounds)) + positions
        np.add.at(
            sums.ravel(),
            flat_idx,
            unpack_runs(batch["sums"], np.int8)[0].astype(np.int64),
        )
        np.add.at(sums[:, -1], word_ids, batch["n"].to_numpy())
        yield words[:-1], sums[:-1]
        carry = words[-1:], sums[-1:]
    yield carry
