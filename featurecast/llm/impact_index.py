"""An inverted index with size-bounded shards and impact-ordered posting lists.

Each shard indexes texts from a single input partition, so building it needs no shuffle, and a
term that occurs in every text is spread over all shards. The index is an ordinary DataFrame: write
it to Parquet to reuse it across searches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from featurecast.llm.batches import map_batches, map_texts, slice_text_batches
from featurecast.llm.words import pack_runs, utf8_bytes

SHARD_BYTES = 2**23
POSTING_LISTS_PER_BATCH = 2**14
POSTING_LIST_SCHEMA = (
    "shard long, term string, n_docs long, slots binary, impacts binary"
)

# Sentinel term for each shard's directory row. It never occurs in a text.
DIRECTORY_TERM = ""

# Lookup table from each byte to its normalized value in a term, or 0 for a delimiter.
TERM_BYTES = np.array(
    [byte * (byte > 127 or chr(byte).isalnum()) for byte in bytes(range(256)).lower()],
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores and ties are reproducible across platforms.

    The k1 parameter is given in tenths and b in percent.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def length_norms(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return ``1 - b + b * length / mean length`` for each text length, in percent."""
        scaled_lengths = (
            self.b_percent * n * n_docs // n_terms for n in lengths.tolist()
        )
        return (
            100 - self.b_percent + np.fromiter(scaled_lengths, np.int64, len(lengths))
        )

    def impacts(self, tf: np.ndarray | int, norms: np.ndarray) -> np.ndarray:
        """Return a term's score contribution per unit of term weight, from 0 to one million."""
        return 10**9 * tf // (1000 * tf + self.k1_tenths * norms)


def tokenize_terms(texts: pa.Array) -> pa.ListArray:
    """Split each text into terms on ASCII punctuation and whitespace, lowercasing ASCII letters."""
    data, offsets = utf8_bytes(texts)
    data = TERM_BYTES.take(data)
    in_term = data > 0
    continues_term = np.concatenate([[False], in_term[:-1] & in_term[1:], [False]])
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[: len(data)])
    sizes = np.flatnonzero(in_term & ~continues_term[1 : len(data) + 1]) + 1 - starts
    terms = pack_runs(data[in_term], np.append(0, np.cumsum(sizes))).view(pa.string())
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), terms)


def build_index(
    docs: DataFrame, bm25: Bm25 = Bm25(), shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Build one row per ``shard`` and ``term``, with packed ``slots`` and descending ``impacts``.

    A slot is a row's position in its shard, ordered by ``doc_id`` with nulls last. The
    ``DIRECTORY_TERM`` row stores each slot's id in ``doc_ids``, and its impacts are the minimum any
    term can have in that slot. ``n_docs`` is the total number of rows with at least one term; each
    row counts as a separate document.
    """
    lengths = map_texts(
        docs.select("text"),
        lambda texts: [tokenize_terms(texts).value_lengths()],
        "n int",
    )
    n_docs, n_terms = lengths.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()

    def index_partition(batches):
        first_shard = TaskContext.get().partitionId() << 32
        for shard, rows in enumerate(
            slice_text_batches(batches, shard_bytes), first_shard
        ):
            yield from _build_posting_lists(
                rows.sort_by("doc_id"), shard, bm25, n_docs, n_terms
            )

    doc_ids_type = ArrayType(docs.schema["doc_id"].dataType)
    schema = StructType.fromDDL(POSTING_LIST_SCHEMA).add("doc_ids", doc_ids_type)
    return map_batches(docs.select("doc_id", "text"), index_partition, schema)


def _build_posting_lists(
    rows: pa.RecordBatch, shard: int, bm25: Bm25, n_docs: int, n_terms: int
) -> Iterator[pa.RecordBatch]:
    doc_terms = pa.concat_arrays(
        [tokenize_terms(batch["text"]) for batch in slice_text_batches([rows])]
    )
    lengths = doc_terms.value_lengths().to_numpy()
    encoded = doc_terms.flatten().dictionary_encode()
    norms = bm25.length_norms(lengths, n_docs, n_terms)
    slots = np.arange(len(rows))
    occurrences = (encoded.indices.to_numpy() + np.int64(1)) * len(rows) + np.repeat(
        slots, lengths
    )
    # Term id 0 is reserved for the directory, which is counted once for every text.
    pairs, tf = np.unique(np.append(slots, occurrences), return_counts=True)
    term_ids, slots = np.divmod(pairs, len(rows))
    inverted_impacts = 10**6 - bm25.impacts(tf, norms[slots])
    sort_keys, slots = np.divmod(
        np.sort((term_ids << 20 | inverted_impacts) * len(rows) + slots), len(rows)
    )
    n_lists = len(encoded.dictionary) + 1
    offsets = np.searchsorted(term_ids, np.arange(n_lists + 1))
    posting_lists = pa.record_batch(
        {
            "shard": np.full(n_lists, shard),
            "term": pa.concat_arrays([pa.array([DIRECTORY_TERM]), encoded.dictionary]),
            "n_docs": np.full(n_lists, n_docs),
            "slots": pack_runs(slots.astype(np.int32), offsets),
            "impacts": pack_runs((10**6 - sort_keys % 2**20).astype(np.int32), offsets),
            "doc_ids": pa.ListArray.from_arrays(
                [0, *[len(rows)] * n_lists], rows["doc_id"]
            ),
        }
    )
    return (
        posting_lists.slice(start, POSTING_LISTS_PER_BATCH)
        for start in range(0, n_lists, POSTING_LISTS_PER_BATCH)
    )
