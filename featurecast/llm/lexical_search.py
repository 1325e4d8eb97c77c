"""Exact top-k search using the no-random-access algorithm (Fagin, Lotem and Naor, 2003).

Posting lists are scanned sequentially in descending impact order. The postings read so far give a
lower bound on each document's score, and the next unread impacts give an upper bound. Each index
shard is searched independently and emits at most k documents per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurecast.functions.sql import aggregate, string
from featurecast.llm.batches import map_texts
from featurecast.llm.bloom import split_by_bloom_filter
from featurecast.llm.impact_index import DIRECTORY_TERM, tokenize_terms
from featurecast.llm.words import positions_in_runs, unpack_runs
from featurecast.operators.latest import top_per_group
from featurecast.operators.lookup import lookup_join
from featurecast.runtime.scratch import materialize

BLOCK_TERMS = 2**16
DEPTH_GROWTH = 3


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Return the top ``k`` documents for each query (``item_id``, ``text``).

    ``index`` is the output of ``build_index``. A score is the sum of weight times impact over the
    query's distinct terms, where a term that occurs in df of N documents has the IDF weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. Returns ``item_id``, 1-based ``rank``, ``doc_id``
    and ``score`` for scores above 0. Ties are broken by ``doc_id``, nulls last.

    Texts and queries are never truncated; null and empty ones match nothing. Duplicate documents
    are ranked separately, and duplicate queries are deduplicated. Other columns are ignored, and
    the result is empty if either input is. Each task searches one shard for a block of queries with
    about ``block_terms`` terms; the block size does not affect the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    deduped = queries.select("item_id", "text").distinct()
    tokenized_queries = materialize(
        map_texts(
            deduped, lambda texts: [tokenize_terms(texts)], "terms array<string>"
        ).selectExpr(
            "item_id",
            "monotonically_increasing_id() AS query",
            f"array_union(terms, array({string(DIRECTORY_TERM)})) AS terms",
        )
    )
    query_terms = tokenized_queries.selectExpr("query", "explode(terms) AS term")
    posting_lists = materialize(
        split_by_bloom_filter(index, query_terms, "xxhash64(term)")[0]
    )
    frequency_aggs = {"df": "sum(octet_length(slots) DIV 4)", "n_docs": "max(n_docs)"}
    weights = aggregate(posting_lists, ["term"], frequency_aggs).selectExpr(
        "term", "floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1))) AS weight"
    )
    block = F.pmod(
        F.xxhash64("query"), math.ceil(query_terms.count() / block_terms) or 1
    ).alias("block")
    by_block = query_terms.groupBy("term", block).agg(
        F.collect_list("query").alias("queries")
    )
    weighted_terms = materialize(by_block.join(weights, "term"))

    schema = StructType.fromDDL("query long, score long")
    hits = (
        lookup_join(posting_lists, weighted_terms, "term", "shard")
        .where("block IS NOT NULL")
        .groupBy("shard", "block")
        .applyInArrow(
            lambda group: _search_shard(group, k),
            schema.add("doc_id", index.schema["doc_ids"].dataType.elementType),
        )
    )
    top_k = top_per_group(
        hits, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank"
    )
    return top_k.join(tokenized_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


@dataclass(frozen=True)
class Shard:
    """Concatenated posting lists, their offsets, and each slot's minimum impact (``least``)."""

    slots: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray
    least: np.ndarray

    def best_slots(
        self, list_indices: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k slots and scores for the weighted posting lists; lower slots win ties.

        The scan depth grows until the k highest lower bounds are exact scores and no other slot's
        upper bound could displace the k-th result, even through a tie.
        """
        depth = k
        while True:
            lower, upper = self.score_intervals(list_indices, weights, depth)
            top_k = np.flatnonzero(lower >= max(np.sort(lower)[-k:][0], 1))
            top_k = top_k[np.argsort(-lower[top_k], kind="stable")[:k]]
            kth_score, kth_slot = (
                (lower[top_k[-1]], top_k[-1]) if len(top_k) == k else (0, 0)
            )
            is_unresolved = upper + (np.arange(len(upper)) < kth_slot) > kth_score
            is_unresolved[top_k] = upper[top_k] > lower[top_k]
            if not is_unresolved.any():
                return top_k, lower[top_k]
            depth *= DEPTH_GROWTH

    def score_intervals(
        self, list_indices: np.ndarray, weights: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds per slot from each list's first ``depth`` postings.

        A list in which a slot has not been seen can still contribute its next impact, unless that
        is below the slot's minimum impact, which proves that the slot is not in the list.
        """
        starts = self.bounds[list_indices]
        stops = self.bounds[list_indices + 1]
        n_read = np.minimum(stops - starts, depth)
        positions = np.repeat(starts, n_read) + positions_in_runs(n_read)
        slots = self.slots[positions]
        lower = np.zeros(len(self.least), np.int64)
        np.add.at(lower, slots, np.repeat(weights, n_read) * self.impacts[positions])

        next_impacts = self.impacts.take(starts + n_read, mode="clip") * (
            starts + n_read < stops
        )
        order = np.argsort(-next_impacts)
        max_remaining = np.append(0, np.cumsum((weights * next_impacts)[order]))
        upper = (
            lower
            + max_remaining[np.searchsorted(-next_impacts[order], -self.least, "right")]
        )
        is_double_counted = np.repeat(next_impacts, n_read) >= self.least[slots]
        np.subtract.at(
            upper, slots, np.repeat(weights * next_impacts, n_read) * is_double_counted
        )
        return lower, upper


def _search_shard(rows: pa.Table, k: int) -> pa.Table:
    slots, offsets = unpack_runs(rows["slots"], np.int32)
    impacts, _ = unpack_runs(rows["impacts"], np.int32)
    directory_idx = rows["term"].index(DIRECTORY_TERM).as_py()
    dir_span = slice(offsets[directory_idx], offsets[directory_idx + 1])
    shard = Shard(
        slots.astype(np.intp),
        impacts,
        offsets,
        impacts[dir_span][slots[dir_span].argsort()],
    )
    weights = rows["weight"].to_numpy()
    term_queries = rows["queries"].combine_chunks()
    query_lists = pd.Series(term_queries.value_parent_indices(), term_queries.flatten())
    query_lists = query_lists[
        (query_lists != directory_idx) & (weights[query_lists] > 0)
    ]

    hits = [np.zeros((3, 0), np.int64)]
    for query, list_indices in query_lists.groupby(level=0):
        top_slots, scores = shard.best_slots(
            list_indices.to_numpy(), weights[list_indices], k
        )
        hits.append(np.stack([np.full(len(top_slots), query), scores, top_slots]))
    queries, scores, top_slots = np.hstack(hits)
    doc_ids = rows["doc_ids"][directory_idx].values.take(top_slots)
    return pa.table({"query": queries, "score": scores, "doc_id": doc_ids})
