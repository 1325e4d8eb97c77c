"""Detect benchmark passages in training texts using spaced seeds, in pure Spark SQL.

Texts are joined to benchmark items on their seeds, and the tokens around each hit are compared. See
``seed_index`` for why no overlap is missed and why cost stays linear even for a ubiquitous phrase.
"""

from pyspark.sql import DataFrame

from featurecast.functions.sql import aggregate
from featurecast.llm.bloom import FILTER_WORDS, split_by_bloom_filter
from featurecast.llm.seed_index import (
    SeedIndex,
    index_benchmark,
    neighbour_hash,
    generate_seeds,
    tokenize,
)
from featurecast.llm.verdicts import (
    text_key,
    join_text_results_to_ids,
    join_text_results,
    exclude_texts,
)
from featurecast.operators.lookup import lookup_join
from featurecast.runtime.scratch import materialize


def find_overlaps(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Find every alignment where a distinct text overlaps a benchmark item (``item_id``, ``text``).

    An overlap is a window of item tokens that matches the text with no gaps and few mismatches.
    ``options`` accepts those of ``index_benchmark``, plus two that only affect performance:

    * ``filter_words``: size, in 64-bit words, of the Bloom filter that prefilters the texts' seeds
      to reduce the shuffle. Allow about one word per benchmark token.
    * ``alignments_per_row``: approximate number of a text's alignments to verify per batch.

    Returns ``text_key``, ``item_id``, the token span ``start`` to ``end`` in the text,
    ``item_start`` and ``matched_tokens``, the number of matching tokens in overlapping windows.
    """
    index, matches = _search_passages(docs, benchmark, **options)
    item_matches = lookup_join(
        materialize(matches.distinct()), index.owners, "passage", "text_key"
    )
    return aggregate(
        item_matches.selectExpr(
            "text_key", "item", "item_id", "shift - offset AS shift", "places"
        ),
        ["text_key", "item", "item_id", "shift"],
        {"places": "array_distinct(flatten(collect_list(places)))"},
    ).selectExpr(
        "text_key",
        "item_id",
        "array_min(places) AS start",
        "array_max(places) + 1 AS end",
        "array_min(places) - shift AS item_start",
        "size(places) AS matched_tokens",
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_overlaps`` and maximum ``matched_tokens``.

    ``options`` are passed to ``find_overlaps``. Texts are searched in full, for items of any
    length. Null and empty texts are never flagged, and an empty benchmark flags nothing. Rows with
    null or duplicate ids each get a result, other columns are ignored, and empty input gives empty
    output.
    """
    aggregations = {"n_overlaps": "count(*)", "matched_tokens": "max(matched_tokens)"}
    overlap_stats = aggregate(
        find_overlaps(docs, benchmark, **options), ["text_key"], aggregations
    )
    return join_text_results_to_ids(docs, materialize(overlap_stats)).selectExpr(
        "doc_id",
        "n_overlaps IS NOT NULL AS contaminated",
        "coalesce(n_overlaps, 0) AS n_overlaps",
        "coalesce(matched_tokens, 0) AS matched_tokens",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows in which ``find_overlaps`` would find an overlap, leaving the rest unchanged.

    A passage shared by many items is matched once per text and never expanded to those items.
    """
    return exclude_texts(docs, _search_passages(docs, benchmark, **options)[1])


def _search_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    filter_words: int = FILTER_WORDS,
    alignments_per_row: int = 1024,
    **options,
) -> tuple[SeedIndex, DataFrame]:
    """Index the benchmark and return the index with the verified matches of its passages."""
    index = index_benchmark(benchmark, **options)
    candidates = _find_candidate_alignments(
        docs, index, filter_words, alignments_per_row
    )
    candidates = lookup_join(
        candidates, index.passages, "passage", "text_key"
    ).selectExpr(
        "text_key",
        "struct(passage, shift, low, needed, slice(tokens, low + 1, high - low) AS wanted) AS note",
    )
    return index, _verify_alignments(
        _join_text_tokens(docs, candidates, alignments_per_row), index.window
    )


def _find_candidate_alignments(
    docs: DataFrame, index: SeedIndex, filter_words: int, batch_size: int
) -> DataFrame:
    """Return the passage token range to verify per ``text_key``, ``passage`` and ``shift`` with a hit."""

    def match_seeds(seeds):
        prefiltered, _ = split_by_bloom_filter(seeds, index.seeds, "seed", filter_words)
        indexed_seeds = index.seeds.selectExpr("*", "passage IS NULL AS is_crowded")
        return lookup_join(
            materialize(prefiltered.distinct()), indexed_seeds, "seed", "text_key"
        )

    hits = match_seeds(
        generate_seeds(
            docs.select(text_key(), tokenize("text")), "text_key", index.masks
        )
    )
    if index.reach:
        frequent_hits = hits.filter("is_crowded").selectExpr(
            "text_key", "struct(place, seed) AS note"
        )
        hits = hits.union(
            match_seeds(
                _extend_seeds(_join_text_tokens(docs, frequent_hits, batch_size), index)
            )
        )
    aligned = hits.filter("NOT is_crowded").selectExpr(
        "*", "place - passage_place AS shift"
    )
    bounds = {
        "low": f"greatest(min(passage_place) - {index.window}, 0)",
        "high": f"max(passage_place) + {index.window}",
    }
    return aggregate(aligned, ["text_key", "passage", "shift"], bounds)


def _extend_seeds(df: DataFrame, index: SeedIndex) -> DataFrame:
    """Extend each seed in ``notes`` with every pair of tokens that can share a window with it."""
    hash_expr = neighbour_hash(
        "note.seed", "distance", "get(tokens, note.place + distance)"
    )
    neighbours_expr = f"transform(sequence({index.reach[0]}, {index.reach[-1]}), distance -> {hash_expr})"
    return (
        df.selectExpr(
            "text_key",
            f"inline(transform(notes, note -> (note.place, {neighbours_expr})))",
        )
        .toDF("text_key", "place", "near")
        .selectExpr("*", "posexplode(near) AS (i, first)")
        .selectExpr("*", f"explode(slice(near, i + 2, {index.window - 1})) AS second")
        .selectExpr("text_key", "place", "first ^ second AS seed")
    )


def _join_text_tokens(
    docs: DataFrame, candidates: DataFrame, batch_size: int
) -> DataFrame:
    """Join each ``note`` to its text's ``tokens``, in ``notes`` arrays of about ``batch_size``."""
    candidates = materialize(candidates.selectExpr("*", "xxhash64(note) AS draw"))
    bucket_counts = aggregate(
        candidates, ["text_key"], {"lots": f"ceil(count(*) / {batch_size})"}
    ).filter("lots > 1")
    salted = lookup_join(candidates, bucket_counts, "text_key", "draw").selectExpr(
        "*", "pmod(draw, lots) AS lot"
    )
    batched = aggregate(salted, ["text_key", "lot"], {"notes": "collect_list(note)"})
    joined = join_text_results(
        docs.select("doc_id", "text"), materialize(batched.drop("lot"))
    )
    return joined.filter("notes IS NOT NULL").select(
        "text_key", "notes", tokenize("doc.text")
    )


def _verify_alignments(df: DataFrame, window: int) -> DataFrame:
    """Compare actual tokens and return the matching text positions in valid overlaps as ``places``."""
    positions_expr = (
        "array_distinct(flatten(transform(runs, j -> slice(equal, j + 1, needed))))"
    )
    return (
        df.selectExpr("text_key", "tokens", "inline(notes)")
        .selectExpr(
            "text_key",
            "passage",
            "shift",
            "needed",
            """filter(sequence(low + shift, low + shift + size(wanted) - 1),
                      i -> wanted[i - shift - low] <=> get(tokens, i)) AS equal""",
        )
        .selectExpr(
            "*",
            f"""explode(array(filter(sequence(0, size(equal)),
                    j -> get(equal, j + needed - 1) - get(equal, j) < {window}))) AS runs""",
        )
        .filter("size(runs) > 0")
        .selectExpr("text_key", "passage", "shift", f"{positions_expr} AS places")
    )
