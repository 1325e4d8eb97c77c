"""License notice detection in pure Spark SQL, tolerant of rewording and line wrapping."""

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.functions.sql import aggregate, string, string_list
from featurecast.llm.batches import sanitize_text
from featurecast.llm.containment import containment_join, min_required_tokens
from featurecast.llm.license_notices import NOTICES, PHRASES
from featurecast.llm.verdicts import text_key, join_text_results
from featurecast.operators.lookup import lookup_join
from featurecast.runtime.frames import create_local_df
from featurecast.runtime.scratch import materialize

NAME_PATTERN = r"(?s)\{\{(.*?)\}\}"
BLOCK_KEYS = ["text_key", "start", "end"]


def find_notices(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.85,
    block_words: int = 96,
) -> DataFrame:
    """Find the blocks of each distinct text that contain a ``threshold`` of a template's words.

    ``templates`` has ``label`` and ``text``, and defaults to ``NOTICES``; rows with a null and
    duplicate rows are dropped. Blocks are ``block_words`` words long and overlap by half, so any
    notice of up to half that length fits entirely in one block, regardless of line wrapping. For a
    longer template, such as a full license, the block size is doubled until the same holds. Each
    distinct block size costs one additional join.

    Returns ``text_key``, the block's word offsets ``start`` and ``end``, ``label``, ``template`` (a
    hash of the template row), the ``shared`` words and their fraction of the template's words,
    ``containment``. Overlapping blocks have the same or an adjacent ``region``, regardless of size.

    A block can contain a short template's words by chance, or all except the license name. A match
    is therefore ``confirmed`` only if a window of twice the template's length also meets the
    threshold and contains every word in double braces, as in ``the {{Apache}} License``. The window
    stride is one eighth of the template's length, rounded up.
    """
    if block_words < 2 or block_words % 2:
        raise ValueError("A block has an even number of words, and at least two")
    if templates is None:
        templates = create_local_df(
            docs.sparkSession, NOTICES, "label string, text string"
        )
    prepared = materialize(_prepare_templates(templates, block_words // 2))
    steps = sorted(
        row.step for row in prepared.select("step").distinct().collect()
    ) or [1]
    matches_by_step = (
        containment_join(
            _split_into_blocks(docs, step), prepared.filter(f"step = {step}"), threshold
        )
        for step in steps
    )
    match_cols = ("template", "shared", "containment")
    matches = materialize(
        reduce(DataFrame.union, matches_by_step).select("key.*", *match_cols)
    )
    requirements = prepared.selectExpr(
        "template",
        "label",
        "names",
        "length",
        f"{min_required_tokens(threshold)} AS needed",
    )
    starts = "sequence(0, size(words) - 1, int(ceil(length / 8)))"
    overlaps = f"transform({starts}, at -> array_intersect(shared, slice(words, at + 1, 2 * length)))"
    meets_requirements = "size(held) >= needed AND size(array_except(names, held)) = 0"
    matches_with_words = matches.join(
        _matched_block_words(docs, matches).hint("merge"), BLOCK_KEYS
    )
    return lookup_join(
        matches_with_words, requirements, "template", "text_key"
    ).selectExpr(
        *BLOCK_KEYS,
        "label",
        *match_cols,
        f"start DIV {steps[-1]} AS region",
        f"exists({overlaps}, held -> {meets_requirements}) AS confirmed",
    )


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, **options
) -> DataFrame:
    """Detect licenses in each row's text by exact phrase or by notice template.

    Text is tokenized on ASCII punctuation and whitespace, with A to Z lowercased. ``n_base`` counts
    exact matches of ``phrases``, ``first_word`` and ``last_word`` are the positions of the first
    and last match, and ``base_labels`` lists their labels. ``labels`` adds those confirmed by
    ``find_notices``, which receives ``options``. A template is dropped if another one matches the
    same words of a block better; tied templates are all reported. ``score`` is 1 if a phrase
    matches, otherwise the highest containment of a reported template, or 0 if there is none.

    Texts are never truncated. A null or empty text has no words, null positions and empty label
    lists. Rows with null or duplicate ids all get a result, other columns are ignored, and empty
    input gives empty output.
    """
    positions = ", ".join(
        _phrase_positions(phrase.split(), label) for phrase, label in phrases.items()
    )
    phrase_matches = (
        docs.select("doc_id", text_key(), _split_words().alias("words"))
        .selectExpr(
            "*",
            f"array({positions})::ARRAY<ARRAY<STRUCT<at LONG, label STRING>>> AS places",
        )
        .selectExpr(
            "doc_id", "text_key", "size(words) AS n_words", "flatten(places) AS named"
        )
    )
    notice_labels = materialize(
        _select_best_labels(find_notices(docs, **options).filter("confirmed"))
    )
    all_labels = "array_union(named.label, coalesce(noticed, array()))"
    return lookup_join(phrase_matches, notice_labels, "text_key", "doc_id").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.at) AS first_word",
        "array_max(named.at) AS last_word",
        "array_join(sort_array(array_distinct(named.label)), ',') AS base_labels",
        f"array_join(sort_array({all_labels}), ',') AS labels",
        "if(size(named) > 0, 1D, coalesce(containment, 0D)) AS score",
    )


def _split_words(col_name: str = "text") -> Column:
    lowercased = F.translate(sanitize_text(col_name), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowercased, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _prepare_templates(templates: DataFrame, min_step: int) -> DataFrame:
    """Compute each template's ``tokens``, required ``names``, ``length`` and block ``step``."""
    doublings = f"if(size(words) > {min_step}, length(bin((size(words) - 1) DIV {min_step})), 0)"
    return (
        templates.select("label", "text")
        .dropna()
        .distinct()
        .withColumn(
            "marked",
            F.array_join(F.regexp_extract_all("text", F.lit(NAME_PATTERN)), " "),
        )
        .select(
            "label",
            "text",
            _split_words().alias("words"),
            _split_words("marked").alias("names"),
        )
        .selectExpr(
            "xxhash64(label, text) AS template",
            "label",
            "array_distinct(words) AS tokens",
            "names",
            "size(words) AS length",
            f"shiftleft({min_step}, {doublings}) AS step",
        )
    )


def _split_into_blocks(docs: DataFrame, step: int) -> DataFrame:
    """Return the distinct words of each block of ``2 * step`` words, keyed by text and span."""
    starts = f"sequence(0, greatest(size(words) - {step} - 1, 0), {step})"
    block = f"""struct(start AS start, least(start + {2 * step}, size(words)) AS end,
        array_distinct(slice(words, start + 1, {2 * step})) AS tokens)"""
    return (
        docs.select(text_key(), _split_words().alias("words"))
        .selectExpr("text_key", f"inline(transform({starts}, start -> {block}))")
        .selectExpr("struct(text_key, start, end) AS key", "tokens")
    )


def _matched_block_words(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each matched block's ``words`` in order. Only texts with a match are retokenized."""
    spans = aggregate(
        matches, ["text_key"], {"spans": "collect_set(struct(start, end))"}
    )
    block = """struct(span.start AS start, span.end AS end,
        slice(words, span.start + 1, span.end - span.start) AS words)"""
    return (
        join_text_results(docs.select("doc_id", "text"), materialize(spans))
        .filter("spans IS NOT NULL")
        .select("text_key", "spans", _split_words("doc.text").alias("words"))
        .selectExpr("text_key", f"inline(transform(spans, span -> {block}))")
        .distinct()
    )


def _phrase_positions(phrase: list[str], label: str) -> str:
    """Build SQL for a phrase's start positions in ``words``. A word prefilter skips most texts."""
    is_match = f"slice(words, at + 1, {len(phrase)}) = array({string_list(phrase)})"
    has_all_words = " AND ".join(
        f"array_contains(words, {string(word)})" for word in phrase
    )
    starts = f"filter(sequence(0, size(words)), at -> {is_match})"
    return f"transform(if({has_all_words}, {starts}, array()), at -> struct(at, {string(label)}))"


def _select_best_labels(matches: DataFrame) -> DataFrame:
    """Return the best-matching labels (``noticed``) and maximum ``containment`` per ``text_key``.

    Related licenses share most of their wording, and a block may contain only part of a notice. A
    match is therefore dropped if it is dominated: another match in the same or an overlapping block
    has all of its words, and either more words or a higher containment.
    """
    is_dominated = """one.start < other.end AND other.start < one.end
        AND size(array_except(one.shared, other.shared)) = 0
        AND (size(other.shared) > size(one.shared) OR other.containment > one.containment)"""
    exploded = matches.selectExpr(
        "*", "explode(sequence(region - 1, region + 1)) AS seen_from"
    )
    region_aggs = {
        "found": "collect_list(struct(region, start, end, label, shared, containment))"
    }
    is_best = f"one.region = seen_from AND NOT exists(found, other -> {is_dominated})"
    best_matches = aggregate(
        exploded, ["text_key", "seen_from"], region_aggs
    ).selectExpr("text_key", f"inline(filter(found, one -> {is_best}))")
    text_aggs = {"noticed": "collect_set(label)", "containment": "max(containment)"}
    return aggregate(best_matches, ["text_key"], text_aggs)
