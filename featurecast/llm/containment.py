"""An exact set containment join between token sets and templates, in pure Spark SQL.

Uses prefix filtering: with tokens sorted by ascending frequency, a set that meets the threshold
must contain one of the template's first few tokens. Only these prefixes are indexed. A length
filter and a positional filter on the first shared token prune more candidates (Xiao et al., 2008).
"""

from pyspark.sql import DataFrame

from featurecast.functions.sql import aggregate
from featurecast.llm.bloom import split_by_bloom_filter
from featurecast.operators.lookup import lookup_join
from featurecast.runtime.scratch import materialize

TOKENS_BY_FREQUENCY = {
    "tokens": "sort_array(collect_list(struct(frequency, token))).token"
}


def containment_join(
    sets: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Join each set to every template whose tokens it covers by a fraction of at least ``threshold``.

    ``sets`` has a ``key`` of any type and ``templates`` a unique ``template``; both have ``tokens``,
    an array of distinct strings. Rows with the same key must have the same tokens and are
    deduplicated. Null and empty arrays never match, and the threshold is inclusive. Returns
    ``key``, ``template``, the ``shared`` tokens (rarest first) and their fraction, ``containment``.

    ``sets`` is scanned twice, to count tokens and to find candidates. Only candidates are shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    sets = sets.select("key", "tokens")
    template_tokens = templates.selectExpr("template", "explode(tokens) AS token")
    frequencies = materialize(
        _token_frequencies(sets, template_tokens.select("token").distinct())
    )
    ranked = aggregate(
        lookup_join(template_tokens, frequencies, "token", "template"),
        ["template"],
        TOKENS_BY_FREQUENCY,
    )
    min_overlap_expr = f"{min_required_tokens(threshold)} AS needed"
    sorted_templates = materialize(
        ranked.selectExpr("template", "tokens AS wanted", min_overlap_expr)
    )
    prefixes = sorted_templates.selectExpr(
        "template",
        "needed",
        "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS token",
    )
    probes = _ordered_candidates(sets, prefixes, frequencies).selectExpr(
        "*", "posexplode(tokens) AS (position, token)"
    )
    candidates = (
        lookup_join(probes, prefixes, "token", "key")
        .filter("size(tokens) >= needed")
        .filter("size(tokens) - position >= needed")
    )
    return (
        lookup_join(candidates, sorted_templates.drop("needed"), "template", "key")
        .selectExpr("*", "array_intersect(wanted, tokens) AS shared")
        .filter("size(shared) >= needed AND get(shared, 0) = token")
        .selectExpr(
            "key", "template", "shared", "size(shared) / size(wanted) AS containment"
        )
    )


def min_required_tokens(threshold: float) -> str:
    """Return a SQL expression for how many of a template's ``tokens`` must match to meet ``threshold``."""
    return f"greatest(int(ceil(round(size(tokens) * {threshold}D, 9))), 1)"


def _token_frequencies(sets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the sets containing each vocabulary ``token``. Other tokens cannot match a template."""
    prefiltered, _ = split_by_bloom_filter(
        sets.selectExpr("explode(tokens) AS token"), vocabulary, "xxhash64(token)"
    )
    counts = vocabulary.join(prefiltered.groupBy("token").count(), "token", "left")
    return counts.selectExpr("token", "coalesce(count, 0) AS frequency")


def _ordered_candidates(
    sets: DataFrame, prefixes: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return the sets that may contain a prefix token, keeping only template tokens, rarest first."""
    prefiltered, _ = split_by_bloom_filter(
        sets.selectExpr("*", "explode(tokens) AS token"), prefixes, "xxhash64(token)"
    )
    candidates = materialize(prefiltered.drop("token").distinct())
    candidate_tokens = candidates.selectExpr("key", "explode(tokens) AS token")
    matched = lookup_join(candidate_tokens, frequencies, "token", "key").filter(
        "frequency IS NOT NULL"
    )
    return aggregate(matched, ["key"], TOKENS_BY_FREQUENCY)
