"""A spaced-seed index of a benchmark, in Spark SQL, with full recall and low fan-out per seed.

A spaced seed (Ma, Tromp and Li, 2002) hashes the tokens at the 1s of a mask and ignores those at
its 0s. It still matches when substitutions have broken every long run of equal tokens.

A seed in a stock phrase is a *hot* key: it would join every text containing the phrase to every
item containing it. Hot seeds are therefore *extended* with two nearby tokens. Any overlap that
contains the seed has two rarest matching tokens, and all other equally rare or rarer tokens in its
window are substituted. It is therefore enough to extend with each pair that still allows a full
overlap once those tokens are blanked out. If the pair is also frequent, the extended seed points
to the remaining tokens, which form a single passage shared by all those items.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.functions.sql import aggregate
from featurecast.llm.batches import sanitize_text
from featurecast.operators.lookup import broadcast_if_small, lookup_join
from featurecast.runtime.scratch import materialize

# For any 4 substitutions in 16 tokens, at least one of these masks matches on the other 12.
SEED_MASKS = ("11111", "111000101", "10100100011")

# Scripts without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han ideographs.
UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ" r"㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"

PASSAGE_ID = "xxhash64(tokens, needed) AS passage"


@dataclass(frozen=True)
class SeedIndex:
    """Materialized index tables. A *passage* is a whole item or a fragment shared by many items.

    * ``seeds``: each plain or extended ``seed``, with its ``passage`` and its position there,
      ``passage_place``. A hot seed appears once, with a null passage.
    * ``passages``: the ``tokens``, with blanked-out ones as empty strings, and the number of
      matching tokens ``needed``.
    * ``owners``: each ``item`` and ``item_id`` that contains the passage, and at what ``offset``.

    ``reach`` is the range of distances at which seeds are extended; it is empty if no seed is hot.
    """

    masks: Sequence[str]
    window: int
    reach: range
    seeds: DataFrame
    passages: DataFrame
    owners: DataFrame


def index_benchmark(
    benchmark: DataFrame,
    window: int = 16,
    substitutions: int = 4,
    masks: Sequence[str] = SEED_MASKS,
    crowd: int = 8,
) -> SeedIndex:
    """Index items (``item_id``, ``text``) to match ``window`` tokens with up to ``substitutions``.

    The masks must guarantee that every such match is found. A shorter item is matched in full, with
    as many substitutions as the masks tolerate; if no mask fits, it gets one of its own length.
    Items without tokens match nothing, and repeated items are deduplicated. A seed is hot if it
    occurs more than ``crowd`` times. This threshold affects performance but never results.
    """
    if max_tolerated_substitutions(masks, window, substitutions) < substitutions:
        raise ValueError(
            f"The masks can miss {substitutions} substitutions in {window} tokens"
        )
    if crowd < 1 or any(mask.count("1") < 2 for mask in masks):
        raise ValueError(
            "A crowd has at least one seed, and a mask at least two tokens"
        )
    tolerances = (
        max(max_tolerated_substitutions(masks, n, substitutions), 0)
        for n in range(window + 1)
    )
    min_matches = ", ".join(
        str(n - tolerated) for n, tolerated in enumerate(tolerances)
    )
    items = materialize(
        benchmark.select("item_id", tokenize("text"))
        .filter("size(tokens) > 0")
        .distinct()
        .selectExpr(
            "*", f"array({min_matches})[least(size(tokens), {window})] AS needed"
        )
        .selectExpr("*", PASSAGE_ID, "monotonically_increasing_id() AS item")
    )
    passages = items.select("passage", "tokens", "needed").distinct()
    passage_items = items.selectExpr("passage", "item", "item_id", "0 AS offset")

    min_mask_len = min(map(len, masks))
    short_lengths = (
        items.selectExpr("size(tokens) AS n").filter(f"n < {min_mask_len}").distinct()
    )
    exact_masks = ["1" * n for (n,) in sorted(short_lengths.collect())]
    seeds = generate_seeds(passages, "passage", masks, exact_masks).filter(
        "seed IS NOT NULL"
    )
    seeds = materialize(seeds.selectExpr("seed", "passage", "place AS passage_place"))
    index = SeedIndex(
        [*masks, *exact_masks], window, range(0), seeds, passages, passage_items
    )
    hot_seeds = materialize(
        seeds.groupBy("seed").count().filter(F.col("count") > crowd)
    )
    if hot_seeds.isEmpty():
        return index
    index_to_extend = replace(index, reach=range(min_mask_len - window, window))
    return _with_extended_seeds(index_to_extend, hot_seeds, crowd)


def max_tolerated_substitutions(masks: Sequence[str], length: int, limit: int) -> int:
    """Return the most substitutions in ``length`` tokens that always leave a seed intact.

    The result is capped at ``limit``, and is -1 if no mask fits.
    """
    seeds = [
        int(mask, 2) << shift
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    for count in range(limit + 1):
        for positions in combinations(range(length), count):
            substituted_bits = sum(1 << pos for pos in positions)
            if all(seed & substituted_bits for seed in seeds):
                return count - 1
    return limit


def tokenize(col_name: str) -> Column:
    """Split a text column into ``tokens``: lower-cased runs of letters and digits.

    Each character in ``UNSPACED_SCRIPTS`` is a separate token.
    """
    spaced = F.regexp_replace(
        F.lower(sanitize_text(col_name)), f"[{UNSPACED_SCRIPTS}]", " $0 "
    )
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), "").alias("tokens")


def generate_seeds(
    df: DataFrame, key: str, masks: Sequence[str], exact_masks: Sequence[str] = ()
) -> DataFrame:
    """Return a (``key``, ``place``, ``seed``) row for every mask at every token position.

    ``seed`` is null where the mask does not fit. A mask in ``exact_masks`` fits only rows with
    exactly its length.
    """

    def build_seed_sql(mask_idx, mask):
        token_refs = ", ".join(
            f"tokens[place + {i}]" for i, bit in enumerate(mask) if bit == "1"
        )
        condition = f"place + {len(mask)} <= size(tokens)"
        if mask_idx >= len(masks):
            condition += f" AND size(tokens) = {len(mask)}"
        return f"if({condition}, xxhash64({mask_idx}, {token_refs}), NULL)"

    seeds_sql = ", ".join(
        build_seed_sql(i, mask) for i, mask in enumerate([*masks, *exact_masks])
    )
    positions = df.selectExpr(
        key, "tokens", "explode(sequence(0, size(tokens))) AS place"
    )
    return positions.selectExpr(key, "place", f"explode(array({seeds_sql})) AS seed")


def neighbour_hash(seed: str, distance: str, token: str) -> str:
    """Return SQL that hashes a token at a given distance from a seed.

    An extended seed is the XOR of two such hashes.
    """
    return f"xxhash64({seed}, {distance}, {token})"


def _with_extended_seeds(
    index: SeedIndex, hot_seeds: DataFrame, crowd: int
) -> SeedIndex:
    flagged_seeds = lookup_join(index.seeds, hot_seeds, "seed", "passage")
    is_retained = "other.at = first.at OR other.n >= second.n"
    retained_pos = f"filter(near, other -> {is_retained}).at"
    blanked = f"transform(near, other -> struct(other.at, if({is_retained}, other.token, '') AS token))"
    fragment = f"slice(sort_array({blanked}).token, offset - array_min(near.at) + 1, last - offset + 1)"
    extensions = materialize(
        _select_seed_extensions(flagged_seeds.filter("count IS NOT NULL"), index)
        .selectExpr(
            "*",
            f"array_min({retained_pos}) AS offset",
            f"array_max({retained_pos}) AS last",
        )
        .selectExpr(
            "first.hash ^ second.hash AS seed",
            "passage AS whole",
            "passage_place",
            "offset",
            "needed",
            f"if(first.n > {crowd}, {fragment}, NULL) AS tokens",
        )
    )
    fragments = extensions.filter("tokens IS NOT NULL").selectExpr("*", PASSAGE_ID)
    seeds = (
        flagged_seeds.filter("count IS NULL")
        .drop("count")
        .union(hot_seeds.selectExpr("seed", "NULL", "NULL"))
        .union(
            extensions.filter("tokens IS NULL").select("seed", "whole", "passage_place")
        )
        .union(
            fragments.selectExpr("seed", "passage", "passage_place - offset").distinct()
        )
    )
    items = index.owners.selectExpr("passage AS whole", "item", "item_id")
    fragment_items = (
        fragments.select("whole", "passage", "offset").distinct().join(items, "whole")
    )
    return replace(
        index,
        seeds=materialize(seeds),
        passages=materialize(
            index.passages.union(fragments.select(index.passages.columns)).distinct()
        ),
        owners=materialize(
            index.owners.union(fragment_items.select(index.owners.columns)).distinct()
        ),
    )


def _select_seed_extensions(seeds: DataFrame, index: SeedIndex) -> DataFrame:
    """Return a row per seed occurrence and viable (``first``, ``second``) pair of nearby tokens.

    ``near`` lists all nearby tokens, rarest first. A token's ``n`` is the number of occurrences of
    the seed with that token at the same distance. On ties, the longer token is treated as rarer.
    """
    start = f"greatest(passage_place + {index.reach.start}, 0)"
    keys = ["seed", "passage", "passage_place", "needed"]
    neighbours = (
        f"slice(tokens, {start} + 1, passage_place + {index.reach.stop} - {start})"
    )
    tokens = (
        seeds.join(broadcast_if_small(index.passages), "passage")
        .selectExpr(*keys, f"posexplode({neighbours}) AS (i, token)")
        .selectExpr("*", f"{start} + i AS at")
        .selectExpr(
            "*", f"{neighbour_hash('seed', 'at - passage_place', 'token')} AS hash"
        )
    )
    counts = materialize(aggregate(tokens, ["hash"], {"n": "count(*)"}))
    rarest_first = {
        "near": "sort_array(collect_list(struct(n, -length(token), at, token, hash)))"
    }
    eligible = "slice(near, 1, greatest(size(near) - needed + 2, 0))"
    retained_pos = (
        "sort_array(array_append(slice(near.at, k + 1, size(near)), first.at))"
    )
    pair_pos = "first.at, second.at"
    extent = f"greatest(open[j + needed - 1], {pair_pos}) - least(open[j], {pair_pos})"
    return (
        aggregate(lookup_join(tokens, counts, "hash", "passage"), keys, rarest_first)
        .selectExpr("*", f"posexplode({eligible}) AS (k, second)")
        .selectExpr("*", "explode(slice(near, 1, k)) AS first")
        .selectExpr("*", f"explode(array({retained_pos})) AS open")
        .filter(
            f"exists(sequence(0, size(open) - needed), j -> {extent} < {index.window})"
        )
    )
