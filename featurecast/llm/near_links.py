"""Link distinct texts whose weighted or unweighted Jaccard similarity reaches a threshold.

Under TF-IDF, the shingles shared by a cluster of near duplicates lose weight as the cluster grows,
while each copy's edits keep theirs. Each text is therefore represented by two *nodes*: an even one
with TF-IDF weights, and an odd one with uniform weights that do not depend on other texts. Even and
odd nodes are never compared, and an edge of either type links the underlying texts.

Texts whose sketches match on a band share an LSH *bucket*. Every pair in a bucket is covered, but
pairs are never materialized and the load per task is bounded:

1. A hot bucket may come from a template shared by many different texts, so its texts are rebucketed
   by their rarest shingles. Any similar pair must share one (prefix filtering, Xiao et al., 2008).
2. Texts that remain in hot buckets are often a single near-duplicate cluster. Each is sent to two
   small comparison groups (``meeting``) for exact verification, which merges such a cluster into
   one connected component (``class``) in linear time.
3. Within a bucket, the unresolved pairs are covered by *tiles* of bounded size, where the sketches
   are used to prune pairs that cannot reach the threshold.
4. The remaining candidate pairs are verified exactly. Related texts are grouped into a *cell* and
   compared cell by cell, so a text is shuffled once rather than once per pair.

At threshold t, a text's required overlap (``need``) is t / (1 + t) of its weight, and the overlap
of two similar texts must reach the sum of their ``need`` values. A text's ``surplus`` is its
maximum possible overlap minus twice its ``need``. The surpluses of a similar pair thus sum to at
least 0: two texts with negative surplus never have to be compared, and a text with negative surplus
can only match one whose ``need`` is smaller by at least that deficit.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurecast.functions.sql import aggregate
from featurecast.llm.components import EDGE_SCHEMA, connected_components
from featurecast.llm.shingles import FLOAT_TOLERANCE, unpack_bags
from featurecast.llm.weighted_minhash import (
    SAMPLE_TYPE,
    Banding,
    WeightedJaccardScorer,
    WeightedMinHashSampler,
)
from featurecast.llm.words import utf8_bytes
from featurecast.operators.lookup import broadcast_if_small, lookup_join
from featurecast.runtime.scratch import materialize

BLOCK_TEXTS = 512
MEMBER_COLUMNS = ("bucket", "node", "load", "need", "surplus")


def link_similar_texts(
    bags: DataFrame, banding: Banding, block_bytes: int, seed: int
) -> DataFrame:
    """Return the connected components of similar texts as (``node``, ``parent``) rows.

    ``bags`` is the materialized output of ``build_weighted_bags``, with an integer ``node`` id.

    Each bucket block or cell holds about ``block_bytes`` of shingles or ``BLOCK_TEXTS`` texts,
    whichever is less. This only affects how the work is partitioned, never the result.
    """
    bags = _expand_weightings(bags, banding)
    sketches = materialize(_compute_sketches(bags, banding, block_bytes, seed))
    members = unresolved_members = _filter_candidate_buckets(
        _band_buckets(sketches, banding)
    )
    verify = partial(_verify_candidates, bags=bags, sketches=sketches, banding=banding)
    components = members.selectExpr("node", "node AS parent").limit(0)
    hot_members = members.filter("bucket_load > 1")
    if hot_members.count():
        hot_nodes = broadcast_if_small(hot_members.select("node", "load").distinct())
        prefix_members = _filter_candidate_buckets(
            materialize(_prefix_buckets(bags.join(hot_nodes, "node"), banding))
        )
        still_hot_nodes = (
            prefix_members.filter("bucket_load > 1").select("node").distinct()
        )
        components = connected_components(
            verify(_sample_hot_bucket_blocks(hot_members.join(still_hot_nodes, "node")))
        )
        unresolved_members = members.filter("bucket_load <= 1").union(prefix_members)
    tiles = _assign_tiles(
        unresolved_members, materialize(_assign_cells(members, sketches, components))
    )
    return connected_components(
        verify(_screen_candidates(tiles, banding)).union(components)
    )


def _expand_weightings(bags: DataFrame, banding: Banding) -> DataFrame:
    """Expand text n into nodes 2n and 2n + 1, drop nodes that cannot match, and add ``need``."""
    tfidf_fields = "2 * node, weights, total, shared"
    uniform_fields = "2 * node + 1, plain_weights, plain_total, plain_shared"
    return (
        bags.selectExpr(
            "shingles",
            f"stack(2, {tfidf_fields}, {uniform_fields}) AS (node, weights, total, shared)",
        )
        .filter(
            F.col("shared") > (banding.threshold - FLOAT_TOLERANCE) * F.col("total")
        )
        .withColumn(
            "need", banding.threshold / (1 + banding.threshold) * F.col("total")
        )
    )


def _compute_sketches(
    bags: DataFrame, banding: Banding, block_bytes: int, seed: int
) -> DataFrame:
    """Compute ``load`` (fraction of a block), ``need``, ``surplus`` and ``sketch`` per ``node``."""
    sampler = WeightedMinHashSampler(banding.samples, seed)

    def sketch_batches(batches):
        for batch in batches:
            surplus = _overlap_surplus(
                batch["shared"].to_numpy(), batch["total"].to_numpy(), banding
            )
            sketches = [sampler.sketch(bag).tobytes() for bag in unpack_bags(batch)]
            columns = [batch["node"], batch["load"], batch["need"], surplus, sketches]
            yield pa.record_batch(columns, [*MEMBER_COLUMNS[1:], "sketch"])

    slots_expr = f"least(ceil(octet_length(shingles) / {block_bytes} * {BLOCK_TEXTS}), {BLOCK_TEXTS})"
    bags_with_load = bags.selectExpr(
        "*", f"double({slots_expr}) / {BLOCK_TEXTS} AS load"
    )
    schema = "node long, load double, need double, surplus double, sketch binary"
    return bags_with_load.mapInArrow(sketch_batches, schema)


def _overlap_surplus(
    max_overlap: np.ndarray, total_weight: np.ndarray, banding: Banding
) -> np.ndarray:
    return (
        max_overlap
        - (2 * banding.threshold / (1 + banding.threshold) - FLOAT_TOLERANCE)
        * total_weight
    )


def _band_buckets(sketches: DataFrame, banding: Banding) -> DataFrame:
    """Assign each text to one LSH bucket per band, returning ``MEMBER_COLUMNS``."""
    band_bytes = banding.rows * SAMPLE_TYPE.itemsize
    band_starts = range(1, banding.bands * band_bytes, band_bytes)
    bucket_keys = [
        f"xxhash64({start}, node % 2, substring(sketch, {start}, {band_bytes}))"
        for start in band_starts
    ]
    return sketches.selectExpr(
        f"explode(array({', '.join(bucket_keys)})) AS bucket", *MEMBER_COLUMNS[1:]
    )


def _prefix_buckets(bags: DataFrame, banding: Banding) -> DataFrame:
    """Assign each text to one bucket per prefix shingle, returning ``MEMBER_COLUMNS``.

    The prefix contains every shingle that could be the rarest one shared with a similar text. The
    surplus in each bucket counts only the weight from that shingle onward.
    """

    def explode_prefixes(batches):
        for batch in batches:
            prefixes = []
            for shingles, weights in unpack_bags(batch):
                suffix_sums = np.cumsum(weights[::-1])[::-1]
                suffix_sums = suffix_sums[
                    suffix_sums
                    >= (banding.threshold - FLOAT_TOLERANCE) * suffix_sums[0]
                ]
                prefixes.append(
                    (
                        shingles[: len(suffix_sums)],
                        _overlap_surplus(suffix_sums, suffix_sums[0], banding),
                    )
                )
            buckets, surplus = map(np.concatenate, zip(*prefixes, strict=True))
            row_indices = np.repeat(
                np.arange(len(batch)), [len(prefix) for prefix, _ in prefixes]
            )
            members = batch.select(["node", "load", "need"]).take(row_indices)
            buckets = buckets.view(np.int64) ^ (members["node"].to_numpy() % 2)
            yield pa.record_batch([buckets, *members.columns, surplus], MEMBER_COLUMNS)

    schema = "bucket long, node long, load double, need double, surplus double"
    return bags.select("node", "load", "need", "shingles", "weights").mapInArrow(
        explode_prefixes, schema
    )


def _filter_candidate_buckets(members: DataFrame) -> DataFrame:
    """Keep members that may have a match in their bucket, adding ``leader`` and ``bucket_load``.

    Buckets with identical members are deduplicated, keeping the one with the largest surplus.
    """
    aggregations = {
        "leader": "min(node)",
        "size": "count(*)",
        "roll": "bit_xor(xxhash64(node))",
        "bucket_load": "sum(load)",
        "best": "max(surplus)",
        "least_need": "min(need)",
    }
    candidate_buckets = aggregate(members, ["bucket"], aggregations).filter(
        "size > 1 AND best >= 0"
    )
    distinct_buckets = aggregate(
        candidate_buckets,
        ["leader", "size", "roll", "bucket_load", "least_need"],
        {"bucket": "max(struct(best, bucket)).bucket", "best": "max(best)"},
    )
    members_with_stats = lookup_join(
        members, materialize(distinct_buckets.drop("size", "roll")), "bucket", "node"
    )
    candidates = members_with_stats.filter(
        "surplus + least(best, need - least_need) >= 0"
    )
    return materialize(candidates.drop("best", "least_need"))


def _sample_hot_bucket_blocks(hot_members: DataFrame) -> DataFrame:
    """Assign each text to a random block in each of up to two of its hot buckets."""
    block_key = "xxhash64(bucket, pmod(xxhash64(node, bucket), ceil(bucket_load)))"
    candidate_blocks = (
        f"collect_list(struct(xxhash64(bucket, node) AS draw, {block_key} AS meeting))"
    )
    return (
        hot_members.groupBy("node")
        .agg(F.expr(f"slice(sort_array({candidate_blocks}), 1, 2) AS chosen"))
        .selectExpr(
            "explode(chosen.meeting) AS meeting",
            "node",
            "node AS side",
            "node AS class",
        )
    )


def _assign_cells(
    members: DataFrame, sketches: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``node``, ``sketch``, ``class`` and ``cell`` for every text that shares a bucket.

    A text's ``family`` is the minimum node id within two bucket hops. Each family is
    hash-partitioned into as many cells as its load requires. Texts already in a component get
    separate cells from the rest. Otherwise every cell of a large component would contain an
    unlinked text and have to be compared with every other cell.
    """
    min_leaders = members.groupBy("node").agg(F.min("leader").alias("family"))
    min_family = F.min("family").alias("family")
    bucket_families = materialize(
        members.join(min_leaders, "node").groupBy("bucket").agg(min_family)
    )
    node_families = (
        lookup_join(members, bucket_families, "bucket", "node")
        .groupBy("node")
        .agg(min_family)
    )
    family_members = materialize(
        sketches.join(node_families, "node")
        .withColumn("text", F.expr("node DIV 2"))
        .join(components.withColumnRenamed("node", "text"), "text", "left")
        .withColumn("family", F.expr("xxhash64(family, parent IS NULL)"))
    )
    cell_counts = family_members.groupBy("family").agg(
        F.ceil(F.sum("load")).alias("cells")
    )
    return lookup_join(family_members, cell_counts, "family", "node").selectExpr(
        "node",
        "sketch",
        "coalesce(parent, text) AS class",
        "xxhash64(family, pmod(xxhash64(node), cells)) AS cell",
    )


def _assign_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replicate each bucket's texts into two-block tiles so every unresolved pair shares a tile.

    In a hot bucket, all texts in a block have the same ``kind`` bitmask: 1 flags a negative surplus
    and 2 flags the bucket's largest component. Kinds that share a bit need not be compared.
    """
    members_with_cells = materialize(
        members.select(*MEMBER_COLUMNS).join(nodes, "node")
    )
    component_aggs = {"load": "sum(load)", "short": "sum(if(surplus < 0, load, 0))"}
    bucket_aggs = {
        "classes": "count(*)",
        "held": "sum(load)",
        "short": "sum(short)",
        "largest": "max(struct(load, class, short))",
    }
    largest_nonnegative_load = "largest.load - largest.short"
    kind_loads = (
        f"held - short - ({largest_nonnegative_load})",
        "short - largest.short",
        largest_nonnegative_load,
        "largest.short",
    )
    block_counts = f"if(held > 1, array({', '.join(f'ceil({load})' for load in kind_loads)}), array(1L))"
    bucket_layout = materialize(
        aggregate(
            aggregate(members_with_cells, ["bucket", "class"], component_aggs),
            ["bucket"],
            bucket_aggs,
        )
        .filter("classes > 1")
        .selectExpr("bucket", "largest.class AS largest", f"{block_counts} AS blocks")
    )
    kind_expr = "if(size(blocks) > 1, int(surplus < 0) + 2 * int(class = largest), 0)"
    return (
        lookup_join(members_with_cells, bucket_layout, "bucket", "node")
        .selectExpr(
            "*", f"{kind_expr} AS kind", "posexplode(blocks) AS (other, other_blocks)"
        )
        .filter("(kind & other) = 0 AND other_blocks > 0")
        .selectExpr(
            "*",
            "kind + 4 * pmod(xxhash64(node), blocks[kind]) AS block",
            "explode(sequence(bigint(other), 4 * other_blocks - 1, 4)) AS partner",
        )
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "if(block = partner, node, block) AS side",
            "node",
            "class",
            "cell",
            "surplus",
            "sketch",
        )
    )


def _screen_candidates(tiles: DataFrame, banding: Banding) -> DataFrame:
    """Assign each text to a comparison group for every cell where its sketch has a likely match."""

    def find_candidate_cells(batch, offsets):
        node, cell, surplus = (
            batch[name].to_numpy() for name in ("node", "cell", "surplus")
        )
        side = batch["side"].to_numpy()
        component = batch["class"].to_numpy()
        sketches = _sketch_matrix(batch)
        for start, stop in pairwise(offsets):
            for i in range(start, stop):
                is_unresolved = (side[start:stop] != side[i]) & (
                    component[start:stop] != component[i]
                )
                candidates = start + np.flatnonzero(
                    is_unresolved & (surplus[start:stop] >= -surplus[i])
                )
                likely_matches = candidates[
                    banding.promising(sketches[i], sketches[candidates])
                ]
                for other_cell in set(cell[likely_matches].tolist()):
                    yield node[i], component[i], cell[i], other_cell

    return (
        _map_groups(
            tiles,
            "tile",
            find_candidate_cells,
            "node long, class long, cell long, other long",
        )
        .distinct()
        .selectExpr(
            "xxhash64(least(cell, other), greatest(cell, other)) AS meeting",
            "node",
            "if(cell = other, node, cell) AS side",
            "class",
        )
    )


def _verify_candidates(
    meetings: DataFrame, bags: DataFrame, sketches: DataFrame, banding: Banding
) -> DataFrame:
    """Return edges, by text id, between similar nodes on different sides of a comparison group.

    Pairs that are already connected are skipped, so a group yields fewer edges than it has texts.
    """

    def find_edges(batch, offsets):
        node = batch["node"].to_numpy()
        side = batch["side"].to_numpy()
        sketch_matrix = _sketch_matrix(batch)
        bag_iter = unpack_bags(batch)
        for start, stop in pairwise(offsets):
            scorer = WeightedJaccardScorer([next(bag_iter) for _ in range(start, stop)])
            group_sides = side[start:stop]
            group_sketches = sketch_matrix[start:stop]
            component = batch["class"].to_numpy()[start:stop].copy()
            for i in range(stop - start - 1):
                is_unresolved = (group_sides[i:] != group_sides[i]) & (
                    component[i:] != component[i]
                )
                candidates = i + np.flatnonzero(is_unresolved)
                candidates = candidates[
                    banding.promising(group_sketches[i], group_sketches[candidates])
                ]
                if not len(candidates):
                    continue
                for j in candidates[
                    scorer.similarities(i, candidates) >= banding.threshold
                ]:
                    if component[j] != component[i]:
                        component[component == component[j]] = component[i]
                        yield node[start + j] // 2, node[start + i] // 2

    group_members = materialize(
        meetings.join(sketches.select("node", "sketch"), "node")
    )
    node_bags = bags.select("node", "shingles", "weights")
    members_with_bags = node_bags.join(broadcast_if_small(group_members), "node")
    return _map_groups(members_with_bags, "meeting", find_edges, EDGE_SCHEMA)


def _map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, list[int]], Iterator[tuple[int, ...]]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of bounded-size groups, passing the rows and the group offsets."""
    column_names = StructType.fromDDL(schema).names

    def process_batches(batches):
        for batch in batches:
            groups = batch.column(0)
            offsets = [0, *groups.value_lengths().to_numpy().cumsum().tolist()]
            results = set(
                func(pa.RecordBatch.from_struct_array(groups.flatten()), offsets)
            )
            columns = (
                np.array(list(results), np.int64)
                .reshape(-1, len(column_names))
                .T.copy()
            )
            yield pa.record_batch(list(columns), column_names)

    collected_rows = F.collect_list(F.struct(*df.drop(key).columns)).alias("rows")
    groups = (
        df.repartition(key).groupBy(key).agg(collected_rows).filter("size(rows) > 1")
    )
    return groups.select("rows").mapInArrow(process_batches, schema)


def _sketch_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return utf8_bytes(batch["sketch"])[0].view(SAMPLE_TYPE).reshape(len(batch), -1)
