"""Cluster exact and near duplicates using weighted MinHash over TF-IDF shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.functions.sql import aggregate
from featurecast.llm.batches import sanitize_text
from featurecast.llm.near_links import link_similar_texts
from featurecast.llm.shingles import CHUNK_BYTES, Weighting, build_weighted_bags
from featurecast.llm.verdicts import (
    text_key,
    join_text_results_to_ids,
    join_text_results,
)
from featurecast.llm.weighted_minhash import Banding
from featurecast.operators.lookup import broadcast_if_small, lookup_join
from featurecast.runtime.scratch import materialize


def find_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``is_duplicate`` for each row.

    ``options`` are passed to ``classify_texts``. Every row except its cluster's representative is
    flagged as a duplicate; rows with the same id and text as the representative get the same result
    as it does. Null and empty texts are duplicates of each other. A cluster whose ids are all null
    has a null ``class_id``. Texts are never truncated, other columns are ignored, and empty input
    gives empty output.
    """
    return join_text_results_to_ids(docs, classify_texts(docs, **options)).selectExpr(
        "doc_id",
        "if(leads IS NULL, doc_id, class_id) AS class_id",
        "leads IS NOT NULL AND NOT (leads AND doc_id <=> class_id) AS is_duplicate",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one unmodified row per cluster: any one with the minimum id and its text."""
    joined = join_text_results(docs, classify_texts(docs, **options))
    representatives = joined.filter("leads AND doc.doc_id <=> class_id").dropDuplicates(
        ["text_key"]
    )
    return joined.filter("leads IS NULL").unionByName(representatives).select("doc.*")


def classify_texts(
    docs: DataFrame,
    weighting: Weighting = Weighting(),
    banding: Banding = Banding(),
    block_bytes: int = 2**22,
    chunk_bytes: int = CHUNK_BYTES,
    seed: int = 42,
) -> DataFrame:
    """Return ``text_key``, ``class_id`` and ``leads`` per distinct text with any (near) duplicate.

    Two texts are linked if they share an LSH band and the Jaccard similarity of their shingles is
    at least ``banding.threshold``, under either TF-IDF or uniform weights. Uniform weights link
    near duplicates no matter how many there are. Clusters are the connected components of these
    links. Case, whitespace and punctuation attached to a word are ignored. Exact duplicates are
    merged first, so they count once in the document frequencies and add no downstream cost. Blank
    texts are clustered only with their exact duplicates. ``leads`` marks the cluster's
    representative, the text with the minimum id; null ids sort last, and digests break ties.
    """
    keyed = docs.select(
        "doc_id", text_key(), F.octet_length(sanitize_text()).alias("bytes")
    )
    text_aggs = {"doc_id": "min(doc_id)", "copies": "count(*)"}
    texts = materialize(aggregate(keyed, ["text_key", "bytes"], text_aggs))
    corpus_size = texts.selectExpr("count(*)", "coalesce(sum(bytes), 0)").first()
    deduped = _deduplicate_texts(
        docs, texts.filter("copies > 1").select("text_key", "copies")
    )
    bags = build_weighted_bags(
        deduped, *corpus_size, weighting, banding.threshold, chunk_bytes
    )
    bags = materialize(bags.withColumn("node", F.monotonically_increasing_id()))

    links = link_similar_texts(bags, banding, block_bytes, seed)
    roots = links.selectExpr("parent AS node", "parent").distinct()
    linked = materialize(
        bags.select("node", "text_key").join(links.union(roots), "node")
    )
    members = materialize(
        texts.join(broadcast_if_small(linked), "text_key", "left")
        .filter("parent IS NOT NULL OR copies > 1")
        .selectExpr(
            "text_key", "doc_id", "coalesce(hex(parent), hex(text_key)) AS class"
        )
    )
    representatives = members.groupBy("class").agg(
        F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, text_key)) AS leader")
    )
    return materialize(
        lookup_join(
            members, materialize(representatives), "class", "text_key"
        ).selectExpr(
            "text_key",
            "leader.doc_id AS class_id",
            "leader.text_key = text_key AS leads",
        )
    )


def _deduplicate_texts(docs: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Return ``text_key`` and ``text`` of each distinct text, shuffling only duplicated texts."""
    joined = join_text_results(docs.select("doc_id", "text"), duplicate_counts)
    columns = ("text_key", sanitize_text("doc.text").alias("text"))
    unique, dupes = (
        joined.filter(cond).select(*columns)
        for cond in ("copies IS NULL", "copies > 1")
    )
    return unique.union(dupes.distinct())
