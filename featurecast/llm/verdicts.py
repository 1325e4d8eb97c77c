"""Join per-text results back to their source rows.

The join key is a hash of the text rather than ``doc_id``. Duplicate texts are therefore evaluated
once, and null or duplicate ids cannot attach a result to the wrong row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecast.llm.batches import sanitize_text
from featurecast.llm.bloom import split_by_bloom_filter
from featurecast.operators.lookup import fits_broadcast, lookup_join, salted_join
from featurecast.runtime.scratch import materialize


def text_key() -> Column:
    """Return the 128-bit MD5 digest of a row's text, aliased as ``text_key``."""
    return F.unhex(F.md5(sanitize_text())).alias("text_key")


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` on ``text_key``, nesting each input row in a ``doc`` struct.

    If ``results`` is too large to broadcast, a Bloom filter is applied first so that most unmatched
    rows skip the shuffle.
    """
    keyed = docs.select(
        F.struct("*").alias("doc"), text_key(), F.col("doc_id").alias("spread")
    )
    if fits_broadcast(results):
        return keyed.join(F.broadcast(results), "text_key", "left").drop("spread")
    candidates, unmatched = split_by_bloom_filter(keyed, results, "xxhash64(text_key)")
    joined = salted_join(candidates, results, "text_key", "spread")
    return joined.unionByName(unmatched, allowMissingColumns=True).drop("spread")


def join_text_results_to_ids(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join ``results`` to each row's ``doc_id`` on ``text_key``, without shuffling the text."""
    return lookup_join(docs.select("doc_id", text_key()), results, "text_key", "doc_id")


def exclude_texts(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``text_key`` is not in ``excluded``."""
    flags = materialize(
        excluded.select("text_key", F.lit(True).alias("unwanted")).distinct()
    )
    return join_text_results(docs, flags).filter("unwanted IS NULL").select("doc.*")
