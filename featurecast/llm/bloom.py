"""A Bloom filter stored as a small broadcast table, used to avoid shuffling unmatched rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 2**20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, hash_expr: str, n_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not.

    ``hash_expr`` is a SQL expression for a 64-bit hash, evaluated on both sides. Each hash sets
    four bits in one of ``n_words`` 64-bit words, so at most ``n_words`` rows are broadcast. At four
    keys per word, the false positive rate is below 1%. A saturated filter passes every row, but
    never produces false negatives.
    """
    word = F.expr(f"pmod(shiftright({hash_expr}, 24), {n_words})").alias("word")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))" for i in range(4)
    )
    bloom_df = keys_df.groupBy(word).agg(F.expr(f"bit_or({mask}) AS set_bits"))
    probed = df.select("*", word).join(F.broadcast(bloom_df), "word", "left")
    may_match = f"(({mask}) & ~set_bits) = 0"
    candidates = probed.filter(may_match)
    unmatched = probed.filter(f"({may_match}) IS NOT TRUE")
    return candidates.select(*df.columns), unmatched.select(*df.columns)
