"""Lookup joins that broadcast based on measured size and use salting to handle key skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.functions.sql import quoted, with_expressions

BROADCAST_SETTING = "spark.featurecast.broadcastBytes"
BROADCAST_BYTES = 32 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the JSON-serialized size is within the session's ``BROADCAST_SETTING``."""
    max_bytes = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= max_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is small enough, else a sort-merge join hint."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``key``.

    Broadcast the lookup if its measured size is small enough; otherwise use ``salted_join``.
    Materialize an expensive lookup first, as it is read twice.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, key, spread_by)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join on a salted key to distribute each key's rows across all shuffle partitions.

    The salt is derived from ``spread_by``, a column that varies within a key. Each lookup row is
    replicated only for the salts that occur with its key.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = with_expressions(
        df, {"_salt": f"pmod(xxhash64({quoted(spread_by)}), {4 * n_partitions})"}
    )
    salted_lookup_df = (
        salted_df.select(key, "_salt").distinct().join(lookup_df.hint("merge"), key)
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )
