"""Deduplication and selection of the latest or top-k rows per key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurecast.functions.sql import aggregate, quoted, quoted_list

# Partitions averaging more rows per key than this are pre-aggregated before repartitioning.
MAX_ROWS_PER_KEY = 1.25
# Spark does not coalesce an explicit partition count, so request fewer partitions for small tables.
MIN_ROWS_PER_TASK = 20_000


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    cols: Sequence[str] | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Return the keys and ``cols`` (default: all) of each key's latest row by ``order_by``.

    This is an aggregation, so each task shuffles one row per key regardless of skew, and it
    supports streaming. ``count_col`` names an optional column for the row count per key.
    """
    if cols is None:
        cols = [name for name in df.columns if name not in keys]
    latest_expr = (
        f"max_by(struct({quoted_list(cols)}), struct({quoted_list(order_by)}))"
    )
    count_exprs = {count_col: "count(*)"} if count_col else {}
    return aggregate(df, keys, {**count_exprs, "_winner": latest_expr}).selectExpr(
        *map(quoted, [*keys, *count_exprs]), "_winner.*"
    )


def partition_by_first_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Repartition the input of ``latest_per_key`` by the first key. Batch only.

    This avoids further shuffles in ``latest_per_key`` and in later groupings by that key.
    A scan of the key columns first finds partitions with many rows per key, e.g. from a hot entity.
    These are pre-aggregated to the latest row per key, so no task receives all rows of a hot key.
    """
    input_df = df.selectExpr(*map(quoted, dict.fromkeys([*keys, *order_by, *cols])))
    # Each task holds the sort buffers of two aggregations at once, so halve the rows per partition.
    max_partitions = (
        2 * df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    partition_id = F.pmod(F.hash(quoted(keys[0])), F.lit(max_partitions))
    partition_stats = aggregate(
        input_df.withColumn("_target", partition_id),
        ["_target"],
        {
            "n": "count(*)",
            "n_keys": f"approx_count_distinct(xxhash64({quoted_list(keys)}))",
        },
    ).collect()
    skewed_ids = [
        pid for pid, n, n_keys in partition_stats if n > MAX_ROWS_PER_KEY * n_keys
    ]
    if skewed_ids:
        # Pre-aggregated rows are unique per key, so they no longer need the ordering columns.
        latest_df = latest_per_key(
            input_df.filter(partition_id.isin(skewed_ids)), keys, order_by, cols
        )
        input_df = input_df.filter(~partition_id.isin(skewed_ids)).unionByName(
            latest_df, allowMissingColumns=True
        )
    n_partitions = min(
        max_partitions,
        sum(row.n_keys for row in partition_stats) // MIN_ROWS_PER_TASK + 1,
    )
    return input_df.repartition(n_partitions, quoted(keys[0]))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with the same key are identical.

    Partial deduplication runs before the shuffle, so a burst of redeliveries does not cause skew.
    """
    if not df.isStreaming:
        # On wide rows this is twice as fast as dropDuplicates, which aggregates every column.
        return top_per_group(df, [key], [key], 1, "_copy").drop("_copy")

    # Streaming dropDuplicates has no partial aggregation, and window functions are unsupported.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, ranked from 1 in ``rank_col``.

    Spark applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per
    task. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{quoted(rank_col)} <= {int(k)}")
