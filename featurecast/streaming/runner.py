"""Run a streaming query until all available data has been processed."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from featurecast.runtime.frames import create_local_df
from featurecast.sources import files

# Streams keep one state row per key with no TTL, so store state in RocksDB instead of on the heap.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_CONFIG = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def process_available_batches(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, int], object],
) -> None:
    """Call ``batch_handler`` with each micro-batch's new and updated rows and its batch ID.

    After a failure Spark replays the last batch with the same ID, so ``batch_handler`` must be
    idempotent and overwrite whatever it wrote for that ID. If no input file has ever arrived, it is
    called with an empty batch 0 so that its output tables are created.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{output_dir}/checkpoint"
    with _use_rocksdb_state_store(spark):
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(batch_handler)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.has_files(spark, f"{checkpoint_dir}/commits"):
        batch_handler(create_local_df(spark, [], stream_df.schema), 0)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``ROCKSDB_STATE_CONFIG`` entries that the caller has not set.

    A query copies the session config when it starts, so the config can be restored right after.
    """
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
