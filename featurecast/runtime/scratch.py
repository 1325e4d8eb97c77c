"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import math
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from featurecast.sources import files

logger = logging.getLogger(__name__)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which must be accessible to every executor.

    Only local mode may fall back to a local temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="featurecast-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint folder."""
    folder = output_dir or f"{get_checkpoint_folder(spark)}/output-{uuid.uuid4().hex}"
    logger.info("Writing to %s", folder)
    return folder


def materialize(df: DataFrame, pack: bool = True) -> DataFrame:
    """Checkpoint a DataFrame so that it is computed once and survives executor loss.

    Spark reads a checkpoint with one task per partition. Small partitions are coalesced here, as
    in a file scan, so that a small result with many partitions is cheap to read repeatedly.
    Set ``pack=False`` if the partitions are already sized for downstream processing.
    """
    spark = df.sparkSession
    get_checkpoint_folder(spark)
    checkpointed_df = df.checkpoint()
    parallelism = spark.sparkContext.defaultParallelism
    checkpoint_rdd = checkpointed_df._jdf.queryExecution().analyzed().rdd()
    if not pack or checkpoint_rdd.getNumPartitions() <= parallelism:
        return checkpointed_df
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    total_bytes = files.get_total_size(spark, checkpoint_rdd.getCheckpointFile().get())
    return checkpointed_df.coalesce(
        max(parallelism, math.ceil(total_bytes / max_partition_bytes))
    )
