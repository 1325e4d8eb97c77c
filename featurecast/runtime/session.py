"""SparkSession setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression more than doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile longer methods, which wide parsing and scoring stages generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Both the JVM and Python hold each Arrow batch in memory; the default is large for wide rows.
    ARROW_BATCH_BYTES_KEY: "8m",
    # Let Spark delete its checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``settings``.

    Job results do not depend on this session's configuration.
    """
    builder = SparkSession.builder.appName("featurecast")
    return builder.config(map={**SESSION_CONFIG, **(settings or {})}).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply our ``ARROW_BATCH_BYTES_KEY`` default to an external session, unless already set.

    Intended for top-level jobs on wide rows; operators do not modify the session. This setting
    does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SESSION_CONFIG[ARROW_BATCH_BYTES_KEY])
