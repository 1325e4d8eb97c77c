"""Tracking of a job's completed stages, so that a rerun resumes where the last run stopped."""

from pyspark.sql import SparkSession

from featurecast.sources import files
from featurecast.sources.tables import compute_fingerprint


class ProgressTracker:
    """Track completed stages in ``progress.json`` in a job's output directory.

    Progress is reset when an input or ``settings`` changes. ``settings`` is a string that
    represents any other configuration the results depend on.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        input_paths: list[str],
        settings: str = "",
    ):
        self._spark = spark
        self._path = f"{output_dir}/progress.json"
        self._inputs = f"{compute_fingerprint(spark, input_paths)} {settings}"
        self.finished: list[str] = []
        if files.exists(spark, self._path):
            saved_state = files.read_json(spark, self._path)
            self.finished = (
                saved_state["finished"] if saved_state["inputs"] == self._inputs else []
            )
        self._save()

    def finish(self, stage: str) -> None:
        """Mark a stage as complete once all its output has been written."""
        self.finished.append(stage)
        self._save()

    def _save(self) -> None:
        state = {"inputs": self._inputs, "finished": self.finished}
        files.write_json(self._spark, self._path, state)
