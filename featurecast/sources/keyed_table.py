"""Merge-on-read upserts on plain Parquet directories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.operators.latest import latest_per_key
from featurecast.sources import files

VERSION_COLUMN = "table_version"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per non-null key, stored as a full snapshot plus deltas.

    An upsert writes only its own rows, to a new versioned directory. Readers ignore a directory
    until Spark has committed it, so an interrupted upsert has no effect and can be retried. After
    ``max_changes`` deltas, the next upsert also compacts the table into a new snapshot. Earlier
    versions are then no longer needed, and a manifest of the recent directories avoids listing
    them. Concurrent writers are not supported.

    Each file is sorted by the key column ``sort_by``, so that a filter on it skips Parquet pages.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    sort_by: str | None = None
    max_changes: int = 64

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max((_parse_version(folder) for folder in self._folders()), default=None)

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the Parquet scans."""
        return self.read_with_versions().drop(VERSION_COLUMN)

    def read_with_versions(self) -> DataFrame:
        """Return the current rows, each with the version that wrote it."""
        folders = self._folders()
        if not folders:
            raise FileNotFoundError(f"No finished write in {self.path}")
        return self._current(folders)

    def read_before(self, version: int) -> DataFrame | None:
        """Return the table as it was before ``version``, or None if there is no earlier version."""
        folders = self._folders(before=version)
        return self._current(folders).drop(VERSION_COLUMN) if folders else None

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return them read back from storage.

        A stream passes its batch ID as ``version``, so that a replayed batch overwrites its
        previous attempt. ``rows`` is evaluated exactly once.
        """
        latest_version = self.last_version()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        elif latest_version is not None and version < latest_version:
            raise ValueError(
                f"{self.path} is already at version {latest_version}; cannot write {version}"
            )

        prior_folders = self._folders(before=version)
        delta_folder = f"{version:012d}-changes"
        snapshot_folder = f"{version:012d}-full"
        versioned_df = rows.withColumn(VERSION_COLUMN, F.expr(f"{int(version)}L"))
        should_compact = len(prior_folders) > self.max_changes
        planned_folders = (
            [delta_folder, snapshot_folder]
            if should_compact
            else [delta_folder if prior_folders else snapshot_folder]
        )
        files.write_json(
            self.spark,
            self._note,
            {"finished": prior_folders, "planned": planned_folders},
        )
        written_df = self._write(versioned_df, planned_folders[0])
        if should_compact:
            self._write(self._current([*prior_folders, delta_folder]), snapshot_folder)
        return written_df.drop(VERSION_COLUMN)

    def _write(self, rows: DataFrame, folder_name: str) -> DataFrame:
        path = f"{self.path}/{folder_name}"
        sorted_df = rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows
        writer = sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(path)

    def _folders(self, before: int | None = None) -> list[str]:
        """Return the directory names of the latest snapshot and its deltas, oldest first."""
        if files.exists(self.spark, self._note):
            manifest = files.read_json(self.spark, self._note)
            committed = [
                n
                for n in manifest["planned"]
                if files.is_write_complete(self.spark, f"{self.path}/{n}")
            ]
            if active_folders := _get_snapshot_folders(
                manifest["finished"] + committed, before
            ):
                return active_folders
        return _get_snapshot_folders(
            files.finished_folders(self.spark, self.path), before
        )

    @property
    def _note(self) -> str:
        return f"{self.path}/_recent.json"

    def _current(self, folders: list[str]) -> DataFrame:
        snapshot_path, *delta_paths = (f"{self.path}/{name}" for name in folders)
        snapshot_df = self.spark.read.parquet(snapshot_path)
        if not delta_paths:
            return snapshot_df
        delta_df = self.spark.read.schema(snapshot_df.schema).parquet(*delta_paths)
        if len(delta_paths) > 1:
            delta_df = latest_per_key(delta_df, self.keys, [VERSION_COLUMN])
        unchanged_df = snapshot_df.join(delta_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(delta_df).select(*snapshot_df.columns)


def _get_snapshot_folders(folders: Sequence[str], before: int | None) -> list[str]:
    active_folders: list[str] = []
    for name in folders:
        if before is None or _parse_version(name) < before:
            active_folders = (
                [name] if name.endswith("-full") else [*active_folders, name]
            )
    return active_folders


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
