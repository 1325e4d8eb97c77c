"""Helpers for small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
import re
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether a directory exists and contains at least one file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.listFiles(hadoop_path, False).hasNext()
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``path`` with a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, f"{escape_glob(path)}/*/_SUCCESS"
    )
    markers = file_system.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists and contains anything but Spark output."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    _, output_glob = _resolve_hadoop_path(
        spark, escape_glob(path) + "/{part-*,*=*,_*,.*.crc,.spark-staging-*}"
    )
    if len(file_system.listStatus(hadoop_path)) > len(
        file_system.globStatus(output_glob) or []
    ):
        raise FileExistsError(
            f"Refusing to replace {path}: it holds more than Spark output"
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write or overwrite a small JSON file. Readers never see a partial write."""
    file_system, target = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    _rename_with_overwrite(spark, file_system, temp_path, target)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by ``write_json``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _rename_with_overwrite(
    spark: SparkSession, file_system: Any, draft: Any, target: Any
) -> None:
    """Rename ``draft`` to ``target``, overwriting any existing file.

    A plain rename fails on HDFS and S3 if the target exists, so fall back to ``FileContext``.
    """
    with suppress(Py4JJavaError):
        if file_system.rename(draft, target):
            return
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    context = hadoop_fs.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(draft, target, options)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
