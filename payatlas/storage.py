"""Shared storage helpers and thin wrappers around the Hadoop FileSystem API.

Intermediate results are written under `spark.checkpoint.dir` so that they survive executor loss.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_COMMIT_MARKER = "_COMMITTED"
_VERSION_PREFIX = "version-"


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, creating it if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="payatlas-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location` so all readers resolve it consistently."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the recursive size of a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subdirectory names of `folder`, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = fs.listStatus(path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write a commit marker to `folder`, since clusters may disable Spark's `_SUCCESS` marker."""
    fs, path = _get_fs_and_path(spark, f"{folder}/{_COMMIT_MARKER}")
    fs.create(path).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the marker written by `mark_committed`."""
    fs, path = _get_fs_and_path(spark, f"{folder}/{_COMMIT_MARKER}")
    return fs.exists(path)


def list_committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the committed version paths in `folder`, oldest first. See `next_version_path`."""
    versions = (
        f"{folder}/{_VERSION_PREFIX}{number}"
        for number in _version_numbers(spark, folder)
    )
    return [version for version in versions if is_committed(spark, version)]


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the version after the highest existing one in `folder`."""
    return f"{folder}/{_VERSION_PREFIX}{max(_version_numbers(spark, folder), default=0) + 1}"


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`. Use only for directories the caller wrote in this run."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)


def _version_numbers(spark: SparkSession, folder: str) -> list[int]:
    matches = (
        re.fullmatch(f"{_VERSION_PREFIX}([0-9]+)", name)
        for name in list_subfolders(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path via the JVM, as PySpark has no API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
