"""File utilities and scratch directories for any file system Spark is configured to use."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wattloom.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, fully qualified path including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a directory that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree. The path may be a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory for intermediate data.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return spark.sparkContext.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the scratch root so iterative algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark)}/wattloom-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a shared directory path for intermediate data, and delete the directory on exit."""
    folder = new_scratch_path(spark, "scratch")
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
