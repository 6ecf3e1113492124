"""Helpers for SparkSession setup, small report DataFrames and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Each concurrent model fit caches its own training data, so lower this for large training sets.
CONCURRENCY_SETTING = "spark.wattloom.concurrentJobs"
DEFAULT_CONCURRENCY = 8

# None of these settings affects results. RUNTIME_SETTINGS can be applied to a running session.
RUNTIME_SETTINGS = {
    # Load data compresses to two or three bytes per row, so Spark's default byte-based minimum task sizes
    # would put millions of rows on one core and leave the others idle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # For the same reason, the default 128 MB split would give one task fifty million rows to sort or group.
    "spark.sql.files.maxPartitionBytes": "16m",
    # A series block has up to 5,040 rows including overlap. Above the default 4,096, a window would recopy them.
    "spark.sql.windowExec.buffer.in.memory.threshold": "8192",
    # A response body can exceed 1 MB, so the default of 4,096 rows would not fit in one batch.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # The default, INT96, has no file statistics, so scans could not skip files by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tables have at least one directory per month. Listing them on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Streaming state grows with the number of series, so keep it off-heap and skip row counting on each put.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Streams and searches run the same plans repeatedly; these settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column takes longer than many of the stages do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings, leaving the master and resource sizing to ``spark-submit``."""
    return apply_runtime_settings(
        SparkSession.builder.config(
            map={**STARTUP_SETTINGS, **(settings or {})}
        ).getOrCreate()
    )


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings without overriding values already set on the session."""
    # The default 200 shuffle partitions suit a cluster. Stateful ones cannot be coalesced, and each writes a file.
    local_settings = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    for name, value in (RUNTIME_SETTINGS | local_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows. Keys not in the schema are ignored; missing keys become null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def get_max_concurrency(spark: SparkSession) -> int:
    """Return the maximum number of concurrent jobs."""
    return int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent steps concurrently to improve cluster utilization.

    The threads only submit Spark jobs, and they inherit the caller's job group and scheduler pool.
    """
    limit = get_max_concurrency(spark)
    with ThreadPoolExecutor(min(limit, max_workers or limit)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
