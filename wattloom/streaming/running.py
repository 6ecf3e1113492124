"""Read an inbox directory as a stream and run streaming queries."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattloom.schemas import TableSpec
from wattloom.sources.parquet import nan_to_null
from wattloom.sources.tables import CommitMarker, VersionedTable

log = logging.getLogger(__name__)

# When set, a backlog is processed in micro-batches of roughly this many bytes, oldest files first.
BATCH_BYTES_SETTING = "spark.wattloom.stream.maxBytesPerTrigger"
_REPORT_INTERVAL_SECONDS = 60


def read_inbox_stream(spark: SparkSession, inbox: str, layout: TableSpec) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a stream with an explicit schema."""
    if VersionedTable(spark, inbox, layout).version:
        raise ValueError(
            f"{inbox} is a table, not an inbox; let stream_polls forward its new hours to one"
        )
    reader = spark.readStream.schema(layout.schema)
    if batch_bytes := spark.conf.get(BATCH_BYTES_SETTING, None):
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return nan_to_null(reader.parquet(inbox), layout.schema)


def append_report_once(
    rows: DataFrame, report_path: str, name: str, marker: CommitMarker
) -> None:
    """Append a batch's rejected rows to the report ``name``, unless ``marker`` is already committed there."""
    report = VersionedTable(
        rows.sparkSession, f"{report_path}/{name}", TableSpec(name, rows.schema, ())
    )
    if not report.has_applied(marker) and (count := report.append(rows, marker).count):
        log.warning("%s: %d rows, listed in %s", name, count, report.path)


def _report_late_rows(query: StreamingQuery, last_reported_batch_id: int) -> int:
    """Log rows dropped by the watermark in batches after the given one, and return the last batch ID reported."""
    for progress in query.recentProgress:
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped_count and progress.batchId > last_reported_batch_id:
            log.warning(
                "batch %d left out %d rows whose hour had already closed",
                progress.batchId,
                dropped_count,
            )
            last_reported_batch_id = progress.batchId
    return last_reported_batch_id


def _run(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> None:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(**trigger)
        .start()
    )
    try:
        finished, last_reported_batch_id = False, -1
        while not finished:
            finished = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            last_reported_batch_id = _report_late_rows(query, last_reported_batch_id)
    finally:
        query.stop()


def run_parquet_sink(
    stream_df: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger_interval: str | None,
) -> None:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    _run(
        stream_df.writeStream.format("parquet").option("path", output_path),
        checkpoint,
        trigger_interval,
    )


def run_foreach_batch(
    stream_df: DataFrame,
    func: Callable[[DataFrame, CommitMarker], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> None:
    """Call ``func`` with each micro-batch's new or updated rows and a commit marker identifying the batch.

    After a restart, the last batch may be replayed with the same marker. A non-idempotent step must commit the
    marker with its rows and skip the write if its table already has that marker.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        func(batch_df, CommitMarker(f"stream {query_id}", batch_id))

    _run(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        trigger_interval,
    )
