"""Reporting for rejected and skipped records: write them to a table in the job's report folder and log a warning."""

import logging

from pyspark.sql import DataFrame

from wattloom.sources.parquet import WriteResult
from wattloom.sources.tables import write_dataset

log = logging.getLogger(__name__)


def publish_report(df: DataFrame, report_path: str, name: str) -> WriteResult:
    """Publish ``df`` as the report ``name``. Reports from previous runs are retained as older table versions."""
    path = f"{report_path}/{name}"
    write_result = write_dataset(df, path)
    if write_result.count:
        log.warning("%s: %d rows, listed in %s", name, write_result.count, path)
    return write_result
