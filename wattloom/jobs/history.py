"""Jobs that load, export and repair the history table. The table is append-only except for the repair job."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.jobs.reports import publish_report
from wattloom.operators.filling import clean_fetches, clean_readings
from wattloom.operators.hourly import hourly_means, finalized_hourly_means
from wattloom.operators.merging import (
    deduplicate_by_key,
    find_history_repairs,
    tag_source,
)
from wattloom.operators.spikes import filter_spikes
from wattloom.schemas import (
    BIGINT,
    CSV_LINES,
    DOUBLE,
    HISTORY,
    HOUR_KEY,
    POLL_REPLIES,
    READINGS,
    STRING,
    TIMESTAMP,
    layout,
)
from wattloom.session import run_concurrently
from wattloom.sources import hourly_csv
from wattloom.sources.database import Database, DatabaseHistory
from wattloom.sources.parquet import WriteResult, staged
from wattloom.sources.replies import (
    distinct_requests,
    flatten_replies,
    read_replies,
    readings_of,
    rejects_of,
)
from wattloom.sources.tables import (
    InsertResult,
    VersionedTable,
    read_dataset,
    write_dataset,
)

log = logging.getLogger(__name__)

REPAIR_AUDIT = layout(
    "repair_audit",
    (*HOUR_KEY, "history_version"),
    series_id=STRING,
    ts=TIMESTAMP,
    old_value=DOUBLE,
    new_value=DOUBLE,
    history_version=BIGINT,
)


class IngestionResult(NamedTuple):
    readings_received: int
    hours_offered: int
    added: WriteResult


def _insert(history: VersionedTable, hourly_df: DataFrame) -> InsertResult:
    insert_result = history.insert_new(tag_source(hourly_df))
    log.info(
        "%s: %d hours offered, %d added",
        history.path,
        insert_result.offered,
        insert_result.added.count,
    )
    return insert_result


@contextmanager
def checked_hours(lines: DataFrame, report_path: str) -> Iterator[DataFrame]:
    """Report invalid CSV lines and yield the valid ones as hourly records, keeping the first line for each hour.

    The first two columns of ``lines`` must be the file and the line number.
    """
    with staged(hourly_csv.parse_lines(lines)) as parsed:
        publish_report(
            hourly_csv.rejected_lines(parsed.rows), report_path, "rejected_lines"
        )
        yield deduplicate_by_key(
            hourly_csv.valid_lines(parsed.rows), lines.columns[:2]
        ).select(*HOUR_KEY, "value")


def _seed_history(
    lines: DataFrame, history_path: str, report_path: str
) -> InsertResult:
    with checked_hours(lines, report_path) as hourly_df:
        return _insert(
            VersionedTable(lines.sparkSession, history_path, HISTORY), hourly_df
        )


def seed_from_lines(
    spark: SparkSession, lines_path: str, history_path: str, report_path: str
) -> InsertResult:
    """Load a table of numbered CSV lines, keeping the first line for each hour."""
    return _seed_history(
        read_dataset(spark, lines_path, CSV_LINES), history_path, report_path
    )


def seed_from_files(
    spark: SparkSession,
    csv_path: str,
    history_path: str,
    report_path: str,
    series_id: str | None = None,
) -> InsertResult:
    """Load two-column CSV files, taking each series ID from the file name unless ``series_id`` is given."""
    return _seed_history(
        hourly_csv.read_csv_lines(spark, csv_path, series_id), history_path, report_path
    )


def seed_from_export(
    spark: SparkSession, csv_path: str, history_path: str
) -> InsertResult:
    """Load the CSV export of a backfill."""
    return _insert(
        VersionedTable(spark, history_path, HISTORY),
        hourly_csv.read_hourly_csv(spark, csv_path),
    )


def export_history(spark: SparkSession, history_path: str, csv_path: str) -> int:
    """Export the history as one plain two-column CSV file per series, and return the number of data lines."""
    return _export_to_csv(read_dataset(spark, history_path, HISTORY), csv_path)


def export_readings(spark: SparkSession, readings_path: str, csv_path: str) -> int:
    """Clean landed readings into hourly records, and export them as one plain two-column CSV file per series."""
    with staged(
        clean_readings(read_dataset(spark, readings_path, READINGS))
    ) as cleaned:
        return _export_to_csv(cleaned.rows, csv_path)


def _export_to_csv(hourly_df: DataFrame, csv_path: str) -> int:
    line_count = hourly_csv.write_plain_csv(hourly_df, csv_path)
    log.info(
        "wrote %d lines below %s",
        line_count,
        hourly_csv.export_folder(hourly_df.sparkSession, csv_path),
    )
    return line_count


def screen_readings(
    spark: SparkSession, readings_path: str, screened_path: str, report_path: str
) -> WriteResult:
    """Copy landed readings with their spikes emptied, and list the spikes in the report ``quarantined_spikes``.

    Every job that takes readings can read ``screened_path``.
    """
    screened = filter_spikes(read_dataset(spark, readings_path, READINGS))
    write_result = write_dataset(screened, screened_path, ("request_no", "pos"))
    publish_report(
        write_result.rows.where("is_spike").drop("value", "is_spike"),
        report_path,
        "quarantined_spikes",
    )
    return write_result


def append_fetches(
    readings: DataFrame, history: VersionedTable, hold_back_tail: bool
) -> InsertResult:
    """Clean each fetch independently and insert the new hours, keeping the earliest fetch for each hour.

    The returned rows also include the selected ``request_no`` and its ``fill_method``.
    """
    return _insert(
        history,
        deduplicate_by_key(clean_fetches(readings, hold_back_tail), ["request_no"]),
    )


def ingest_polls(
    spark: SparkSession,
    polls_path: str,
    history_path: str,
    report_path: str,
    hold_back_tail: bool = False,
) -> IngestionResult:
    """Ingest recorded poll responses into the history. Failed or malformed responses are reported and skipped."""
    history = VersionedTable(spark, history_path, HISTORY)
    responses = distinct_requests(read_replies(spark, polls_path, POLL_REPLIES))
    with staged(
        flatten_replies(responses), readings="count_if(problem IS NULL)"
    ) as flattened:
        log.info("%s: %d readings received", polls_path, flattened.figures["readings"])
        insert_result, _ = run_concurrently(
            spark,
            [
                lambda: append_fetches(
                    readings_of(flattened.rows), history, hold_back_tail
                ),
                lambda: publish_report(
                    rejects_of(flattened.rows), report_path, "rejected_polls"
                ),
            ],
        )
    return IngestionResult(flattened.figures["readings"], *insert_result)


def ingest_readings(
    spark: SparkSession,
    readings_path: str,
    history_path: str,
    hold_back_tail: bool = True,
) -> InsertResult:
    """Ingest landed readings into the history, by default excluding each fetch's incomplete trailing hours."""
    readings = read_dataset(spark, readings_path, READINGS)
    return append_fetches(
        readings, VersionedTable(spark, history_path, HISTORY), hold_back_tail
    )


def repair_history(
    spark: SparkSession, readings_path: str, history_path: str, audit_path: str
) -> DataFrame:
    """Correct stored hours from the latest complete readings, and return the changes.

    Audit rows are committed first, keyed by the history version they apply to. Every change therefore has an
    audit record, and rerunning an interrupted repair does not create duplicates.
    """
    history = VersionedTable(spark, history_path, HISTORY)
    audit = VersionedTable(spark, audit_path, REPAIR_AUDIT)
    version = history.version
    finalized_means = finalized_hourly_means(
        read_dataset(spark, readings_path, READINGS)
    )
    with staged(
        find_history_repairs(history.read(), finalized_means).withColumn(
            "history_version", lit(version).cast("bigint")
        )
    ) as repairs:
        audit.insert_new(repairs.rows.select(REPAIR_AUDIT.columns))
        history.patch(
            repairs.rows.selectExpr(*HOUR_KEY, "new_value AS value", "source")
        )
    log.info("%s: %d hours repaired", history_path, repairs.count)
    return audit.read().where(f"history_version = {version}").drop("history_version")


def append_to_database(
    spark: SparkSession,
    history_path: str,
    readings_path: str,
    database: Database,
    jdbc_table: str = HISTORY.name,
) -> DatabaseHistory:
    """Insert missing hours into a database history table, preferring stored history over observed hourly means."""
    stored = read_dataset(spark, history_path, HISTORY).withColumn("precedence", lit(0))
    means = hourly_means(read_dataset(spark, readings_path, READINGS)).where(
        "value IS NOT NULL"
    )
    observed = (
        tag_source(means).select(HISTORY.columns).withColumn("precedence", lit(1))
    )
    history = DatabaseHistory(database, jdbc_table)
    inserted_count = history.insert_new(
        deduplicate_by_key(stored.unionByName(observed), ["precedence"])
    )
    log.info("%s: %d hours added", jdbc_table, inserted_count)
    return history
