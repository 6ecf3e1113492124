"""Jobs that fetch from the metering service: land raw responses, then parse them into readings or hourly records."""

import logging
import math
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64

from wattloom.defaults import REQUEST_DAYS
from wattloom.jobs.history import append_fetches
from wattloom.jobs.reports import publish_report
from wattloom.operators.filling import clean_readings
from wattloom.operators.merging import new_rows
from wattloom.operators.ranges import backfill_ranges, poll_requests
from wattloom.schemas import (
    BACKFILL_REPLIES,
    BACKFILL_SPANS,
    HISTORY,
    LANDED_REPLIES,
    RANGE_KEY,
    SERIES_KEY,
)
from wattloom.session import run_concurrently
from wattloom.sources.hourly_csv import write_hourly_csv
from wattloom.sources.parquet import WriteResult, staged
from wattloom.sources.replies import (
    HTTP_OK,
    flatten_replies,
    read_both_feeds,
    read_replies,
    readings_of,
    rejects_of,
)
from wattloom.sources.tables import VersionedTable, read_dataset, write_dataset
from wattloom.sources.transport import OfflineTransport, Transport

log = logging.getLogger(__name__)

RANGES_PER_BATCH = 100_000


class FetchFailedError(RuntimeError):
    """Raised when a range request does not return HTTP 200 and ``stop_on_failure`` is set."""


class UpdateResult(NamedTuple):
    ranges_asked: int
    readings_received: int
    added: WriteResult


def fetch_ranges_to_landing(
    ranges: DataFrame,
    transport: Transport,
    landing_path: str,
    report_path: str,
    stop_on_failure: bool = False,
    retry_failed: bool = False,
    ranges_per_wave: int = RANGES_PER_BATCH,
) -> DataFrame:
    """Request every range missing from the landing table and append the responses, including failures.

    Responses are committed per batch, so an interrupted job loses at most one batch. ``retry_failed`` retries
    ranges whose stored response is a failure. Returns all responses in the landing table.
    """
    landing_table = VersionedTable(ranges.sparkSession, landing_path, LANDED_REPLIES)
    is_failed = f"status IS DISTINCT FROM {HTTP_OK}"
    requested_ranges = ranges.select(*RANGE_KEY).distinct()
    if retry_failed:
        to_retry = (
            landing_table.read()
            .where(is_failed)
            .join(requested_ranges, list(RANGE_KEY), "left_semi")
        )
        if not to_retry.isEmpty():
            landing_table.patch(to_retry.withColumn("deleted", lit(True)))
    with staged(new_rows(landing_table.read(), requested_ranges, RANGE_KEY)) as pending:
        num_batches = (
            min(pending.count, 1)
            if isinstance(transport, OfflineTransport)
            else math.ceil(pending.count / ranges_per_wave)
        )
        for batch_index in range(num_batches):
            responses = transport(
                pending.rows.where(
                    pmod(xxhash64(*RANGE_KEY), num_batches) == batch_index
                )
            )
            write_result = landing_table.append(
                responses, failed=f"count_if({is_failed})"
            )
            log.info(
                "wave %d of %d: landed %d replies",
                batch_index + 1,
                num_batches,
                write_result.count,
            )
            if stop_on_failure and write_result.figures["failed"]:
                break
    responses = landing_table.read()
    failed_ranges = (
        responses.where(is_failed)
        .drop("body")
        .join(requested_ranges, list(RANGE_KEY), "left_semi")
    )
    failure_count = publish_report(failed_ranges, report_path, "failed_ranges").count
    if stop_on_failure and failure_count:
        raise FetchFailedError(
            f"{failure_count} ranges failed; see {report_path}/failed_ranges"
        )
    return responses


def fetch_backfill(
    spark: SparkSession,
    spans_path: str,
    landing_path: str,
    report_path: str,
    transport: Transport,
    now: datetime,
    retry_failed: bool = False,
) -> DataFrame:
    """Fetch the pending backfill spans in 180-day ranges. Failed ranges are reported and skipped."""
    ranges = backfill_ranges(read_dataset(spark, spans_path, BACKFILL_SPANS), now)
    return fetch_ranges_to_landing(
        ranges, transport, landing_path, report_path, retry_failed=retry_failed
    )


def fetch_polls(
    spark: SparkSession,
    history_path: str,
    spans_path: str,
    landing_path: str,
    report_path: str,
    transport: Transport,
    now: datetime,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Fetch each series from the day before its latest stored hour until ``now``, in 180-day ranges."""
    history = read_dataset(spark, history_path, HISTORY)
    ranges = poll_requests(
        history, read_dataset(spark, spans_path, BACKFILL_SPANS), now
    )
    return fetch_ranges_to_landing(
        ranges, transport, landing_path, report_path, stop_on_failure
    )


def update_history(
    spark: SparkSession,
    history_path: str,
    work_path: str,
    transport: Transport,
    now: datetime,
    spans_path: str | None = None,
    range_days: int = REQUEST_DAYS,
    hold_back_tail: bool = False,
) -> UpdateResult:
    """Run the scheduled incremental load: fetch each series from its latest stored hour, clean, and append new hours.

    ``spans_path`` adds series that have a backfill request but no history yet. All responses for a series are cleaned
    together, so the range length does not affect the result. A series with any failed range is skipped, because the
    gap would be permanently filled with imputed values. It is listed in ``reports/failed_series`` under ``work_path``
    and retried on the next run. Responses are also landed under ``work_path``, keyed by ``now``, so a rerun fetches
    only what is still missing.
    """
    history = VersionedTable(spark, history_path, HISTORY)
    report_path = f"{work_path}/reports"
    existing = history.read()
    backfill_spans = (
        read_dataset(spark, spans_path, BACKFILL_SPANS)
        if spans_path
        else existing.limit(0)
    )
    landing_path = f"{work_path}/replies/{now.astimezone(UTC):%Y%m%dT%H%M%S}"
    with staged(poll_requests(existing, backfill_spans, now, range_days)) as ranges:
        responses = fetch_ranges_to_landing(
            ranges.rows, transport, landing_path, report_path, retry_failed=True
        )
        entries = flatten_replies(
            responses.join(ranges.for_join, list(RANGE_KEY), "left_semi")
        )
        # The service may return a boundary reading in both adjacent ranges. Filter after staging, because in an
        # earlier filter Spark would re-parse the timestamp for every reference to it.
        in_range = "ts >= range_start AND ts < range_end"
        with staged(
            entries, readings=f"count_if(problem IS NULL AND {in_range})"
        ) as flattened:
            rejects = publish_report(
                rejects_of(flattened.rows), report_path, "rejected_replies"
            ).rows
            failure_counts = (
                rejects.where("pos IS NULL")
                .groupBy(*SERIES_KEY)
                .agg(count("*").alias("failed_ranges"))
            )
            failed_series = publish_report(failure_counts, report_path, "failed_series")
            valid_readings = (
                readings_of(flattened.rows)
                .where(in_range)
                .join(failed_series.for_join, list(SERIES_KEY), "left_anti")
            )
            added = append_fetches(
                valid_readings.withColumn("request_no", lit(0)), history, hold_back_tail
            ).added
    result = UpdateResult(ranges.count, flattened.figures["readings"], added)
    log.info(
        "%s: %d ranges asked, %d readings received, %d hours added",
        history_path,
        *result[:2],
        added.count,
    )
    return result


def flatten_payloads(
    spark: SparkSession,
    backfill_path: str,
    polls_path: str,
    readings_path: str,
    report_path: str,
) -> WriteResult:
    """Parse the backfill and poll responses into a single readings table."""
    with staged(
        flatten_replies(read_both_feeds(spark, backfill_path, polls_path))
    ) as flattened:
        write_result, _ = run_concurrently(
            spark,
            [
                lambda: write_dataset(
                    readings_of(flattened.rows),
                    readings_path,
                    ("feed", "request_no", "pos"),
                ),
                lambda: publish_report(
                    rejects_of(flattened.rows), report_path, "rejected_replies"
                ),
            ],
        )
    log.info("wrote %d readings to %s", write_result.count, readings_path)
    return write_result


def backfill_to_csv(
    spark: SparkSession, replies_path: str, csv_path: str, report_path: str
) -> int:
    """Clean backfill responses into a gap-filled hourly series per meter, and export it as CSV."""
    with staged(
        flatten_replies(read_replies(spark, replies_path, BACKFILL_REPLIES))
    ) as flattened:
        hour_count, _ = run_concurrently(
            spark,
            [
                lambda: write_hourly_csv(
                    clean_readings(readings_of(flattened.rows)), csv_path
                ),
                lambda: publish_report(
                    rejects_of(flattened.rows), report_path, "rejected_backfill_replies"
                ),
            ],
        )
    log.info("exported %d hours to %s", hour_count, csv_path)
    return hour_count
