"""Streaming jobs that process poll replies."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.defaults import CONTEXT_HOURS
from wattloom.jobs.history import append_fetches
from wattloom.jobs.narrowing import latest_months
from wattloom.operators.contexts import READINESS_COLUMNS, latest_contexts
from wattloom.operators.forecasting import Forecaster, seasonal_naive
from wattloom.operators.health import (
    POLL_HEALTH,
    POLL_OUTCOMES,
    extract_poll_outcomes,
    get_unresolved_failures,
    update_poll_health,
)
from wattloom.schemas import HISTORY, POLL_REPLIES, SERIES_KEY, TableSpec
from wattloom.session import run_concurrently
from wattloom.sources.parquet import staged
from wattloom.sources.replies import (
    distinct_requests,
    flatten_replies,
    parse_replies,
    readings_of,
    rejects_of,
)
from wattloom.sources.tables import CommitMarker, VersionedTable
from wattloom.sources.versions import VersionedOutput
from wattloom.streaming.hours import CURRENT_FORECASTS, refresh_forecasts
from wattloom.streaming.running import (
    read_inbox_stream,
    append_report_once,
    run_foreach_batch,
)


def _ingest_batch(
    replies_df: DataFrame,
    marker: CommitMarker,
    history_table: VersionedTable,
    report_path: str,
    hold_back_tail: bool,
) -> None:
    with staged(flatten_replies(distinct_requests(replies_df))) as flattened:
        run_concurrently(
            history_table.spark,
            [
                lambda: append_fetches(
                    readings_of(flattened.rows), history_table, hold_back_tail
                ),
                lambda: append_report_once(
                    rejects_of(flattened.rows), report_path, "rejected_polls", marker
                ),
            ],
        )


def _forward_new_hours(
    history_table: VersionedTable, hours_inbox: str, checkpoint: str
) -> None:
    """Copy the hours added since the last call to an inbox, or all hours on the first call.

    Delivery is at-least-once: some hours may be sent again after an interruption.
    """
    progress_log = VersionedOutput(history_table.spark, f"{checkpoint}/forwarded")
    version = history_table.version
    last_forwarded_version = (
        progress_log.latest()["version"] if progress_log.latest_number() else 0
    )
    if last_forwarded_version < version:
        new_hours_df = history_table.changed_rows(last_forwarded_version, version)
        (
            history_table.read(version) if new_hours_df is None else new_hours_df
        ).write.mode("append").parquet(hours_inbox)
        progress_log.publish({"version": version})


def stream_polls(
    spark: SparkSession,
    inbox: str,
    history_path: str,
    report_path: str,
    checkpoint: str,
    hold_back_tail: bool = False,
    every: str | None = None,
    hours_inbox: str | None = None,
) -> None:
    """Ingest incoming poll replies into the history table.

    The table is the only state: overlapping polls and replayed batches skip hours that are already stored. If
    ``hours_inbox`` is set, stored hours are also forwarded there for the feature, forecast and accuracy streams.
    """
    history_table = VersionedTable(spark, history_path, HISTORY)

    def ingest(replies_df: DataFrame, marker: CommitMarker) -> None:
        _ingest_batch(replies_df, marker, history_table, report_path, hold_back_tail)
        if hours_inbox:
            _forward_new_hours(history_table, hours_inbox, checkpoint)

    run_foreach_batch(
        read_inbox_stream(spark, inbox, POLL_REPLIES), ingest, checkpoint, every
    )


def stream_polls_to_forecasts(
    spark: SparkSession,
    inbox: str,
    history_path: str,
    forecasts_path: str,
    report_path: str,
    checkpoint: str,
    forecaster: Forecaster = seasonal_naive,
    hold_back_tail: bool = False,
    every: str | None = None,
) -> None:
    """Run the end-to-end pipeline as one stream: ingest poll replies into the history, then refresh the forecasts.

    The forecasts table records which history version it reflects, and each batch refreshes the series that have
    changed since. A failure between the two steps therefore never leaves forecasts permanently stale. The
    ``series_without_forecast`` report is kept up to date too.
    """
    history_table = VersionedTable(spark, history_path, HISTORY)
    forecasts_table = VersionedTable(spark, forecasts_path, CURRENT_FORECASTS)

    def refresh_stale_forecasts() -> None:
        marker = CommitMarker(HISTORY.name, history_table.version)
        if forecasts_table.has_applied(marker):
            return
        history_df = history_table.read(marker.position)
        changed_df = history_table.changed_rows(
            forecasts_table.position(HISTORY.name) or 0, marker.position
        )
        with staged(
            (history_df if changed_df is None else changed_df)
            .select(*SERIES_KEY)
            .distinct()
        ) as stale_series:
            history_df = (
                history_df.join(stale_series.for_join, list(SERIES_KEY), "left_semi")
                if stale_series.is_small
                else history_df
            )
            with staged(
                latest_contexts(latest_months(history_df, CONTEXT_HOURS))
            ) as contexts:
                status_df = contexts.rows.selectExpr(
                    *READINESS_COLUMNS, "ready AS deleted"
                )
                report_spec = TableSpec(
                    "series_without_forecast",
                    status_df.drop("deleted").schema,
                    SERIES_KEY,
                )
                VersionedTable(
                    spark, f"{report_path}/{report_spec.name}", report_spec
                ).patch(status_df)
                refresh_forecasts(forecasts_table, contexts.rows, forecaster, marker)

    def ingest_and_refresh(replies_df: DataFrame, marker: CommitMarker) -> None:
        _ingest_batch(replies_df, marker, history_table, report_path, hold_back_tail)
        refresh_stale_forecasts()

    refresh_stale_forecasts()
    run_foreach_batch(
        read_inbox_stream(spark, inbox, POLL_REPLIES),
        ingest_and_refresh,
        checkpoint,
        every,
    )


def stream_poll_health(
    spark: SparkSession,
    inbox: str,
    status_path: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain a table of each series' latest reading and consecutive failed polls.

    Replies may arrive out of order and be duplicated after any delay, so Spark keeps every request number in state.
    Only failures after a series' last successful poll are retained.
    """
    status_table = VersionedTable(spark, status_path, POLL_HEALTH)
    failures_table = VersionedTable(spark, f"{checkpoint}/failed_polls", POLL_OUTCOMES)

    def update_status(batch_df: DataFrame, marker: CommitMarker) -> None:
        with staged(batch_df) as outcomes:
            failures_df = failures_table.read().unionByName(
                outcomes.rows.where("NOT good")
            )
            if not status_table.has_applied(marker):
                status_table.patch(
                    update_poll_health(status_table.read(), outcomes.rows, failures_df),
                    marker,
                )
            if not failures_table.has_applied(marker):
                failures_table.replace(
                    get_unresolved_failures(failures_df, status_table.read()), marker
                )

    outcomes_df = extract_poll_outcomes(
        parse_replies(read_inbox_stream(spark, inbox, POLL_REPLIES))
    )
    run_foreach_batch(distinct_requests(outcomes_df), update_status, checkpoint, every)
