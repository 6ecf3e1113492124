"""End-to-end pipelines: initial load, scheduled refresh and dashboard publishing.

Every stage publishes atomically and is idempotent, so an interrupted run can be retried with the same arguments.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattloom.jobs.fetching import backfill_to_csv
from wattloom.jobs.forecasting import forecast
from wattloom.jobs.history import ingest_polls, seed_from_export
from wattloom.jobs.narrowing import months_shared_with
from wattloom.operators import views
from wattloom.operators.forecasting import Forecaster, seasonal_naive
from wattloom.operators.periods import Periods
from wattloom.schemas import HISTORY, PERIODS, PREDICTIONS, SERIES_KEY
from wattloom.session import run_concurrently
from wattloom.sources.tables import VersionedTable, read_dataset, write_dataset


def first_run(
    spark: SparkSession, replies_path: str, work_path: str, now: datetime
) -> tuple[VersionedTable, VersionedTable]:
    """Export the backfill to CSV, load it into the history table and write the initial forecasts.

    All output is written under ``work_path``. Returns the history and predictions tables.
    """
    history = VersionedTable(spark, f"{work_path}/{HISTORY.name}", HISTORY)
    predictions = VersionedTable(spark, f"{work_path}/{PREDICTIONS.name}", PREDICTIONS)
    csv_path = f"{work_path}/hourly_csv"
    report_path = f"{work_path}/reports"
    backfill_to_csv(spark, replies_path, csv_path, report_path)
    seed_from_export(spark, csv_path, history.path)
    forecast(spark, history.path, predictions.path, report_path, now)
    return history, predictions


def compute_summary_metrics(
    history_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Compute summary metrics for each series, joining only the months in which it has forecasts."""
    return views.headline_metrics(
        history_df, predictions_df, months_shared_with(history_df, predictions_df)
    )


def refresh_cycle(
    spark: SparkSession,
    polls_path: str,
    history_path: str,
    predictions_path: str,
    headline_path: str,
    report_path: str,
    now: datetime,
    forecaster: Forecaster = seasonal_naive,
    model_name: str | None = None,
    max_hours_behind: int | None = None,
    hold_back_tail: bool = False,
) -> DataFrame:
    """Ingest newly polled hours, update the forecasts and refresh the summary metrics.

    Returns the summary metrics with per-series counts of hours added and forecasts inserted or updated in this run.
    """
    ingested = ingest_polls(
        spark, polls_path, history_path, report_path, hold_back_tail
    ).added
    upserted = forecast(
        spark,
        history_path,
        predictions_path,
        report_path,
        now,
        forecaster,
        model_name,
        max_hours_behind,
    )
    metrics_df = compute_summary_metrics(
        read_dataset(spark, history_path, HISTORY),
        read_dataset(spark, predictions_path, PREDICTIONS),
    )
    metrics_result = write_dataset(metrics_df, headline_path, SERIES_KEY)

    change_types = ["hours_added", "forecasts_inserted", "forecasts_updated"]
    change_counts_df = (
        ingested.rows.selectExpr(*SERIES_KEY, "'hours_added' AS kind")
        .union(
            upserted.rows.selectExpr(
                *SERIES_KEY, "if(inserted, 'forecasts_inserted', 'forecasts_updated')"
            )
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *[
                expr(f"count_if(kind = '{change_type}') AS {change_type}")
                for change_type in change_types
            ]
        )
    )
    return metrics_result.rows.join(change_counts_df, list(SERIES_KEY), "left").fillna(
        0, change_types
    )


def publish_dashboard(
    spark: SparkSession,
    history_path: str,
    predictions_path: str,
    periods_path: str,
    output_path: str,
) -> None:
    """Write one table per dashboard panel under ``output_path``."""
    history_df = read_dataset(spark, history_path, HISTORY)
    predictions_df = read_dataset(spark, predictions_path, PREDICTIONS)
    periods = Periods(read_dataset(spark, periods_path, PERIODS))
    panels = {
        "headline": compute_summary_metrics(history_df, predictions_df),
        "recent_history": views.recent_history(history_df),
        "period_mape": views.period_mape(history_df, predictions_df, periods),
        "period_traces": views.period_traces(history_df, predictions_df, periods),
        "interval_band": views.interval_band(predictions_df, periods),
    }
    run_concurrently(
        spark,
        [
            partial(write_dataset, df, f"{output_path}/{name}")
            for name, df in panels.items()
        ],
    )
