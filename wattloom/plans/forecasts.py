"""Queries that generate and store 48-hour forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wattloom.defaults import TEST_START
from wattloom.jobs import cycles, forecasting
from wattloom.operators import contexts
from wattloom.operators.forecasting import (
    SeriesModel,
    hour_of_day_profile,
    make_per_series_forecaster,
)
from wattloom.plans.folder import AS_OF, DataFolder
from wattloom.schemas import (
    BACKFILL_REPLIES,
    FORECAST_RUNS,
    HISTORY,
    POLL_REPLIES,
    PREDICTIONS,
    SERIES_KEY,
)


def forecast_readiness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report whether each series is ready to forecast and how stale its history is."""
    return contexts.forecast_readiness(DataFolder(spark, data_dir).read(HISTORY), now)


def forecast_and_upsert(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Forecast each ready series, upsert the results and return the updated predictions table."""
    data = DataFolder(spark, data_dir)
    predictions = data.copy(PREDICTIONS)
    forecasting.forecast(spark, data.path(HISTORY), predictions.path, data.reports, now)
    return predictions.read()


def forecast_despite_gaps(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Forecast 48 hours from the gap-filled last week of each series and report the number of imputed hours."""
    data = DataFolder(spark, data_dir)
    paths = (data.path(HISTORY), data.output("forecasts"), data.reports)
    return forecasting.forecast_despite_gaps(spark, *paths, now).rows


def repair_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate missing or crossed prediction intervals from recent errors.

    Return all stored forecasts, with the source of each interval in ``band_source``.
    """
    data = DataFolder(spark, data_dir)
    repaired = forecasting.repair_bands(
        spark, data.path(PREDICTIONS), data.path(HISTORY), data.output("repaired")
    )
    return repaired.rows.select(
        *SERIES_KEY, "ts", "predicted_value", "q10", "q90", "band_source"
    )


def forecast_with_supplied_model(
    spark: SparkSession, data_dir: str, model: SeriesModel = hour_of_day_profile
) -> DataFrame:
    """Apply a pandas function to the last week of each series to produce point forecasts and three quantiles."""
    data = DataFolder(spark, data_dir)
    forecasts = forecasting.write_forecasts(
        spark,
        data.path(HISTORY),
        data.output("forecasts"),
        data.reports,
        make_per_series_forecaster(model),
    )
    return forecasts.rows.drop("context_end")


def upsert_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forecast runs from external models and return the updated predictions table."""
    data = DataFolder(spark, data_dir)
    predictions = data.copy(PREDICTIONS)
    forecasting.upsert_runs(spark, data.path(FORECAST_RUNS), predictions.path)
    return predictions.read()


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Backtest with a forecast origin at each midnight of the test period and return forecasts with actuals."""
    data = DataFolder(spark, data_dir)
    origins = forecasting.daily_origins(TEST_START, now.date())
    return forecasting.backtest(
        spark, data.path(HISTORY), data.output("backtest"), origins
    ).rows


def first_run_to_forecast(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Bootstrap from the recorded backfill and return the first stored forecasts with per-series history row counts."""
    data = DataFolder(spark, data_dir)
    history, predictions = cycles.first_run(
        spark, data.path(BACKFILL_REPLIES), data.output("first_run"), now
    )
    row_counts = (
        history.read().groupBy(*SERIES_KEY).agg(count("*").alias("history_rows"))
    )
    return predictions.read().join(row_counts, list(SERIES_KEY))


def scheduled_refresh_cycle(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run one cycle of ingestion, forecasting and scoring, and summarize the changes per series."""
    data = DataFolder(spark, data_dir)
    summary = cycles.refresh_cycle(
        spark,
        data.path(POLL_REPLIES),
        data.copy(HISTORY).path,
        data.copy(PREDICTIONS).path,
        data.output("headline"),
        data.reports,
        now,
    )
    return summary.select(
        *SERIES_KEY,
        "hours_added",
        "records",
        "last_ts",
        "forecasts_inserted",
        "forecasts_updated",
        "scored_hours",
        "mape"
    )
