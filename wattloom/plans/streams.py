"""Streaming jobs that replay the stored datasets.

Each dataset is replayed in several batches. The job starts after each batch and stops once it has processed
all available data, so every run after the first resumes from the checkpoint.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.health import OUTAGES, POLL_HEALTH
from wattloom.plans.folder import DataFolder
from wattloom.schemas import (
    FORECAST_RUNS,
    HISTORY,
    POLL_REPLIES,
    PREDICTIONS,
    READINGS,
    SERIES_KEY,
)
from wattloom.sources.tables import VersionedTable, read_dataset
from wattloom.streaming import forecasts, hours, polls, readings
from wattloom.streaming.replay import replay_to_inbox


class _StreamFolder(DataFolder):
    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.inbox = self.output("inbox")
        self.result = self.output("result")
        self.checkpoint = self.output("checkpoint")


def stream_ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of poll responses and return the updated history table."""
    data = _StreamFolder(spark, data_dir)
    history = data.copy(HISTORY)
    for _ in replay_to_inbox(data.read(POLL_REPLIES), data.inbox, "request_no"):
        polls.stream_polls(
            spark, data.inbox, history.path, data.reports, data.checkpoint
        )
    return history.read()


def stream_polls_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls into the history table and return each series' current forecast and number of hours added."""
    data = _StreamFolder(spark, data_dir)
    history = data.copy(HISTORY)
    initial_version = history.version
    for _ in replay_to_inbox(data.read(POLL_REPLIES), data.inbox, "request_no"):
        polls.stream_polls_to_forecasts(
            spark, data.inbox, history.path, data.result, data.reports, data.checkpoint
        )
    counts_df = (
        history.changed_rows(initial_version, history.version)
        .groupBy(*SERIES_KEY)
        .count()
    )
    forecast_df = VersionedTable(spark, data.result, hours.CURRENT_FORECASTS).read()
    return forecast_df.join(counts_df, list(SERIES_KEY), "left").selectExpr(
        *forecast_df.columns, "zeroifnull(count) AS hours_added"
    )


def stream_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each series' latest reading and consecutive poll failures to detect stalled feeds."""
    data = _StreamFolder(spark, data_dir)
    for _ in replay_to_inbox(data.read(POLL_REPLIES), data.inbox, "fetched_at"):
        polls.stream_poll_health(spark, data.inbox, data.result, data.checkpoint)
    return VersionedTable(spark, data.result, POLL_HEALTH).read()


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of readings into hourly means, finalizing each hour 48 hours after it ends."""
    data = _StreamFolder(spark, data_dir)
    for _ in replay_to_inbox(data.read(READINGS), data.inbox, "ts"):
        readings.stream_hourly_means(spark, data.inbox, data.result, data.checkpoint)
    return read_dataset(spark, data.result, readings.FINALIZED_HOURS)


def stream_reading_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps longer than one hour in a stream of readings."""
    data = _StreamFolder(spark, data_dir)
    for _ in replay_to_inbox(data.read(READINGS), data.inbox, "ts"):
        readings.stream_outages(spark, data.inbox, data.result, data.checkpoint)
    return VersionedTable(spark, data.result, OUTAGES).read()


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features for each incoming hour, matching those used in training."""
    data = _StreamFolder(spark, data_dir)
    for _ in replay_to_inbox(data.read(HISTORY), data.inbox, "ts"):
        hours.stream_features(spark, data.inbox, data.result, data.checkpoint)
    return VersionedTable(spark, data.result, hours.LIVE_FEATURES).read()


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each series' 48-hour forecast as hourly data arrives."""
    data = _StreamFolder(spark, data_dir)
    for _ in replay_to_inbox(data.read(HISTORY), data.inbox, "ts"):
        hours.stream_forecasts(spark, data.inbox, data.result, data.checkpoint)
    return VersionedTable(spark, data.result, hours.CURRENT_FORECASTS).read()


def stream_latest_forecast_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream forecast runs in submission order and return the latest forecast per series, model and hour."""
    data = _StreamFolder(spark, data_dir)
    for _ in replay_to_inbox(data.read(FORECAST_RUNS), data.inbox, "run_no"):
        forecasts.stream_model_forecasts(
            spark, data.inbox, data.result, data.checkpoint
        )
    return VersionedTable(spark, data.result, forecasts.MODEL_FORECASTS).read()


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running error metrics per series and model from streams of forecasts and actual load."""
    data = _StreamFolder(spark, data_dir)
    history_inbox = data.output("history_inbox")
    prediction_batches = replay_to_inbox(data.read(PREDICTIONS), data.inbox, "ts")
    actual_batches = replay_to_inbox(data.read(HISTORY), history_inbox, "ts")
    for _ in zip_longest(prediction_batches, actual_batches):
        forecasts.stream_accuracy(
            spark, data.inbox, history_inbox, data.result, data.checkpoint
        )
    return forecasts.read_accuracy(spark, data.result)
