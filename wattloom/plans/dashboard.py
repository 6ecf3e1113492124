"""Queries that build the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs.cycles import compute_summary_metrics
from wattloom.operators import views
from wattloom.plans.folder import DataFolder
from wattloom.schemas import HISTORY, PREDICTIONS


def dashboard_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, latest timestamp and overall MAPE per series, with display labels."""
    data = DataFolder(spark, data_dir)
    return compute_summary_metrics(data.read(HISTORY), data.read(PREDICTIONS))


def dashboard_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 7, 30 and 90 days of each series."""
    return views.recent_history(DataFolder(spark, data_dir).read(HISTORY))


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy, minimum and peak load per local day, for long-range history charts."""
    return views.daily_summary(DataFolder(spark, data_dir).read(HISTORY))


def backtest_period_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE per series and backtest period."""
    data = DataFolder(spark, data_dir)
    return views.period_mape(data.read(HISTORY), data.read(PREDICTIONS), data.periods())


def backtest_period_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preceding week's load, the actual load and the forecast per series and period, in long format."""
    data = DataFolder(spark, data_dir)
    return views.period_traces(
        data.read(HISTORY), data.read(PREDICTIONS), data.periods()
    )


def backtest_interval_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the q10-q90 prediction interval per series and period as ordered polygon vertices."""
    data = DataFolder(spark, data_dir)
    return views.interval_band(data.read(PREDICTIONS), data.periods())
