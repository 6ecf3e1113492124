"""Accuracy queries for stored forecasts, external models and the seasonal naive (week-ago) baseline."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import accuracy, runs
from wattloom.operators.features import build_features, split_by_time
from wattloom.operators.filling import clean_readings
from wattloom.plans.folder import DataFolder
from wattloom.schemas import FORECAST_RUNS, HISTORY, PREDICTIONS, READINGS


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored forecasts to actual load and compute their errors."""
    data = DataFolder(spark, data_dir)
    return accuracy.align_forecasts(data.read(PREDICTIONS), data.read(HISTORY))


def worst_forecast_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hours with the largest absolute forecast error per series."""
    data = DataFolder(spark, data_dir)
    return accuracy.worst_hours(data.read(PREDICTIONS), data.read(HISTORY))


def error_by_day_type_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by day type (workday, weekend or holiday) and local hour."""
    data = DataFolder(spark, data_dir)
    return accuracy.error_by_day_type_and_hour(
        data.read(PREDICTIONS), data.read(HISTORY)
    )


def band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the empirical coverage of the q10-q90 prediction intervals, which should be about 80%."""
    data = DataFolder(spark, data_dir)
    return accuracy.band_calibration(data.read(PREDICTIONS), data.read(HISTORY))


def daily_mape_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day MAPE per series."""
    data = DataFolder(spark, data_dir)
    return accuracy.daily_mape(data.read(PREDICTIONS), data.read(HISTORY))


def forecast_skill_over_week_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored forecasts with the seasonal naive baseline in each period."""
    data = DataFolder(spark, data_dir)
    return accuracy.skill_vs_seasonal_naive(
        data.read(PREDICTIONS), data.read(HISTORY), data.periods()
    )


def week_ago_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal naive test MAE per series, as a baseline for trained models."""
    _, test_df = split_by_time(
        build_features(DataFolder(spark, data_dir).read(HISTORY))
    )
    return accuracy.week_ago_mae(test_df)


def week_ago_final_hours_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw readings and score the seasonal naive forecast on the last 48 hours of each series."""
    return accuracy.score_final_hours(
        clean_readings(DataFolder(spark, data_dir).read(READINGS))
    )


def compare_run_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's improvement over the baseline model on the hours both have forecasts for."""
    data = DataFolder(spark, data_dir)
    return runs.compare_with_baseline(data.read(FORECAST_RUNS), data.read(HISTORY))


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate external model for each series."""
    data = DataFolder(spark, data_dir)
    return runs.best_model_per_series(data.read(FORECAST_RUNS), data.read(HISTORY))


def error_by_lead_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's error by forecast lead time."""
    data = DataFolder(spark, data_dir)
    return runs.error_by_lead_hour(data.read(FORECAST_RUNS), data.read(HISTORY))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate q10, q50 and q90 of each external model's relative error, for calibrating prediction intervals."""
    data = DataFolder(spark, data_dir)
    return runs.error_quantiles(data.read(FORECAST_RUNS), data.read(HISTORY))
