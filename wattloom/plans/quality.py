"""Data quality reports for the raw readings and the load history."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs.history import screen_readings
from wattloom.operators import quality
from wattloom.operators.filling import clean_readings
from wattloom.plans.folder import DataFolder
from wattloom.schemas import HISTORY, READINGS


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null timestamps, null values, and off-grid, missing, revised and late readings per series."""
    return quality.reading_quality(DataFolder(spark, data_dir).read(READINGS))


def approx_reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting series and the share of redelivered readings per month."""
    return quality.reading_coverage(DataFolder(spark, data_dir).read(READINGS))


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate load quantiles per series, from base load to near peak."""
    return quality.load_quantiles(DataFolder(spark, data_dir).read(READINGS))


def fill_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly share of observed versus imputed values in each cleaned series."""
    return quality.fill_share_by_month(
        clean_readings(DataFolder(spark, data_dir).read(READINGS))
    )


def history_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all gaps in the stored history. Gaps misalign row-based lags and block forecasts."""
    return quality.history_gaps(DataFolder(spark, data_dir).read(HISTORY))


def gap_fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of previous-week imputation and linear interpolation on gaps of 1, 6 and 24 hours."""
    return quality.gap_fill_accuracy(DataFolder(spark, data_dir).read(HISTORY))


def quarantine_reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine implausible spike values and return every landed reading with its daily reference level."""
    data = DataFolder(spark, data_dir)
    screened = screen_readings(
        spark, data.path(READINGS), data.output("screened"), data.reports
    ).rows
    return screened.select(
        "request_no",
        "pos",
        "series_id",
        "ts",
        "raw_value",
        "day_level",
        "is_spike",
        "value",
    )
