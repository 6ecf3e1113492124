"""Queries for deduplication, hourly resampling and gap filling."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import filling, hourly
from wattloom.plans.folder import DataFolder
from wattloom.schemas import HISTORY, READINGS


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first delivery of each and a delivery count."""
    return hourly.deduplicate_readings(DataFolder(spark, data_dir).read(READINGS))


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means without filling gaps. Each mean requires at least four readings."""
    return hourly.hourly_means(DataFolder(spark, data_dir).read(READINGS))


def readings_with_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the hourly mean to each reading, so anomalous hours can be traced to their source readings."""
    return hourly.with_hourly_mean(
        DataFolder(spark, data_dir).read(READINGS).drop("fetched_at")
    )


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a complete hourly grid, including hours with no data."""
    return hourly.resample_hourly(DataFolder(spark, data_dir).read(READINGS))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete hourly series, filling gaps with week-ago values and then by interpolation."""
    return filling.clean_readings(DataFolder(spark, data_dir).read(READINGS))


def interpolate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the stored history by linear interpolation."""
    return filling.interpolate_linear(DataFolder(spark, data_dir).read(HISTORY))


def repeated_week_ago_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the stored history with week-ago values, repeating them across multi-week gaps."""
    return filling.repeat_seasonal_fill(DataFolder(spark, data_dir).read(HISTORY))
