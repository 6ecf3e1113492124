"""Queries for calendars, feature tables, training sets and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from wattloom.functions.clock import to_local_timestamp_ntz
from wattloom.jobs import features as jobs
from wattloom.jobs.history import ingest_polls
from wattloom.operators import features, folds
from wattloom.operators.blocks import join_per_series
from wattloom.plans.folder import DataFolder
from wattloom.schemas import (
    DAY_FEATURES,
    FEATURES,
    HISTORY,
    HOUR_KEY,
    POLL_REPLIES,
    READINGS,
    SERIES_KEY,
)
from wattloom.sources.parquet import write_parquet
from wattloom.sources.tables import read_dataset


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public holidays in all years spanned by the history, with the history row count for each."""
    return features.holiday_calendar(DataFolder(spark, data_dir).read(HISTORY))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DST-aware local timestamp, calendar fields and flags for each stored hour."""
    return features.with_calendar(DataFolder(spark, data_dir).read(HISTORY)).select(
        *HOUR_KEY,
        to_local_timestamp_ntz("ts").alias("local_ts"),
        "local_hour",
        "day_of_week",
        "month_no",
        *DAY_FEATURES
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the history, keeping only hours that have all 19 features."""
    data = DataFolder(spark, data_dir)
    return jobs.features_from_history(
        spark, data.path(HISTORY), data.output(FEATURES.name)
    ).rows


def readings_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table directly from raw readings."""
    data = DataFolder(spark, data_dir)
    return jobs.features_from_readings(
        spark, data.path(READINGS), data.output(FEATURES.name)
    ).rows


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, ingest the polls and refresh the table.

    Return the rows of each series from its first newly ingested hour onward.
    """
    data = DataFolder(spark, data_dir)
    history = data.copy(HISTORY)
    features_path = data.output(FEATURES.name)
    jobs.features_from_history(spark, history.path, features_path)
    added = ingest_polls(
        spark, data.path(POLL_REPLIES), history.path, data.reports
    ).added
    jobs.refresh_features(spark, history.path, features_path)
    lower_bounds = write_parquet(
        added.rows.groupBy(*SERIES_KEY).agg(F.min("ts").alias("first_added")),
        data.output("firsts"),
    )
    refreshed = read_dataset(spark, features_path, FEATURES)
    if lower_bounds.is_small:
        joined = refreshed.join(lower_bounds.for_join, list(SERIES_KEY))
    else:
        joined = join_per_series(refreshed, lower_bounds.rows)
    # Per-series lower bounds cannot be pushed down to the scan, but their global minimum can.
    min_added_ts = timestamp_micros(lit(added.figures["first_micros"]).cast("bigint"))
    return (
        joined.where(col("ts") >= min_added_ts)
        .where("ts >= first_added")
        .drop("first_added")
    )


def split_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train/test split, with the 19 features assembled into one array column."""
    data = DataFolder(spark, data_dir)
    return jobs.split_features(spark, data.path(HISTORY), data.output("vectors"))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to the train or validation set in each of five expanding-window folds."""
    data = DataFolder(spark, data_dir)
    train_history, _ = features.split_by_time(data.read(HISTORY))
    train_keys = write_parquet(
        features.build_features(train_history).select(*HOUR_KEY),
        data.output("training_rows"),
    ).rows
    return folds.assign_folds(train_keys, folds.expanding_folds(train_keys)).select(
        "fold_no", *HOUR_KEY, "fold_role"
    )
