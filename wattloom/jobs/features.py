"""Jobs that build and refresh the feature table and split features into training and test sets."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wattloom.defaults import LOCAL_ZONE, TEST_START
from wattloom.jobs.history import checked_hours
from wattloom.operators.features import (
    build_features,
    feature_array,
    recompute_affected_features,
    is_training_row,
    find_affected_weeks,
)
from wattloom.operators.filling import clean_readings
from wattloom.schemas import FEATURE_NAMES, FEATURES, HISTORY, HOUR_KEY, READINGS
from wattloom.sources.hourly_csv import read_csv_lines, read_hourly_csv
from wattloom.sources.parquet import WriteResult, collect_months_sql, staged
from wattloom.sources.tables import CommitMarker, VersionedTable, read_dataset
from wattloom.sources.versions import VersionedOutput

log = logging.getLogger(__name__)


def features_from_history(
    spark: SparkSession, history_path: str, features_path: str
) -> WriteResult:
    """Build the feature table from the history table and record the source version."""
    commit_marker = CommitMarker(
        HISTORY.name, VersionedTable(spark, history_path, HISTORY).version
    )
    features_df = build_features(read_dataset(spark, history_path, HISTORY))
    return VersionedTable(spark, features_path, FEATURES).replace(
        features_df, commit_marker
    )


def features_from_export(
    spark: SparkSession, csv_path: str, features_path: str
) -> WriteResult:
    """Build the feature table from the CSV export of a backfill."""
    return VersionedTable(spark, features_path, FEATURES).replace(
        build_features(read_hourly_csv(spark, csv_path))
    )


def features_from_files(
    spark: SparkSession,
    csv_path: str,
    features_path: str,
    report_path: str,
    series_id: str | None = None,
) -> WriteResult:
    """Build the feature table from plain two-column CSV files."""
    with checked_hours(
        read_csv_lines(spark, csv_path, series_id), report_path
    ) as hourly_df:
        return VersionedTable(spark, features_path, FEATURES).replace(
            build_features(hourly_df)
        )


def features_from_readings(
    spark: SparkSession, readings_path: str, features_path: str
) -> WriteResult:
    """Build the feature table directly from raw readings, cleaning and gap-filling them in the same job."""
    cleaned_df = clean_readings(read_dataset(spark, readings_path, READINGS))
    return VersionedTable(spark, features_path, FEATURES).replace(
        build_features(cleaned_df, gapless=True)
    )


def refresh_features(spark: SparkSession, history_path: str, features_path: str) -> int:
    """Incrementally update the feature table from the history table and return the number of rows written.

    Only rows that can be affected by history changes since the last build or refresh are recomputed. Lags are
    row-based, so an hour that fills a gap also updates, inserts or deletes later feature rows.
    """
    history = VersionedTable(spark, history_path, HISTORY)
    features = VersionedTable(spark, features_path, FEATURES)
    commit_marker = CommitMarker(HISTORY.name, history.version)
    changed_df = history.changed_rows(
        since=features.position(HISTORY.name) or 0, until=commit_marker.position
    )
    if changed_df is None:
        return features_from_history(spark, history_path, features_path).count
    if features.has_applied(commit_marker):
        return 0
    months_sql = " || ' ' || ".join(
        collect_months_sql(month=col_name) for col_name in ("first_month", "last_month")
    )
    with (
        staged(changed_df.select(*HOUR_KEY)) as changed_keys,
        staged(
            find_affected_weeks(
                history.read(commit_marker.position), changed_keys.rows
            ),
            months=months_sql,
        ) as affected_weeks,
    ):
        history_df = history.read(commit_marker.position, affected_weeks.months)
        # A hash join holds only the affected weeks in memory, whereas a sort-merge join would sort the history.
        weeks_df = affected_weeks.rows.hint(
            "broadcast" if affected_weeks.is_small else "shuffle_hash"
        )
        write_result = features.patch(
            recompute_affected_features(history_df, changed_keys.rows, weeks=weeks_df),
            commit_marker,
        )
    log.info("%s: %d rows added, changed or dropped", features_path, write_result.count)
    return write_result.count


def vector_columns(test_start: date, zone: str = LOCAL_ZONE) -> list[Column | str]:
    """Return the model input columns: the key, ``data_split``, ``target`` and the ``features`` array."""
    data_split = (
        when(is_training_row(test_start, zone), "train")
        .otherwise("test")
        .alias("data_split")
    )
    return [
        *HOUR_KEY,
        data_split,
        col("value").alias("target"),
        feature_array().alias("features"),
    ]


def split_features(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    test_start: date = TEST_START,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Write feature vectors and targets to the ``data_split=train`` and ``data_split=test`` partitions in one pass."""
    vectors_df = build_features(
        read_dataset(spark, history_path, HISTORY), zone
    ).select(vector_columns(test_start, zone))
    versions = VersionedOutput(spark, output_path)
    data_dir = versions.new_folder()
    vectors_df.write.partitionBy("data_split").parquet(versions.resolve(data_dir))
    versions.publish(
        {
            "folder": data_dir,
            "features": FEATURE_NAMES,
            "test_start": str(test_start),
            "zone": zone,
        }
    )
    log.info("wrote the training and test sets to %s", versions.resolve(data_dir))
    return (
        spark.read.schema(vectors_df.schema)
        .parquet(versions.resolve(data_dir))
        .select(vectors_df.columns)
    )
