"""Streaming jobs that compute features and forecasts from hourly history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.defaults import CONTEXT_HOURS
from wattloom.operators.blocks import with_block
from wattloom.operators.contexts import latest_contexts, ready_contexts
from wattloom.operators.features import WARM_UP_ROWS, with_load_features
from wattloom.operators.forecasting import Forecaster, seasonal_naive
from wattloom.operators.merging import deduplicate_by_key
from wattloom.operators.spreading import spread, choose_num_partitions
from wattloom.schemas import (
    DOUBLE,
    HISTORY,
    HOUR_KEY,
    LOAD_FEATURES,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    layout,
)
from wattloom.sources import parquet
from wattloom.sources.tables import CommitMarker, VersionedTable
from wattloom.streaming.running import read_inbox_stream, run_foreach_batch
from wattloom.streaming.tails import TailStore

LIVE_FEATURES = layout(
    "live_features",
    HOUR_KEY,
    series_id=STRING,
    ts=TIMESTAMP,
    value=DOUBLE,
    **dict.fromkeys(LOAD_FEATURES, DOUBLE)
)

CURRENT_FORECASTS = layout(
    "current_forecasts",
    HOUR_KEY,
    series_id=STRING,
    ts=TIMESTAMP,
    context_end=TIMESTAMP,
    predicted_value=DOUBLE,
    q10=DOUBLE,
    q90=DOUBLE,
)


def _deduplicate_hours(hourly_df: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate hourly rows, shuffling by block rather than hour so adjacent hours stay together and compress well."""
    partitioned_df = spread(with_block(hourly_df), row_count, *SERIES_KEY, "block")
    return deduplicate_by_key(
        partitioned_df, ["value"], (*SERIES_KEY, "block", "ts")
    ).drop("block")


def stream_features(
    spark: SparkSession,
    inbox: str,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
    report_path: str | None = None,
) -> None:
    """Append lag and rolling features for every incoming hour, using the same code as training.

    Late or duplicate hours (any not newer than those of earlier batches) go to the ``late_rows`` report, by default
    under the checkpoint directory. Use ``refresh_features`` for hours that backfill an earlier gap.
    """
    features_table = VersionedTable(spark, output_path, LIVE_FEATURES)
    warm_up_store = TailStore(spark, checkpoint, WARM_UP_ROWS)

    def append_features(batch_df: DataFrame, marker: CommitMarker) -> None:
        if warm_up_store.has_taken(marker):
            return
        with warm_up_store.in_order(
            batch_df, marker, report_path or checkpoint
        ) as incoming:
            new_hours_df = _deduplicate_hours(incoming.rows, incoming.batch_rows)
            if not features_table.has_applied(marker):
                hourly_df = new_hours_df.withColumn("arrived", lit(True))
                hourly_df = hourly_df.unionByName(
                    warm_up_store.of(incoming.series.rows), allowMissingColumns=True
                )
                is_large = incoming.batch_rows > parquet.MAX_BROADCAST_ROWS
                num_partitions = (
                    choose_num_partitions(spark, incoming.batch_rows)
                    if is_large
                    else None
                )
                features_df = (
                    with_load_features(hourly_df, tasks=num_partitions)
                    .where("arrived")
                    .select(LIVE_FEATURES.columns)
                )
                # The written rows are already deduplicated, so reuse them for the tail store to avoid recomputation.
                new_hours_df = incoming.last_months_of(
                    features_table.append(features_df, marker, in_place=is_large)
                )
            warm_up_store.advance(new_hours_df, marker, incoming.series.rows)

    run_foreach_batch(
        read_inbox_stream(spark, inbox, HISTORY).drop("source"),
        append_features,
        checkpoint,
        every,
    )


def refresh_forecasts(
    forecasts_table: VersionedTable,
    contexts_df: DataFrame,
    forecaster: Forecaster,
    marker: CommitMarker | None = None,
) -> None:
    """Replace the current forecast of each series in ``contexts_df``, or delete it if the series is not ready."""
    new_forecasts_df = forecaster(ready_contexts(contexts_df)).select(
        CURRENT_FORECASTS.columns
    )
    stale_df = forecasts_table.read().join(contexts_df, list(SERIES_KEY), "left_semi")
    changes_df = new_forecasts_df.withColumn("deleted", lit(False)).unionByName(
        stale_df.withColumn("deleted", lit(True))
    )
    forecasts_table.patch(deduplicate_by_key(changes_df, ["deleted"]), marker)


def stream_forecasts(
    spark: SparkSession,
    inbox: str,
    output_path: str,
    checkpoint: str,
    forecaster: Forecaster = seasonal_naive,
    every: str | None = None,
) -> None:
    """Maintain a current 48-hour forecast for every series, from hourly rows that may arrive out of order.

    Only series with new hours are forecast again. A forecast is deleted if its series' last week is no longer complete.
    """
    forecasts_table = VersionedTable(spark, output_path, CURRENT_FORECASTS)
    context_store = TailStore(spark, checkpoint, CONTEXT_HOURS)

    def update_forecasts(batch_df: DataFrame, marker: CommitMarker) -> None:
        context_store.advance(batch_df, marker)
        refresh_forecasts(
            forecasts_table, latest_contexts(context_store.of(batch_df)), forecaster
        )

    run_foreach_batch(
        read_inbox_stream(spark, inbox, HISTORY).drop("source"),
        update_forecasts,
        checkpoint,
        every,
    )
