"""Streaming jobs that process quarter-hour readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from wattloom.defaults import READINGS_PER_HOUR
from wattloom.functions.clock import micros_since_quarter_hour, quarter_hour_index
from wattloom.operators.health import OUTAGES, detect_outages
from wattloom.operators.hourly import hourly_aggregates
from wattloom.schemas import (
    BIGINT,
    DOUBLE,
    HOUR_KEY,
    READINGS,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    layout,
)
from wattloom.sources.parquet import staged
from wattloom.sources.tables import CommitMarker, VersionedTable
from wattloom.streaming.running import (
    read_inbox_stream,
    run_foreach_batch,
    run_parquet_sink,
)
from wattloom.streaming.tails import TailStore

# Polls look back up to two days, so readings routinely arrive that late.
WATERMARK_DELAY = "48 hours"

FINALIZED_HOURS = layout(
    "closed_hours",
    HOUR_KEY,
    series_id=STRING,
    ts=TIMESTAMP,
    reading_count=BIGINT,
    value=DOUBLE,
)


def finalized_hourly_means(
    readings_df: DataFrame, lateness: str = WATERMARK_DELAY
) -> DataFrame:
    """Compute streaming hourly means, each emitted once the latest reading is ``lateness`` past the end of the hour.

    Redelivered readings are deduplicated by keeping the lowest request number regardless of arrival order,
    which is why this uses an aggregation instead of ``dropDuplicates``.
    """
    # Timestamps with the same quarter-hour offset share a state row, so an aligned hour needs one row, not four.
    reading_struct = struct(
        "request_no", "pos", "value", unix_micros("ts").alias("micros")
    )
    first_per_quarter = [
        F.min(when(quarter_hour_index("ts") == quarter, reading_struct))
        for quarter in range(READINGS_PER_HOUR)
    ]
    deduplicated_df = (
        readings_df.where("ts IS NOT NULL")
        .withWatermark("ts", lateness)
        .groupBy(
            *SERIES_KEY,
            window("ts", "1 hour"),
            micros_since_quarter_hour("ts").alias("offset")
        )
        .agg(array(*first_per_quarter).alias("firsts"))
        .selectExpr(*SERIES_KEY, "window", "inline(firsts)")
        .where("micros IS NOT NULL")
        .withColumn("ts", timestamp_micros("micros"))
    )
    return (
        deduplicated_df.groupBy(*SERIES_KEY, "window")
        .agg(*hourly_aggregates())
        .where("anchored")
        .selectExpr(
            *SERIES_KEY, "window.start AS ts", "reading_rows AS reading_count", "value"
        )
    )


def stream_hourly_means(
    spark: SparkSession,
    inbox: str,
    output_path: str,
    checkpoint: str,
    lateness: str = WATERMARK_DELAY,
    every: str | None = None,
) -> None:
    """Append the mean of each finalized hour to a Parquet directory exactly once."""
    run_parquet_sink(
        finalized_hourly_means(read_inbox_stream(spark, inbox, READINGS), lateness),
        output_path,
        checkpoint,
        every,
    )


def stream_outages(
    spark: SparkSession,
    inbox: str,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
    report_path: str | None = None,
) -> None:
    """Append each outage (a gap of over an hour between readings) to a table once it ends.

    Readings that are not newer than those of earlier batches do not affect outages. They go to the ``late_rows``
    report, by default under the checkpoint directory.
    """
    outages_table = VersionedTable(spark, output_path, OUTAGES)
    last_reading_store = TailStore(spark, checkpoint, length=1)

    def append_outages(batch_df: DataFrame, marker: CommitMarker) -> None:
        if last_reading_store.has_taken(marker):
            return
        with last_reading_store.in_order(
            batch_df, marker, report_path or checkpoint
        ) as (incoming_df, _):
            latest_df = incoming_df.groupBy(*SERIES_KEY).agg(
                F.max("ts").alias("ts"), max_by("value", "ts").alias("value")
            )
            with staged(latest_df) as latest_readings:
                if not outages_table.has_applied(marker):
                    outages_table.append(
                        detect_outages(
                            incoming_df.unionByName(
                                last_reading_store.of(latest_readings.rows)
                            )
                        ),
                        marker,
                    )
                last_reading_store.advance(latest_readings.rows, marker)

    readings_df = (
        read_inbox_stream(spark, inbox, READINGS).select(*HOUR_KEY, "value").dropna()
    )
    run_foreach_batch(readings_df, append_outages, checkpoint, every)
