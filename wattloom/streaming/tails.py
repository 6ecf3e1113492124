"""State for streams that need the most recent rows (the tail) of each series.

Spark's built-in per-key state would route all of a series' new rows through one task. Instead, the state is
stored in a table and prepended to each micro-batch, so the batch operators run unchanged on the combined rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dense_rank, desc, expr, lead, lit
from pyspark.sql.types import ArrayType, StructField, StructType

from wattloom.functions.months import MONTH_COLUMN, month_column
from wattloom.operators.blocks import join_per_series
from wattloom.operators.merging import deduplicate_by_key
from wattloom.schemas import DOUBLE, HOUR_KEY, SERIES_KEY, STRING, TIMESTAMP, layout
from wattloom.sources.parquet import WriteResult, staged
from wattloom.sources.tables import CommitMarker, VersionedTable
from wattloom.streaming.running import append_report_once

_POINT = StructType([StructField("ts", TIMESTAMP), StructField("value", DOUBLE)])
TAILS = layout("tails", SERIES_KEY, series_id=STRING, tail=ArrayType(_POINT))


def _summarize_batch(batch_df: DataFrame, length: int) -> DataFrame:
    """Return each series' earliest timestamp (``first_ts``), row count (``series_rows``) and ``tail_from``.

    ``tail_from`` is the earliest timestamp in the months that contain the series' last ``length`` rows.
    """
    monthly_df = batch_df.groupBy(*SERIES_KEY, month_column()).agg(
        F.min("ts").alias("ts"), count("*").alias("month_rows")
    )
    desc_window = Window.partitionBy(*SERIES_KEY).orderBy(desc(MONTH_COLUMN))
    return (
        monthly_df.withColumn("first_ts", F.min("ts").over(desc_window))
        .withColumn("series_rows", F.sum("month_rows").over(desc_window))
        .withColumn(
            "tail_from",
            expr(f"min(if(series_rows - month_rows < {length}, ts, NULL))").over(
                desc_window
            ),
        )
        .withColumn("is_total", lead("month_rows").over(desc_window).isNull())
        .where("is_total")
        .select(*SERIES_KEY, "first_ts", "series_rows", "tail_from")
    )


class OrderedBatch(NamedTuple):
    """A micro-batch's in-order rows, with a per-series summary of the unfiltered batch."""

    rows: DataFrame
    series: WriteResult

    @property
    def batch_rows(self) -> int:
        return self.series.figures["batch_rows"]

    def last_months_of(self, write_result: WriteResult) -> DataFrame:
        """Return the rows written for the batch, pruning those known to be too old for any tail.

        The batch's counts include late and duplicate rows, so pruning is only valid if no rows were dropped.
        """
        if write_result.count < self.batch_rows or not self.series.is_small:
            return write_result.rows
        joined_df = write_result.rows.join(
            self.series.for_join, list(SERIES_KEY), "left"
        )
        return joined_df.where("(ts < tail_from) IS NOT TRUE").select(
            write_result.rows.columns
        )


class TailStore:
    """State table holding the latest ``length`` rows of each series, stored alongside the stream's checkpoint."""

    def __init__(self, spark: SparkSession, checkpoint: str, length: int):
        self._table = VersionedTable(spark, f"{checkpoint}/tails", TAILS)
        self._length = length

    def of(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored ``series_id, ts, value`` rows for the series present in ``batch_df``."""
        tails_df = self._table.read().join(
            batch_df.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
        )
        return tails_df.selectExpr(*SERIES_KEY, "inline(tail)")

    @contextmanager
    def in_order(
        self, batch_df: DataFrame, marker: CommitMarker, report_path: str
    ) -> Iterator[OrderedBatch]:
        """Yield the rows newer than their series' stored tail, appending the rest to the ``late_rows`` report."""
        max_ts_df = self._table.read().selectExpr(
            *SERIES_KEY, "array_max(tail.ts) AS stored_until"
        )
        summary_df = _summarize_batch(batch_df, self._length)
        metrics = {
            "behind": "count_if(first_ts <= stored_until)",
            "batch_rows": "zeroifnull(sum(series_rows))",
        }
        with staged(
            summary_df.join(max_ts_df, list(SERIES_KEY), "left"), **metrics
        ) as staged_summary:
            if staged_summary.figures["behind"]:
                joined_df = join_per_series(
                    batch_df, staged_summary.rows.select(*SERIES_KEY, "stored_until")
                )
                append_report_once(
                    joined_df.where("ts <= stored_until"),
                    report_path,
                    "late_rows",
                    marker,
                )
                batch_df = joined_df.where(
                    "stored_until IS NULL OR ts > stored_until"
                ).select(batch_df.columns)
            yield OrderedBatch(batch_df, staged_summary)

    def has_taken(self, marker: CommitMarker) -> bool:
        return self._table.has_applied(marker)

    def advance(
        self,
        batch_df: DataFrame,
        marker: CommitMarker,
        series_df: DataFrame | None = None,
    ) -> None:
        """Idempotently merge a batch into the stored tails. A duplicate hour keeps its original value.

        Pass the batch's series as ``series_df`` to avoid an extra scan of the batch.
        """
        if not self.has_taken(marker):
            stored_df = self.of(
                batch_df if series_df is None else series_df
            ).withColumn("is_new", lit(False))
            combined_df = stored_df.union(
                batch_df.select(*HOUR_KEY, "value", lit(True))
            )
            # Spark applies this rank limit before the shuffle, so the batch's older hours are never shuffled.
            recency = dense_rank().over(
                Window.partitionBy(*SERIES_KEY).orderBy(desc("ts"))
            )
            recent_df = (
                combined_df.withColumn("recency", recency)
                .where(f"recency <= {self._length}")
                .drop("recency")
            )
            deduped_df = deduplicate_by_key(recent_df, ["is_new", "value"])
            self._table.patch(
                deduped_df.groupBy(*SERIES_KEY).agg(
                    expr("collect_list(struct(ts, value)) AS tail")
                ),
                marker,
            )
