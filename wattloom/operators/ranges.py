"""Request planning for the metering service: the time ranges to fetch for each series."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, date_sub, expr, lag, lit

from wattloom.defaults import HOURS_PER_DAY, FIRST_DAY, REQUEST_DAYS, REQUEST_OFFSET
from wattloom.functions.clock import MICROS_PER_HOUR, day_start, utc_date
from wattloom.operators.blocks import (
    block_window,
    with_overlap_rows,
    with_running_totals,
)
from wattloom.schemas import HOUR_KEY, SERIES_KEY


def split_into_ranges(spans: DataFrame, days: int = REQUEST_DAYS) -> DataFrame:
    """Split each span from ``start_ts`` to ``end_ts`` into consecutive ranges of ``days`` * 24 hours.

    Adds ``range_no``, ``range_start`` and ``range_end``. The last range is clipped to ``end_ts``. Empty or
    reversed spans produce no rows.
    """
    step_micros = days * HOURS_PER_DAY * MICROS_PER_HOUR
    starts_expr = (
        f"sequence(unix_micros(start_ts), unix_micros(end_ts) - 1, {step_micros}L)"
    )
    return (
        spans.where("start_ts < end_ts")
        .selectExpr("*", f"posexplode({starts_expr}) AS (range_no, start_micros)")
        .selectExpr(
            *spans.columns,
            "range_no",
            "timestamp_micros(start_micros) AS range_start",
            f"least(timestamp_micros(start_micros + {step_micros}L), end_ts) AS range_end",
        )
    )


def backfill_ranges(
    spans: DataFrame, now: datetime, offset: str = REQUEST_OFFSET
) -> DataFrame:
    """Build request ranges for each backfill span. A null start defaults to ``FIRST_DAY`` and a null end to ``now``."""
    bounded_df = spans.withColumns(
        {
            "start_ts": coalesce("start_ts", day_start(lit(FIRST_DAY), offset)),
            "end_ts": coalesce("end_ts", lit(now)),
        }
    )
    return split_into_ranges(bounded_df).select(
        "span_no", "range_no", *SERIES_KEY, "range_start", "range_end"
    )


def poll_ranges(
    history: DataFrame, spans: DataFrame, now: datetime, offset: str = REQUEST_OFFSET
) -> DataFrame:
    """Build the next incremental fetch range for each series in the history or the backfill spans.

    The range starts at midnight on the day before the latest stored hour, so the overlap picks up late-arriving
    readings. A series with no history starts at ``FIRST_DAY``.
    """
    start_date = coalesce(date_sub(utc_date("last_ts"), 1), lit(FIRST_DAY))
    return (
        history.select(*HOUR_KEY)
        .unionByName(spans.select(*SERIES_KEY), allowMissingColumns=True)
        .groupBy(*SERIES_KEY)
        .agg(F.max("ts").alias("last_ts"))
        .withColumns(
            {
                "start_param": concat(
                    start_date.cast("string"), lit(f"T00:00:00{offset}")
                ),
                "range_start": day_start(start_date, offset),
                "range_end": lit(now),
            }
        )
    )


def poll_requests(
    history: DataFrame, spans: DataFrame, now: datetime, days: int = REQUEST_DAYS
) -> DataFrame:
    """Split the :func:`poll_ranges` output to fit the service's range limit. Stale series need multiple requests."""
    poll_df = poll_ranges(history, spans, now).selectExpr(
        *SERIES_KEY, "range_start AS start_ts", "range_end AS end_ts"
    )
    return split_into_ranges(poll_df, days).select(
        *SERIES_KEY, "range_start", "range_end"
    )


def find_unfetched_intervals(attempts: DataFrame) -> DataFrame:
    """Return the maximal intervals (``start_ts``, ``end_ts``) covered by a failed attempt but no successful one.

    ``attempts`` has half-open ranges and a ``good`` success flag. A sweep line over the range bounds counts
    active successful and failed attempts, which avoids pairwise range comparisons.
    """
    deltas_df = (
        attempts.where("range_start < range_end")
        .selectExpr(
            *SERIES_KEY, "good", "stack(2, range_start, 1, range_end, -1) AS (ts, step)"
        )
        .groupBy(*HOUR_KEY)
        .agg(
            expr("sum(if(good, step, 0)) AS good_step"),
            expr("sum(if(good, 0, step)) AS failed_step"),
        )
    )
    transitions_df = (
        with_running_totals(deltas_df, good_open="good_step", failed_open="failed_step")
        .selectExpr(
            *HOUR_KEY,
            "failed_open > 0 AND good_open = 0 AS lost",
            "failed_open > failed_step AND good_open = good_step AS was_lost",
        )
        .where("lost != was_lost")
    )
    return (
        with_overlap_rows(transitions_df, 1)
        .withColumn("start_ts", lag("ts").over(block_window()))
        .where("was_lost AND NOT borrowed")
        .selectExpr(*SERIES_KEY, "start_ts", "ts AS end_ts")
    )


def retry_ranges(attempts: DataFrame) -> DataFrame:
    """Build request ranges to refetch the intervals missed by failed attempts before they are gap-filled."""
    return split_into_ranges(find_unfetched_intervals(attempts)).select(
        *SERIES_KEY, "range_start", "range_end"
    )
