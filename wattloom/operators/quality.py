"""Data quality reports on missing, duplicate, late-arriving and imputed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    timestamp_seconds,
    when,
    xxhash64,
)

from wattloom.defaults import HOURS_PER_DAY, READINGS_PER_HOUR, HOURS_PER_WEEK
from wattloom.functions.clock import (
    SECONDS_PER_HOUR,
    add_hours,
    epoch_hour,
    hours_between,
    is_on_quarter_hour,
    utc_month,
)
from wattloom.operators.blocks import block_window, with_overlap_hours, pack_blocks
from wattloom.operators.grid import split_into_segments
from wattloom.operators.runs import SKETCH_ACCURACY
from wattloom.operators.spreading import spread
from wattloom.schemas import HOUR_KEY, SERIES_KEY

FILL_METHODS = ("observed", "seasonal", "linear", "carried", "missing")
LOAD_PERCENTILES = (1, 10, 50, 90, 99)
LATE_AFTER_HOURS = 48

# The distinct-count sketch retains 2^15 hashes: exact up to that cardinality, with a 0.6% standard error above it.
DISTINCT_SKETCH_BITS = 15


def reading_quality(readings: DataFrame) -> DataFrame:
    """Count null-timestamp, null-value, off-grid, revised, late and missing readings per series."""
    timestamp_stats_df = (
        readings.groupBy(*HOUR_KEY)
        .agg(
            count("*").alias("deliveries"),
            expr("count_if(value IS NULL)").alias("empty"),
            expr("min(value) < max(value)").alias("revised"),
            F.min("fetched_at").alias("first_fetched"),
        )
        .withColumn("slot", when(is_on_quarter_hour("ts"), col("ts")))
    )
    expected_slots = (
        floor(hours_between(F.min("slot"), F.max("slot")) * READINGS_PER_HOUR) + 1
    )
    return timestamp_stats_df.groupBy(*SERIES_KEY).agg(
        F.sum("deliveries").alias("total_rows"),
        expr("sum(if(ts IS NULL, deliveries, 0))").alias("undated_rows"),
        F.sum("empty").alias("null_rows"),
        expr("sum(if(ts IS NOT NULL AND slot IS NULL, deliveries, 0))").alias(
            "off_grid_rows"
        ),
        count("ts").alias("distinct_times"),
        expr("count_if(ts IS NOT NULL AND revised)").alias("revised_times"),
        count_if(col("first_fetched") > add_hours("ts", LATE_AFTER_HOURS)).alias(
            "late_times"
        ),
        coalesce(expected_slots - count("slot"), lit(0)).alias("missing_slots"),
    )


def reading_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct series, distinct readings and deliveries per reading for each UTC month.

    Theta sketches depend only on the set of inputs, so duplicates and row order do not affect the estimates.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_BITS)
        )

    return (
        readings.where("ts IS NOT NULL")
        .groupBy(utc_month("ts").alias("month_start"))
        .agg(
            count("*").alias("total_rows"),
            estimate_distinct_count(*SERIES_KEY).alias("series_estimate"),
            estimate_distinct_count(*HOUR_KEY).alias("readings_estimate"),
        )
        .withColumn("deliveries_per_reading", expr("total_rows / readings_estimate"))
    )


def load_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = LOAD_PERCENTILES
) -> DataFrame:
    """Compute approximate load percentiles per series, using mergeable sketches to avoid a sort."""
    approx_percentiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], SKETCH_ACCURACY
    )
    return (
        readings.where("value IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("value_count"), approx_percentiles.alias("load_mw"))
        .withColumn("level_pct", lit(list(percentiles)))
        .selectExpr(
            *SERIES_KEY, "value_count", "inline(arrays_zip(level_pct, load_mw))"
        )
        .select(*SERIES_KEY, "level_pct", "value_count", "load_mw")
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Find gaps of consecutive hours without a value, counting null rows and missing rows separately."""
    packed_df = pack_blocks(
        history.select(*HOUR_KEY, "value"), known_if="true"
    ).withColumns(
        {
            "empty_hours": expr("filter(known, point -> point.value IS NULL).hour"),
            "known": expr("filter(known, point -> point.value IS NOT NULL)"),
        }
    )
    segments_df = split_into_segments(packed_df).selectExpr(
        *SERIES_KEY,
        "before.hour AS known_hour",
        "CASE WHEN before IS NULL THEN 'leading' WHEN after IS NULL THEN 'trailing' ELSE 'inner' END AS gap_kind",
        "greatest(first_hour, before.hour + 1) AS first_missing",
        "last_hour",
        "size(filter(coalesce(empty_hours, array()), h -> first_hour <= h AND h <= last_hour)) AS empty_rows",
    )
    # Gaps are split at block boundaries. Merge their segments by grouping on the last non-null hour before the gap.
    return (
        segments_df.where("first_missing <= last_hour")
        .groupBy(*SERIES_KEY, "known_hour", "gap_kind")
        .agg(
            timestamp_seconds(F.min("first_missing") * SECONDS_PER_HOUR).alias(
                "gap_start"
            ),
            timestamp_seconds(F.max("last_hour") * SECONDS_PER_HOUR).alias("gap_end"),
            expr("sum(last_hour - first_missing + 1 - empty_rows)").alias(
                "absent_hours"
            ),
            F.sum("empty_rows").alias("null_hours"),
        )
        .select(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            "absent_hours",
            "null_hours",
            "gap_kind",
        )
    )


def fill_share_by_month(cleaned_df: DataFrame) -> DataFrame:
    """Summarize a cleaned grid per series and UTC month: hours by fill method and the longest gap in observations."""
    month_window = Window.partitionBy(*SERIES_KEY, "month_start").orderBy("hour")
    last_observed = F.max(expr("if(fill_method = 'observed', hour, NULL)")).over(
        month_window
    )
    hours_since_observed = col("hour") - coalesce(
        last_observed, F.min("hour").over(month_window) - 1
    )
    return (
        cleaned_df.select(
            *SERIES_KEY,
            "fill_method",
            utc_month("ts").alias("month_start"),
            epoch_hour("ts").alias("hour"),
        )
        .withColumn("unobserved_for", hours_since_observed)
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            *[
                expr(f"count_if(fill_method = '{method}') AS {method}_hours")
                for method in FILL_METHODS
            ],
            expr("avg(int(fill_method = 'observed'))").alias("observed_share"),
            F.max("unobserved_for").alias("longest_unobserved"),
        )
    )


def gap_fill_accuracy(
    history: DataFrame, gap_hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Compute the MAE of seasonal (week-ago) fill and linear interpolation on simulated gaps of each length.

    Each UTC day is split into intervals of each length. An interval is evaluated only if its own hours, the two
    adjacent hours and the same hours one week earlier all have values.
    """
    if any(HOURS_PER_DAY % length for length in gap_hours):
        raise ValueError("every gap length must divide a day")
    non_null_df = history.where("value IS NOT NULL").select(
        *HOUR_KEY, "value", epoch_hour("ts").alias("hour")
    )
    hour_window = block_window(order="hour")
    offsets = {"week_ago": -HOURS_PER_WEEK, "previous": -1, "next": 1}
    # Size partitions for the exploded row count: each hour is sorted once per gap length.
    row_count = history.count() * len(gap_hours)
    candidates_df = (
        spread(
            with_overlap_hours(non_null_df, before=HOURS_PER_WEEK, after=1),
            row_count,
            *SERIES_KEY,
            "block",
        )
        .withColumns(
            {
                name: F.max("value").over(hour_window.rangeBetween(n, n))
                for name, n in offsets.items()
            }
        )
        .where("NOT borrowed AND week_ago IS NOT NULL")
        .withColumn("gap_hours", explode(lit(list(gap_hours))))
    )
    gap_window = Window.partitionBy(
        *SERIES_KEY, "block", "gap_hours", expr("floor(hour / gap_hours)")
    )
    gaps_df = candidates_df.withColumn(
        "place", expr("pmod(hour, gap_hours) + 1")
    ).withColumns(
        {
            "stretch_rows": count("*").over(gap_window),
            "left_border": F.max(expr("if(place = 1, previous, NULL)")).over(
                gap_window
            ),
            "right_border": F.max(expr("if(place = gap_hours, next, NULL)")).over(
                gap_window
            ),
        }
    )
    return (
        gaps_df.withColumn(
            "line",
            expr(
                "left_border + (right_border - left_border) * place / (gap_hours + 1)"
            ),
        )
        .where("stretch_rows = gap_hours AND line IS NOT NULL")
        .groupBy(*SERIES_KEY, "gap_hours")
        .agg(
            count("*").alias("tested_hours"),
            expr("avg(abs(week_ago - value))").alias("week_ago_mae"),
            expr("avg(abs(line - value))").alias("linear_mae"),
        )
    )
