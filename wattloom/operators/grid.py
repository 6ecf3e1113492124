"""Build the complete hourly grid of a series, with the nearest known values before and after each hour.

The input is *packed* blocks (:func:`wattloom.operators.blocks.pack_blocks`), each of which generates its own hours.
The series' time range and the nearest known points outside a block come from the other blocks' endpoints.
This handles gaps of any length exactly and distributes the hours of a long gap across tasks like any other hours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, lead, timestamp_seconds

from wattloom.functions.clock import SECONDS_PER_HOUR
from wattloom.operators import blocks
from wattloom.schemas import SERIES_KEY


def _build_block_boundaries(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hour range and surrounding known points of each block in a group's span, including empty blocks."""
    endpoints = packed.selectExpr(
        *keys,
        "block AS filled_block",
        "min_hour",
        "max_hour",
        "try_element_at(known, 1) AS first_known",
        "try_element_at(known, -1) AS last_known",
    )
    window = Window.partitionBy(*keys).orderBy("filled_block")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_known = last("last_known", ignorenulls=True)
    return (
        endpoints.select(
            *keys,
            "filled_block",
            lead("filled_block").over(window).alias("next_block"),
            F.min("min_hour").over(unbounded_window).alias("span_start"),
            F.max("max_hour").over(unbounded_window).alias("span_end"),
            last_known.over(window.rowsBetween(Window.unboundedPreceding, -1)).alias(
                "known_earlier"
            ),
            last_known.over(window).alias("known_through"),
            expr("lead(first_known) IGNORE NULLS").over(window).alias("known_later"),
        )
        .selectExpr(
            "*",
            "explode(sequence(filled_block, coalesce(next_block - 1, filled_block))) AS block",
        )
        .selectExpr(
            *keys,
            "block",
            f"greatest(span_start, block * {blocks.BLOCK_HOURS}) AS first_hour",
            f"least(span_end, (block + 1) * {blocks.BLOCK_HOURS} - 1) AS last_hour",
            "span_end",
            "if(block = filled_block, known_earlier, known_through) AS before_block",
            "known_later AS after_block",
        )
    )


def split_into_segments(
    packed: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Split each group's span, from its earliest ``min_hour`` to its latest ``max_hour``, at every known point.

    A segment runs from ``first_hour`` to ``last_hour`` and never crosses a block boundary. ``before`` is the
    nearest known point at or before its start, and ``after`` the nearest one after its end and within the span.
    Any additional block columns are preserved.
    """
    packed = blocks.prefilter_null_join_keys(packed, keys)
    block_columns = [
        name for name in packed.columns if name not in ("min_hour", "max_hour", "known")
    ]
    points = "coalesce(known, array())"
    point_pairs = f"arrays_zip(concat(array(before_block), {points}), concat({points}, array(after_block)))"
    return (
        _build_block_boundaries(packed, keys)
        .hint("shuffle_hash")
        .join(packed, [*keys, "block"], "left")
        .selectExpr(
            *block_columns,
            "first_hour",
            "last_hour",
            "span_end",
            f"inline({point_pairs}) AS (before, after)",
        )
        .selectExpr(
            *block_columns,
            "greatest(first_hour, before.hour) AS first_hour",
            "least(last_hour, after.hour - 1) AS last_hour",
            "before",
            "if(after.hour <= span_end, after, NULL) AS after",
        )
        .where("first_hour <= last_hour")
    )


def hourly_grid(packed: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Explode :func:`split_into_segments` to one row per ``hour``. An hour is known if it equals ``before.hour``."""
    return (
        split_into_segments(packed, keys)
        .selectExpr(
            *keys, "before", "after", "explode(sequence(first_hour, last_hour)) AS hour"
        )
        .withColumn("ts", timestamp_seconds(col("hour") * SECONDS_PER_HOUR))
    )


def densify_hourly(hours: DataFrame) -> DataFrame:
    """Add a row with null values for every missing hour between a series' first and last hour."""
    value_columns = [name for name in hours.columns if name not in (*SERIES_KEY, "ts")]
    return hourly_grid(blocks.pack_blocks(hours, known_if="true")).selectExpr(
        *SERIES_KEY,
        "ts",
        *[
            f"if(hour = before.hour, before.{name}, NULL) AS {name}"
            for name in value_columns
        ],
    )
