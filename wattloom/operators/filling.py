"""Gap filling for hourly series, recording how each value was obtained."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, last, pmod

from wattloom.defaults import HOURS_PER_WEEK
from wattloom.operators import blocks
from wattloom.operators.grid import hourly_grid
from wattloom.operators.hourly import hourly_means
from wattloom.schemas import HOUR_KEY, SERIES_KEY

FETCH_KEY = (*SERIES_KEY, "request_no")

_INTERPOLATION_EXPR = """
    CASE WHEN hour > before.hour AND after IS NOT NULL
         THEN before.value + (after.value - before.value) * (hour - before.hour) / (after.hour - before.hour)
         ELSE before.value END
"""


def _pack_known_values(hours: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    return blocks.pack_blocks(hours.select(*keys, "ts", "value"), keys)


def _pack_with_seasonal_fill(hours: DataFrame, period: int) -> DataFrame:
    """Pack blocks, filling each missing hour with the value observed ``period`` hours earlier.

    Filled values are never propagated further. The grid drops any that fall after the end of a series.
    """
    observed = hours.selectExpr(*HOUR_KEY, "false AS seasonal", "value")
    shifted_point = (
        f"struct(point.hour + {period} AS hour, true AS seasonal, point.value AS value)"
    )
    # When an hour has two candidates, the observed value sorts first and is kept.
    keep_if = "point.hour >= block_start AND point.hour < block_end AND (i = 0 OR point.hour > offers[i - 1].hour)"
    return (
        blocks.pack_blocks(
            blocks.with_overlap_hours(observed, before=period).drop("borrowed")
        )
        .selectExpr(
            "*",
            f"block * {blocks.BLOCK_HOURS} AS block_start",
            f"(block + 1) * {blocks.BLOCK_HOURS} AS block_end",
            f"sort_array(concat(known, transform(known, point -> {shifted_point}))) AS offers",
        )
        .selectExpr(
            *SERIES_KEY,
            "block",
            "min_hour",
            "max_hour",
            f"filter(offers, (point, i) -> {keep_if}) AS known",
        )
    )


def _interpolate(
    packed: DataFrame, known_method_expr: str, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Interpolate linearly between known hours and forward-fill after the last one. Leading gaps stay null."""
    method_expr = f"""
        CASE WHEN hour = before.hour THEN {known_method_expr}
             WHEN before IS NULL THEN 'missing'
             WHEN after IS NULL THEN 'carried'
             ELSE 'linear' END
    """
    return hourly_grid(packed, keys).selectExpr(
        *keys, "ts", f"{_INTERPOLATION_EXPR} AS value", f"{method_expr} AS fill_method"
    )


def interpolate_linear(hours: DataFrame) -> DataFrame:
    """Fill gaps in an hourly series by linear interpolation, without seasonal filling."""
    return _interpolate(_pack_known_values(hours), "'stored'")


def seasonal_fill(hours: DataFrame, period: int = HOURS_PER_WEEK) -> DataFrame:
    """Fill gaps in an hourly series with the value observed ``period`` hours earlier. Remaining gaps stay null."""
    grid = hourly_grid(_pack_with_seasonal_fill(hours, period))
    return grid.selectExpr(
        *HOUR_KEY, "if(hour = before.hour, before.value, NULL) AS value"
    )


def fill_hours(hours: DataFrame, period: int = HOURS_PER_WEEK) -> DataFrame:
    """Fill gaps in an hourly series, first from ``period`` hours earlier, then by linear interpolation."""
    return _interpolate(
        _pack_with_seasonal_fill(hours, period),
        "if(before.seasonal, 'seasonal', 'observed')",
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Aggregate each series' readings by hour and fill gaps, from its first to its last anchored hour."""
    return fill_hours(hourly_means(readings))


def clean_fetches(readings: DataFrame, hold_back_tail: bool = False) -> DataFrame:
    """Aggregate and linearly interpolate each fetch independently, producing candidate hourly history rows.

    A fetch usually ends in an incomplete hour. By default that hour is forward-filled, and since stored hours
    are never overwritten, its true value is then lost. Set ``hold_back_tail`` to exclude it.
    """
    filled = _interpolate(
        _pack_known_values(hourly_means(readings, FETCH_KEY), FETCH_KEY),
        "'observed'",
        FETCH_KEY,
    )
    excluded_methods = ["missing", "carried"] if hold_back_tail else ["missing"]
    return filled.where(~col("fill_method").isin(excluded_methods))


def repeat_seasonal_fill(hours: DataFrame, period: int = HOURS_PER_WEEK) -> DataFrame:
    """Fill each missing hour from the latest earlier week with a value for it; ``weeks_back`` records the offset.

    Equivalent to repeating :func:`seasonal_fill` until nothing changes, but computed in a single pass.
    """
    phase_window = Window.partitionBy(*SERIES_KEY, pmod("hour", period)).orderBy("hour")
    fill_window = phase_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_known = last(
        expr("if(hour = before.hour, before, NULL)"), ignorenulls=True
    ).over(fill_window)
    return (
        hourly_grid(_pack_known_values(hours))
        .withColumn("source", last_known)
        .selectExpr(
            *HOUR_KEY,
            "source.value",
            f"int((hour - source.hour) div {period}) AS weeks_back",
        )
    )
